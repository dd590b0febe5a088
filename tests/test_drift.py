"""All texts are synthetic, each sampled from a single topic's vocabulary."""

import datetime
import random
from tests.support import assert_same_rows, make_lines
from topicmill.operators.features import TextFeatures, hash_texts


def texts(rng, topic, count):
    return [
        " ".join(f"{topic}{rng.randrange(12)}" for _ in range(60)) for _ in range(count)
    ]


def test_tfidf_from_hashes_matches_tfidf_from_text(spark):
    lines = make_lines(spark, ["b a b", " ", "", None, "a  c", "c"])
    hashed = hash_texts(lines, 64)
    vectors = TextFeatures.tfidf(hashed, 64, from_hashes=True).transform(hashed)
    assert_same_rows(
        vectors.drop("hashes"),
        TextFeatures.tfidf(lines, 64).transform(lines).drop("text"),
    )
