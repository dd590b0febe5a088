import base64
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    make_docs,
    make_empty_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from topicmill.llm import language_id
from topicmill.llm.language_id import LanguageIdentifier
from topicmill.llm.lattice import PieceTrie
from topicmill.llm.queries import fit_language_identifier, predicted_languages
from topicmill.operators.relational import create_local_df
from topicmill.sources.tables import read_table

TRIE = PieceTrie([b"ab", b"ba", b"aba", b" a", b" abab", b"bb"])
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def segmentations(data):
    prefixes = [
        data[:size] for size in range(1, len(data) + 1) if data[:size] in TRIE.pieces
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in segmentations(data[len(prefix) :])
        ]
        if data
        else [[]]
    )


def plain_words(text):
    return [b" " + word for word in re.findall(b"[a-z]+", text.lower().encode())]


def reference_log_likelihood(words, probs):
    return sum(
        math.log(sum(math.prod(map(probs.get, path)) for path in segmentations(word)))
        for word in words
    )


def reference_predictions(training, texts, iterations):
    """Yield expected predictions by enumerating every segmentation of every word, one language at a time."""
    background = dict.fromkeys(TRIE.pieces, 1 / len(TRIE.pieces))
    models = {}
    for language, n_docs in sorted(Counter(lang for _, _, lang in training).items()):
        words = [
            word
            for _, text, lang in training
            if lang == language
            for word in plain_words(text)
        ]
        probs = background
        for _ in range(iterations):
            counts = Counter()
            for paths in map(segmentations, words):
                weights = [math.prod(map(probs.get, path)) for path in paths]
                for path, weight in zip(paths, weights):
                    counts.update(
                        {
                            piece: path.count(piece) * weight / sum(weights)
                            for piece in path
                        }
                    )
            probs = {
                piece: 0.999 * counts[piece] / counts.total()
                + 0.001 * background[piece]
                for piece in background
            }
        gain = reference_log_likelihood(words, probs) - reference_log_likelihood(
            words, background
        )
        models[language] = n_docs, probs, gain / sum(map(len, words))

    for words in map(plain_words, texts):
        joint = {
            name: n * math.exp(reference_log_likelihood(words, probs))
            for name, (n, probs, _) in models.items()
        }
        n_docs, _, gain_per_byte = models[best := max(joint, key=joint.get)]
        unknown = n_docs * math.exp(
            reference_log_likelihood(words, background)
            + 0.2 * gain_per_byte * sum(map(len, words))
        )
        yield best, joint[best] / sum(joint.values()) * joint[best] / (
            joint[best] + unknown
        )


@pytest.mark.parametrize("per_block", [2, 64])
def test_predictions_match_reference_across_tasks_and_blocks(
    spark, set_conf, monkeypatch, per_block
):
    monkeypatch.setattr(language_id, "LANGUAGES_PER_BLOCK", per_block)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    alphabets = {"x": "aab", "y": "abb", "z": "aabbc"}

    def make_text(alphabet, n_words):
        return ", ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))).title()
            for _ in range(n_words)
        )

    training = [
        (doc_id, make_text(alphabets[lang], 6), lang)
        for doc_id, lang in enumerate("xyzzxzyzxz")
    ]
    texts = [
        make_text(alphabet, n_words)
        for alphabet in (*alphabets.values(), "abq", "q")
        for n_words in (1, 2, 5)
    ]
    model = LanguageIdentifier.fit(
        create_local_df(spark, training, LABELLED_SCHEMA), TRIE, iterations=2
    )
    expected = [
        (doc_id, *prediction)
        for doc_id, prediction in enumerate(reference_predictions(training, texts, 2))
    ]
    assert {language for _, language, _ in expected} == set("xyz")
    assert_same_rows(
        model.predict(make_docs(spark, texts)).select("doc_id", "lang_pred", "score"),
        expected,
    )


def test_supports_hundreds_of_languages(spark):
    chars = [chr(0x4E00 + i) for i in range(301)]
    docs = create_local_df(
        spark,
        [
            (doc_id, f"{char * 3} {char}", f"l{doc_id}")
            for doc_id, char in enumerate(chars)
        ],
        LABELLED_SCHEMA,
    )
    model = LanguageIdentifier.fit(
        docs, PieceTrie([char.encode() for char in chars]), iterations=1
    )
    assert model.blocks.count == 5 and model.blocks.first.shape[1] == 64
    assert (
        model.predict(docs).filter("lang_pred = lang AND score > 0.99").count() == 301
    )


def test_drops_noise_and_unseen_languages_and_keeps_clean_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rng = random.Random(0)
    model, _ = fit_language_identifier(docs.filter("lang != 'fr'"))
    # Synthetic noise, followed by Finnish, Italian and Dutch.
    unknown_texts = [
        base64.b64encode(rng.randbytes(600)).decode(),
        rng.randbytes(300).hex(),
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(80)
        ),
        " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(2, 9)))
            for _ in range(80)
        ),
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski metsän taakse.",
        "Ieri sera abbiamo passeggiato lungo la riva del lago e guardato il sole tramontare dietro il bosco.",
        "Gisteravond liepen we langs de oever van het meer en keken hoe de zon achter het bos onderging.",
    ]
    assert model.keep_identified(make_docs(spark, unknown_texts)).collect() == []
    assert {
        row.lang_pred
        for row in model.predict(make_docs(spark, unknown_texts)).collect()
    } <= set(model.languages)
    output_counts = Counter(
        dict(model.keep_identified(docs).groupBy("lang").count().collect())
    )
    input_counts = Counter(row["lang"] for row in read_rows(sample_dir, "documents"))
    assert (
        output_counts.pop("fr", 0) <= 0.02 * input_counts.pop("fr")
        and output_counts.total() >= 0.99 * input_counts.total()
    )


def test_handles_edge_case_documents(spark):
    labels = expr("CASE doc_id WHEN 9 THEN 'zz' WHEN 4 THEN 'ba' WHEN 1 THEN 'no' END")
    docs = make_edge_case_docs(spark).withColumn("lang", labels)
    model = LanguageIdentifier.fit(docs, TRIE, iterations=1)
    predicted = {row.doc_id: row for row in model.predict(docs.drop("lang")).collect()}
    assert model.languages == ["ba", "zz"]
    assert [
        (predicted[doc_id].lang_pred, predicted[doc_id].score) for doc_id in (1, 2, 3)
    ] == [("und", 0)] * 3
    assert [predicted[doc_id].lang_pred for doc_id in (None, -8, 5, 9)] == [
        "ba",
        "ba",
        "ba",
        "zz",
    ]
    assert all(0 <= row.score <= 1 for row in predicted.values())
    unidentified_rows = [row for row in EDGE_CASE_ROWS if row[0] in (1, 2, 3, 7)]
    identified_docs = model.keep_identified(docs, 0.5).select("doc_id", "text")
    assert_same_rows([*identified_docs.collect(), *unidentified_rows], EDGE_CASE_ROWS)
    assert_same_rows(
        model.keep_identified(docs, languages=["zz"]), docs.filter("doc_id = 9")
    )


def test_ties_resolve_to_first_language_and_are_dropped(spark):
    docs = make_docs(spark, [generate_text(0, 9)] * 2 + ["12 …"]).withColumn(
        "lang", expr("array('y', 'x', NULL)[doc_id]")
    )
    model = LanguageIdentifier.fit(docs, TRIE, iterations=1)
    assert_same_rows(
        model.predict(docs).select("lang_pred", "score"),
        [("x", 0.5), ("x", 0.5), ("und", 0.0)],
    )
    assert model.keep_identified(docs).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(
        make_empty_docs(spark).withColumn("lang", lit("en")), TRIE, iterations=1
    )
    assert model.predict(make_empty_docs(spark)).collect() == []
    assert_same_rows(
        model.predict(with_conflicting_columns(make_docs(spark, ["abc"]))).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
