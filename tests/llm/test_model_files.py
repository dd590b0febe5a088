import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_docs, generate_text
from tests.support import assert_same_rows
from topicmill.llm import language_id
from topicmill.llm.gazetteers import Gazetteers
from topicmill.llm.language_id import LanguageIdentifier
from topicmill.llm.language_model import LanguageModel
from topicmill.llm.lattice import PieceTrie
from topicmill.llm.model_files import save_model
from topicmill.llm.personal_data import SpanClassifier
from topicmill.llm.shelf import store_arrays


@pytest.mark.parametrize("languages", [[], ["de", "en", "fr"]])
def test_language_identifier_round_trip(spark, tmp_path, monkeypatch, languages):
    monkeypatch.setattr(language_id, "LANGUAGES_PER_BLOCK", 2)
    trie = PieceTrie([b"ab", b" a", "é".encode(), b"\x00\x01"])
    rng = np.random.default_rng(0)
    probabilities = rng.random((len(trie.pieces), len(languages))) / len(trie.pieces)
    blocks = [
        probabilities[:, start : start + 2] for start in range(0, len(languages), 2)
    ]
    model = LanguageIdentifier(
        trie, languages, *rng.random((2, len(languages))), store_arrays(spark, blocks)
    )
    model.save(spark, str(tmp_path))
    loaded = LanguageIdentifier.load(spark, str(tmp_path))
    docs = make_docs(spark, ["ab é", "abba", None])
    np.testing.assert_equal(list(loaded.blocks), blocks)
    assert_same_rows(loaded.predict(docs), model.predict(docs))


# The name and email address are synthetic test data.
@pytest.mark.parametrize(
    "text", ["nothing personal", "sincerely Mary Smith, mary@example.com"]
)
def test_span_classifier_round_trip(spark, tmp_path, text):
    model = SpanClassifier.fit(
        docs := make_docs(spark, [text]),
        Gazetteers(given_names=frozenset({"mary", "wei"})),
    )
    model.save(spark, str(tmp_path))
    loaded = SpanClassifier.load(spark, str(tmp_path))
    assert loaded.gazetteers == model.gazetteers
    np.testing.assert_array_equal(loaded.feature_weights, model.feature_weights)
    assert_same_rows(loaded.find(docs), model.find(docs))


def test_language_model_round_trip(spark, tmp_path):
    docs = make_docs(spark, [None, *(generate_text(seed, 200) for seed in range(6))])
    model, scored = LanguageModel.fit_and_score(docs, col("doc_id") < 5)
    model.save(spark, str(tmp_path))
    assert_same_rows(LanguageModel.load(spark, str(tmp_path)).score(docs), scored)


def test_rejects_incomplete_or_incompatible_models_and_overwrites(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SpanClassifier.load(spark, str(tmp_path))
    save_model(spark, str(tmp_path), "SpanClassifier", {"accuracies": {"retired": 0.9}})
    with pytest.raises(ValueError, match="other labelers"):
        SpanClassifier.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a LanguageModel"):
        LanguageModel.load(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, str(tmp_path), "SpanClassifier", {})
