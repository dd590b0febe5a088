"""Language identification with unigram models, marginalized over segmentations.

Each language has its own probability distribution over the pieces of a fixed vocabulary. The likelihood of
a text is the sum over all its segmentations, computed with the forward algorithm. Pieces never cross word
boundaries, so that sum factorizes over words, and each distinct word in a batch is scored once.

Even noise has a most likely language. The top language must therefore also outscore a uniform background
model, by a set fraction of the log-likelihood gain it achieves on its own training texts.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from topicmill.functions.batches import to_list_array, reduce_rows
from topicmill.llm.arrays import slice_by_bytes, split_words
from topicmill.llm.execution import (
    annotate,
    broadcast_or_salted_join,
    map_batches,
    share,
    materialize,
    iter_text_slices,
)
from topicmill.llm.lattice import LATTICE_CELLS, Lattice, PieceTrie
from topicmill.llm.model_files import save_model, load_model_values
from topicmill.llm.shelf import Shelf, store_arrays
from topicmill.llm.tokenizer import get_tokenizer_path
from topicmill.operators.relational import create_local_df, top_n_per_group
from topicmill.runtime import changed_settings

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Number of languages fitted and scored at a time. A block takes 26 MB with the default vocabulary.
LANGUAGES_PER_BLOCK = 64

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Fraction of each language's probability mass that is spread uniformly, so no piece has zero probability.
_SMOOTHING_WEIGHT = 1e-3
# Fraction of a language's training gain at which a text has a 50% chance of being in that language.
_REQUIRED_MARGIN = 0.2
# Spark only applies a rank limit within each task, before the shuffle, up to this many rows per group.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words. ASCII digits and punctuation carry little signal, so they act as separators."""
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _word_byte_lengths(words: pa.Array) -> np.ndarray:
    """Return each word's length in bytes, including the leading space it is scored with."""
    return pc.binary_length(words).to_numpy() + 1


def _with_background(probabilities: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [probabilities, np.full(len(probabilities), 1 / len(probabilities))]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in iter_text_slices(batches):
        words, sizes = _words(chunk["text"])
        table = pa.table(
            {"language": np.repeat(chunk["language"].to_numpy(), sizes), "word": words}
        )
        word_counts = table.group_by(["language", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield [
            word_counts[name].combine_chunks()
            for name in ("language", "word", "count_all")
        ]


def _iter_language_blocks(
    table: DataFrame, languages: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each block's rows, with ``language`` reindexed from 0, and its number of languages."""
    for block in itertools.batched(range(languages), LANGUAGES_PER_BLOCK):
        block_df = table.filter(col("language").between(block[0], block[-1]))
        yield block_df.withColumn("language", col("language") - block[0]), len(block)


def _piece_uses(
    lattice: Lattice, probabilities: np.ndarray, words: pa.RecordBatch
) -> np.ndarray:
    return lattice.expected_counts(probabilities, words["n"].to_numpy())


def _gain_and_bytes(
    lattice: Lattice, probabilities: np.ndarray, words: pa.RecordBatch
) -> np.ndarray:
    language_scores, background_scores = lattice.log_likelihoods(
        _with_background(probabilities)
    ).T
    return words["n"].to_numpy() @ np.column_stack(
        [language_scores - background_scores, _word_byte_lengths(words["word"])]
    )


def _aggregate_by_language(
    words: DataFrame,
    trie: PieceTrie,
    block: np.ndarray,
    compute_stats: Callable,
    values: int,
) -> np.ndarray:
    """Sum ``compute_stats`` over each language's words, giving ``values`` rows and a column per language in the block."""
    shared_model = share(words.sparkSession, (trie, block))
    shape = (values, block.shape[1])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        (piece_trie, probabilities), sums = shared_model.value, np.zeros(shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                sums[:, language] += compute_stats(
                    Lattice(piece_trie, group["word"]),
                    probabilities[:, language].copy(),
                    group,
                )
        yield *sums.nonzero(), sums[sums != 0]

    partial_sums = map_batches(
        words, aggregate_partition, "place int, language int, value double"
    ).groupBy("place", "language")
    row_indices, languages, sums = (
        column.to_numpy() for column in partial_sums.sum("value").toArrow().columns
    )
    shared_model.destroy()
    totals = np.zeros(shape)
    totals[row_indices, languages] = sums
    return totals


def _fit_block(
    words: DataFrame, languages: int, trie: PieceTrie, iterations: int
) -> np.ndarray:
    block = np.full((len(trie.pieces), languages), 1 / len(trie.pieces))
    for _ in range(iterations):
        counts = (
            _aggregate_by_language(words, trie, block, _piece_uses, len(block))
            + np.finfo(float).tiny
        )
        block = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
            0
        ) + _SMOOTHING_WEIGHT / len(counts)
    return block


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language priors, log-likelihood gains per byte over the background model, and piece probabilities.

    Each array in ``blocks`` has a row per piece and a column per language. Any number of languages is supported.
    """

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    advantages: np.ndarray
    blocks: Shelf

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        trie: PieceTrie | None = None,
        docs_per_language: int = 1000,
        iterations: int = 4,
    ) -> "LanguageIdentifier":
        """Fit the model on ``text`` and ``lang`` using expectation-maximization over segmentations.

        Priors use all rows. Piece probabilities are fitted on at most ``docs_per_language`` documents per
        language, sampled by a hash of ``doc_id``. Rows with no label or no letters are ignored.
        """
        spark, trie = labelled_docs.sparkSession, trie or PieceTrie.load(
            get_tokenizer_path(DEFAULT_VOCABULARY)
        )
        docs = labelled_docs.selectExpr(
            "string(lang)", "string(text)", "xxhash64(doc_id) AS draw"
        )
        docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        doc_hashes = materialize(docs.drop("text"), "labels")
        doc_counts = dict(sorted(doc_hashes.groupBy("lang").count().collect()))

        max_hashes = (
            top_n_per_group(doc_hashes, "lang", ["draw"], docs_per_language, "rank")
            .groupBy("lang")
            .max("draw")
        )
        with changed_settings(spark, {_WINDOW_GROUP_LIMIT_CONF: docs_per_language}):
            cutoffs = [
                (lang, index, max_hash)
                for index, (lang, max_hash) in enumerate(sorted(max_hashes.collect()))
            ]
        sample = broadcast_or_salted_join(
            docs,
            create_local_df(spark, cutoffs, "lang string, language int, last bigint"),
            "lang",
            "inner",
        )
        sample = (
            sample.filter("draw <= last")
            .groupBy("language", "draw")
            .agg(F.min("text").alias("text"))
        )
        word_counts = map_batches(
            sample, _count_words, "language int, word string, n bigint"
        )
        word_counts = materialize(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")), "words"
        )

        word_blocks = list(_iter_language_blocks(word_counts, len(doc_counts)))
        blocks = store_arrays(
            spark,
            (_fit_block(*word_block, trie, iterations) for word_block in word_blocks),
        )
        gains = (
            np.divide(*_aggregate_by_language(words, trie, block, _gain_and_bytes, 2))
            for (words, _), block in zip(word_blocks, blocks)
        )
        return cls(
            trie,
            list(doc_counts),
            np.log(list(doc_counts.values())),
            np.hstack([[], *gains]),
            blocks,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its vocabulary to a new folder."""
        shared_blocks = share(spark, self.blocks)
        block_size = self.blocks.first.shape[1] if self.languages else 0

        def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block_id in (
                block_id for batch in batches for block_id in batch["id"].to_pylist()
            ):
                num_pieces, num_languages = (
                    block := shared_blocks.value[block_id]
                ).shape
                yield block_id * block_size + np.arange(num_languages), to_list_array(
                    block.T.ravel(), np.full(num_languages, num_pieces)
                )

        tables = {
            "pieces": spark.createDataFrame(pa.table({"piece": self.trie.pieces})),
            "languages": map_batches(
                spark.range(self.blocks.count),
                serialize_blocks,
                "language int, shares array<double>",
            ),
        }
        metadata = {
            name: getattr(self, name).tolist() for name in ("log_priors", "advantages")
        }
        save_model(
            spark,
            folder,
            type(self).__name__,
            {"languages": self.languages, **metadata},
            **tables,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load a model written by ``save``."""
        metadata = load_model_values(spark, folder, cls.__name__)
        trie = PieceTrie(
            spark.read.parquet(f"{folder}/pieces").toArrow()["piece"].to_pylist()
        )
        blocks = (
            pc.list_flatten(block_df.toArrow().sort_by("language")["shares"])
            .to_numpy()
            .reshape(num_languages, -1)
            .T.copy()
            for block_df, num_languages in _iter_language_blocks(
                spark.read.parquet(f"{folder}/languages"), len(metadata["languages"])
            )
        )
        language_stats = (
            np.array(metadata[name]) for name in ("log_priors", "advantages")
        )
        return cls(
            trie, metadata["languages"], *language_stats, store_arrays(spark, blocks)
        )

    def _log_likelihoods(
        self, words: pa.Array, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each block's log-likelihoods relative to the background, with a row per text and a column per language."""
        unique_words, indices = (
            words := words.dictionary_encode()
        ).dictionary, words.indices.to_numpy().astype(np.intp)
        for block in map(_with_background, self.blocks):
            slices = slice_by_bytes(
                unique_words, LATTICE_CELLS // max(block.shape[1], 4)
            )
            word_scores = np.vstack(
                [
                    Lattice(self.trie, unique_words[word_slice]).log_likelihoods(block)
                    for word_slice in slices
                ]
            )
            text_scores = np.column_stack(
                [
                    reduce_rows(np.add, scores.take(indices), sizes)
                    for scores in word_scores.T
                ]
            )
            yield text_scores[:, :-1] - text_scores[:, -1:]

    def _classify(self, texts: pa.Array) -> tuple:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not self.languages or not has_letters.any():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        (words, sizes), best_index, offset = (
            _words(texts),
            np.zeros(len(texts), np.intp),
            0,
        )
        best_score, log_total = np.full((2, len(texts)), -np.inf)
        for log_likelihoods in self._log_likelihoods(words, sizes):
            scores = (
                log_likelihoods
                + self.log_priors[offset : offset + log_likelihoods.shape[1]]
            )
            best_index = np.where(
                scores.max(1) > best_score, offset + scores.argmax(1), best_index
            )
            best_score = np.maximum(best_score, scores.max(1))
            log_total = np.logaddexp(log_total, np.logaddexp.reduce(scores, 1))
            offset += log_likelihoods.shape[1]
        required_gain = (
            _REQUIRED_MARGIN
            * self.advantages[best_index]
            * reduce_rows(np.add, _word_byte_lengths(words), sizes)
        )
        posterior = np.exp(
            best_score
            - log_total
            - np.logaddexp(0, required_gain - best_score + self.log_priors[best_index])
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return (
            labels.take(np.where(has_letters, best_index, len(self.languages))),
            posterior * has_letters,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add each text's most likely language, ``lang_pred``, and a confidence ``score`` from 0 to 1.

        The score is the posterior among the trained languages, times the probability that the text is in this
        language rather than in none of them. Noise and unseen languages therefore score near 0.

        Predictions depend only on the full, untruncated text, so duplicate rows get the same result. Ties are
        broken by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts
        if the model has no languages. Empty input gives empty output.
        """
        shared_model = share(docs.sparkSession, self)
        return annotate(
            docs,
            lambda texts: shared_model.value._classify(texts),
            "lang_pred string, score double",
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.8,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Keep rows identified with at least ``min_score``, optionally limited to ``languages``. The schema is unchanged."""
        predictions = self.predict(docs.select("text", struct("*").alias("row")))
        language_filter = (
            col("score") > 0 if languages is None else col("lang_pred").isin(languages)
        )
        return predictions.filter(language_filter & (col("score") >= min_score)).select(
            "row.*"
        )
