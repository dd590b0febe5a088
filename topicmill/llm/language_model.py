"""Score whole documents with a gated recurrent language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased, and an end token is appended. The network
(``recurrent``) reads and predicts symbols. A few thousand frequent words have dedicated symbols. Any other
word maps to the symbol for its suffix and gets a share of that symbol's probability proportional to its
add-one smoothed count. The model thus covers every word in the corpus, plus one unseen word per suffix.

A hash of each training document determines its shard and its position in it. Training runs in rounds: each
shard in a round trains a replica of the network, and the replicas are averaged. The number of shards doubles
every round, so the replicas' hidden units are aligned before many of them train in parallel.
Shards are logical, so the model does not depend on file layout or partitioning.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topicmill.functions.batches import to_list_array, reduce_rows
from topicmill.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffer,
    iter_equal_runs,
    split_words,
    buffer_to_strings,
)
from topicmill.llm.execution import (
    annotate,
    quoted_columns,
    map_batches,
    shuffle_cleanup,
    salted_join,
    share,
    get_shuffle_partitions,
    materialize,
    iter_text_slices,
)
from topicmill.llm.model_files import save_model, load_model_values
from topicmill.llm.recurrent import END, Network

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
BROADCAST_WORDS = 1 << 19
SHARD_TOKENS = 1 << 20

# In scripts without spaces, a word can be a whole paragraph. Words over this size are joined, never broadcast.
_BROADCAST_WORD_BYTES = 64
_SUFFIX_CHARS = 3
# Fraction of symbols reserved for whole words. The rest are suffixes.
_WORD_SYMBOLS = 0.75
# Initial learning rate. Round n uses this value divided by sqrt(n).
_LEARNING_RATE = 0.03
# Weight deltas are quantized to this step before averaging, because integer sums are order-independent.
_RESOLUTION = 2.0**-24


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Pre-aggregate word counts over several slices, so a task emits each frequent word only a few times."""
    for words in itertools.batched(
        (split_words(chunk["text"])[0] for chunk in iter_text_slices(batches)), 8
    ):
        word_counts = pc.value_counts(pa.chunked_array(words))
        yield from (
            word_counts[start : start + 100_000].flatten()
            for start in range(0, len(word_counts), 100_000)
        )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by descending count ``n``, pruning most rows with a histogram before sorting."""
    bucket = floor(4 * log2("n"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    words_above = itertools.accumulate(
        (num_words for _, num_words in histogram), initial=0
    )
    min_bucket = min(
        (row[0] for row, num_words in zip(histogram, words_above) if num_words < limit),
        default=0,
    )
    top_words = (
        counts.filter(bucket >= min_bucket).orderBy(desc("n"), "word").limit(limit)
    )
    return top_words.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


@dataclass(frozen=True)
class Lexicon:
    """A size-bounded vocabulary: the frequent ``words``, most frequent first, and the symbol table.

    Symbol 0 is the end token, followed by the first ``own_symbols`` words, the suffixes in ``endings``, and a
    fallback for all other suffixes. ``masses`` sums count + 1 over each symbol's words. ``tokens`` and
    ``different`` are the total and distinct training token counts, and ``texts`` is the number of end tokens.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    endings: pa.Array
    masses: np.ndarray
    texts: int
    tokens: int
    different: int

    @classmethod
    def of(
        cls, counts: DataFrame, num_texts: int, num_symbols: int, max_words: int
    ) -> "Lexicon":
        """Build a lexicon from a DataFrame of every training ``word`` and its count ``n``."""
        bucket = floor(4 * log2("n"))
        is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
        histogram = sorted(
            counts.groupBy(bucket).agg(count("*"), F.sum("n")).collect(), reverse=True
        )
        cumulative_words = itertools.accumulate(
            num_words for _, num_words, _ in histogram
        )
        min_bucket = min(
            (
                row[0]
                for row, num_words in zip(histogram, cumulative_words)
                if num_words <= max_words
            ),
            default=math.inf,
        )
        top_words = _get_top_words(
            counts.filter(is_short), int(num_symbols * _WORD_SYMBOLS) - 1
        )
        other_words = counts
        for cutoff in top_words[-1:].to_pylist():
            is_after_cutoff = (col("n") < cutoff["n"]) | (
                (col("n") == cutoff["n"]) & (col("word") > cutoff["word"])
            )
            other_words = counts.filter(is_after_cutoff | ~is_short)
        frequent_words = pa.concat_tables(
            [top_words, other_words.filter(is_short & (bucket >= min_bucket)).toArrow()]
        )

        suffix_counts = other_words.groupBy(
            right("word", lit(_SUFFIX_CHARS)).alias("word")
        ).agg(expr("sum(n + 1) AS n"))
        suffixes = _get_top_words(
            materialize(suffix_counts, "endings"), num_symbols - len(top_words) - 2
        )
        vocab_size, num_tokens = (
            sum(row[column] for row in histogram) for column in (1, 2)
        )
        masses = [*(top_words["n"].to_numpy() + 1), *(suffixes["n"].to_numpy() + 1)]
        masses = [
            num_texts + 1,
            *masses,
            num_tokens + vocab_size + len(suffixes) + 1 - sum(masses),
        ]
        return cls(
            frequent_words["word"].combine_chunks().cast(pa.large_string()),
            frequent_words["n"].to_numpy(),
            len(top_words),
            suffixes["word"].combine_chunks().cast(pa.large_string()),
            np.array(masses, float),
            num_texts,
            num_tokens + num_texts,
            vocab_size + (num_texts > 0),
        )

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.masses) - 1)

    def encode(self, texts: pa.Array) -> tuple:
        """Return each text's symbols, token count, summed log10 symbol masses and lexicon counts, and rare words."""
        words, sizes = split_words(texts)
        word_ids = (
            pc.index_in(words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
            .astype(np.intp)
        )
        symbols = (word_ids + 1).astype(self.symbol_type)
        rare_indices = np.flatnonzero(word_ids == len(self.words))
        uses_suffix = word_ids >= self.own_symbols
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(words.filter(uses_suffix), -_SUFFIX_CHARS),
            self.endings,
        )
        symbols[uses_suffix] = (
            1 + self.own_symbols + suffix_ids.fill_null(len(self.endings)).to_numpy()
        )

        offsets = lengths_to_offsets(sizes)
        log_end_count = math.log10(self.texts + 1)
        log_masses = (
            reduce_rows(np.add, np.log10(self.masses).take(symbols), sizes)
            + log_end_count
        )
        log_counts = (
            reduce_rows(
                np.add, np.log10(np.append(self.counts, 0) + 1).take(word_ids), sizes
            )
            + log_end_count
        )
        sequences = buffer_to_strings(
            np.insert(symbols, offsets[1:], END),
            symbols.itemsize * lengths_to_offsets(sizes + 1),
        )
        return (
            sequences,
            sizes + 1,
            log_masses,
            log_counts,
            to_list_array(
                words.take(rare_indices), np.diff(rare_indices.searchsorted(offsets))
            ),
        )


def _schedule_rounds(num_shards: int) -> list[range]:
    """Split shards into rounds of 1, 2, 4 and so on. The last round includes any remainder too small for another."""
    starts = [(1 << i) - 1 for i in range((num_shards + 1).bit_length() - 1)]
    return list(itertools.starmap(range, itertools.pairwise([*starts, num_shards])))


def _train_round(
    network: Network,
    encoded: DataFrame,
    shards: range,
    lexicon: Lexicon,
    learning_rate: float,
) -> Network:
    """Train one replica per shard and return the network updated by the mean of their weight deltas."""
    spark = encoded.sparkSession
    symbol_type = lexicon.symbol_type
    shape = (network.units, network.classes)
    initial_weights = network.values

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            batch[run]
            for batch in batches
            for run in iter_equal_runs(batch["shard"].to_numpy())
        )
        deltas = np.zeros(len(initial_weights), np.int64)
        num_replicas = 0
        for _, shard in itertools.groupby(
            chunks, key=lambda chunk: chunk["shard"][0].as_py()
        ):
            replica = Network(*shape, initial_weights)
            num_replicas = num_replicas + 1
            replica.train(
                np.frombuffer(
                    b"".join(strings_to_buffer(chunk["symbols"])[0] for chunk in shard),
                    symbol_type,
                ),
                learning_rate,
            )
            deltas += np.rint((replica.values - initial_weights) / _RESOLUTION).astype(
                np.int64
            )
        if num_replicas:
            yield np.arange(len(initial_weights)), deltas, np.full(
                len(initial_weights), num_replicas
            )

    sequences = (
        encoded.filter(col("shard").between(shards[0], shards[-1]))
        .select("shard", "draw", "symbols")
        .distinct()
    )
    num_partitions = min(len(shards), get_shuffle_partitions(spark))
    partitioned = sequences.repartitionById(
        num_partitions, col("shard") % num_partitions
    ).sortWithinPartitions("shard", "draw", "symbols")
    grouped_deltas = map_batches(
        partitioned, train_partition, "place int, change bigint, copies bigint"
    ).groupBy("place")
    with shuffle_cleanup(spark):
        mean_deltas = (
            grouped_deltas.agg(expr("sum(change) / sum(copies) AS change"))
            .toArrow()
            .sort_by("place")
        )
    return (
        Network(
            *shape, initial_weights + _RESOLUTION * mean_deltas["change"].to_numpy()
        )
        if len(mean_deltas)
        else network
    )


def _encode_docs(
    docs: DataFrame, lexicon: Lexicon, shard_key: Column, num_shards: int
) -> DataFrame:
    """Encode texts as symbols and materialize them, so training and scoring don't tokenize them again.

    Rows with a non-null ``shard_key`` get a ``shard``. Files are sorted by shard, so a round can skip most other rows.
    """
    shared_lexicon = share(docs.sparkSession, lexicon)
    # Parquet can't store an empty struct, so always include a placeholder score field.
    passthrough = struct(
        *quoted_columns(docs.drop("text", *SCORE_COLUMNS)), lit(0).alias("score")
    )
    sharded_docs = docs.select(
        "text",
        shard_key.alias("draw"),
        pmod(shard_key, num_shards).cast("int").alias("shard"),
        passthrough.alias("own"),
    )
    schema = "symbols binary, n_tokens bigint, log_masses double, log_counts double, rare array<string>"
    encoded = annotate(
        sharded_docs, lambda texts: shared_lexicon.value.encode(texts), schema
    ).drop("text")
    return materialize(
        encoded.withColumn("row", monotonically_increasing_id()).sortWithinPartitions(
            "shard"
        ),
        "symbols",
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model: the full word count table, the size-bounded lexicon, and the network."""

    counts: DataFrame
    lexicon: Lexicon
    network: Network

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        units: int = 16,
        classes: int = 64,
        broadcast_words: int = BROADCAST_WORDS,
        shard_tokens: int = SHARD_TOKENS,
        seed: int = 42,
    ) -> tuple["LanguageModel", DataFrame]:
        """Count words and train for one epoch on the rows matching ``train_filter``, then ``score`` all rows.

        The network has ``units`` hidden units and ``classes`` squared symbols. Counts for at most
        ``broadcast_words`` words are broadcast and the rest are joined, which does not affect results.
        A shard has about ``shard_tokens`` tokens. Rows with the same ``doc_id`` and text are all counted, but
        are deduplicated for network training so that they can't dominate a shard.
        """
        if min(units, shard_tokens) < 1 or not 2 <= classes <= 181:
            raise ValueError(
                "units and shard_tokens must be at least 1, and classes from 2 to 181"
            )
        train_texts = docs.filter(train_filter).select(col("text").cast("string"))
        counts = (
            map_batches(train_texts, _count_words, "word string, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts = materialize(counts, "words")
        lexicon = Lexicon.of(counts, train_texts.count(), classes**2, broadcast_words)
        num_shards = max(math.ceil(lexicon.tokens / shard_tokens), 1)
        encoded = _encode_docs(
            docs,
            lexicon,
            when(train_filter, xxhash64(lit(seed), "doc_id", "text")),
            num_shards,
        )

        padding = np.full(classes**2 - len(lexicon.masses), 1e-12)
        network = Network.starting_from(np.append(lexicon.masses, padding), units, seed)
        for round_number, shards in enumerate(_schedule_rounds(num_shards), 1):
            network = _train_round(
                network,
                encoded,
                shards,
                lexicon,
                _LEARNING_RATE / math.sqrt(round_number),
            )
        model = cls(counts, lexicon, network)
        return model, model._scores(encoded)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the network and the counts of all training words to a new folder."""
        network = self.network
        metadata = {
            "units": network.units,
            "classes": network.classes,
            "texts": self.lexicon.texts,
        }
        weights = spark.createDataFrame(
            pa.table(
                {"place": np.arange(len(network.values)), "weight": network.values}
            )
        )
        save_model(
            spark,
            folder,
            type(self).__name__,
            metadata,
            counts=self.counts,
            weights=weights,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, broadcast_words: int = BROADCAST_WORDS
    ) -> "LanguageModel":
        """Load a model written by ``save``. Word counts stay in the folder and are read on every scoring run."""
        metadata = load_model_values(spark, folder, cls.__name__)
        counts = spark.read.parquet(f"{folder}/counts")
        lexicon = Lexicon.of(
            counts, metadata["texts"], metadata["classes"] ** 2, broadcast_words
        )
        weights = (
            spark.read.parquet(f"{folder}/weights")
            .toArrow()
            .sort_by("place")["weight"]
            .to_numpy()
        )
        return cls(
            counts, lexicon, Network(metadata["units"], metadata["classes"], weights)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, replacing ``text`` with the following columns.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the add-one smoothed
        unigram baseline. ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and
        ``train_tokens`` all training tokens. A null or empty text is just the end token, and the hidden state
        is carried through the whole of a long text. Duplicate rows are each scored, and empty input gives empty
        output. If there were no training rows, ``n_known`` and ``base_score`` are 0.
        """
        return self._scores(
            _encode_docs(docs, self.lexicon, lit(None).cast("bigint"), 1)
        )

    def _scores(self, encoded: DataFrame) -> DataFrame:
        lexicon = self.lexicon
        symbol_type = self.lexicon.symbol_type
        network_args = self.network.units, self.network.classes, self.network.values

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            network = Network(*network_args)
            for batch in batches:
                data, offsets = strings_to_buffer(batch["symbols"])
                log_likelihoods = network.log_likelihoods(
                    np.frombuffer(data, symbol_type), offsets // symbol_type.itemsize
                )
                yield batch["row"], log_likelihoods / math.log(10)

        network_scores = map_batches(
            encoded.select("row", "symbols"),
            score_partition,
            "row bigint, log_symbols double",
        )
        # Salt the join: a word that was rare or absent in training can still be a hot key in the scored texts.
        rare_stats = salted_join(
            encoded.select("row", explode("rare").alias("word")), self.counts, "word"
        ).groupBy("row")
        rare_stats = rare_stats.agg(
            count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )
        joined = (
            encoded.withColumn("rare", size("rare"))
            .join(network_scores, "row")
            .join(rare_stats, "row", "left")
        )

        log_counts = col("log_counts") + zeroifnull("log_rare")
        num_unknown = col("rare") - zeroifnull("rare_known") + int(lexicon.texts == 0)
        return joined.select(
            *(
                col("own")[name].alias(name)
                for name in encoded.schema["own"].dataType.names[:-1]
            ),
            "n_tokens",
            (col("n_tokens") - num_unknown).alias("n_known"),
            lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens") * math.log10(lexicon.tokens + lexicon.different + 1)
            ).alias("base_score"),
            (col("log_symbols") + log_counts - col("log_masses")).alias("score"),
        )
