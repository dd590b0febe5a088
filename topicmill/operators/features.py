"""Hashed word counts and their IDF weighting."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    arrow_udf,
    assert_true,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    nvl,
    sequence,
    size,
    sort_array,
    struct,
)

from topicmill.functions.batches import (
    Vectors,
    to_binary_array,
    to_list_array,
    count_runs,
    dictionary_encode,
    from_bytes,
    locate,
    reduce_rows,
)
from topicmill.functions.text import MAX_FEATURES, NUM_FEATURES, token_buckets
from topicmill.functions.vectors import TOTALS_BUCKET, VectorSource


def hashed_counts(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a vector of token counts per hash bucket for each ``text``.

    Buckets are sorted and counted within each row, so no shuffle is needed. Counts of tokens
    that hash to the same bucket are summed. Also supports streaming DataFrames.
    """

    def with_run_ends(hashes: Column) -> Column:
        positions = sequence(lit(1), size(hashes))
        ends = F.filter(
            positions, lambda end: ~get(hashes, end - 1).eqNullSafe(get(hashes, end))
        )
        return struct(hashes.alias("_hashes"), ends.alias("_ends"))

    def run_length(end: Column, run_index: Column) -> Column:
        return (end - nvl(get("_ends", run_index - 1), lit(0))).cast("double")

    sorted_buckets = sort_array(token_buckets(col("text"), num_features))
    # A generator keeps Spark from inlining the sort into the lambdas below.
    runs = lines.select("*", inline(F.transform(array(sorted_buckets), with_run_ends)))
    buckets = F.transform("_ends", lambda end: get("_hashes", end - 1))
    return runs.withColumns(
        {"buckets": buckets, "weights": F.transform("_ends", run_length)}
    ).drop("_hashes", "_ends")


def with_buckets(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the distinct, unsorted ``buckets`` of each ``text``, which is enough to compute document frequencies."""
    return lines.withColumn(
        "buckets", array_distinct(token_buckets(col("text"), num_features))
    )


def hash_texts(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Replace each ``text`` with ``hashes``, its sorted token buckets packed into a byte string.

    A job that fits several models on the same texts can cache them in this form and tokenize them only once.
    """

    @arrow_udf("binary")
    def pack_buckets(sorted_buckets: pa.Array) -> pa.Array:
        return to_binary_array(sorted_buckets)

    return lines.withColumn(
        "hashes", pack_buckets(sort_array(token_buckets(col("text"), num_features)))
    ).drop("text")


def _document_frequencies_from_hashes(
    hashed: DataFrame, num_features: int
) -> DataFrame:
    """Compute ``document_frequencies`` from the output of ``hash_texts``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(num_features, np.int64)
        num_documents = 0
        for batch in batches:
            np.add.at(
                frequencies,
                count_runs(from_bytes(batch["hashes"]))[0].flatten().to_numpy(),
                1,
            )
            num_documents += len(batch)
        used_buckets = np.flatnonzero(frequencies)
        columns = [
            np.append(TOTALS_BUCKET, used_buckets).astype(np.int32),
            np.append(num_documents, frequencies[used_buckets]),
        ]
        yield pa.record_batch(columns, ["bucket", "df"])

    partial_counts = hashed.select("hashes").mapInArrow(
        count_partition, "bucket int, df bigint"
    )
    return partial_counts.groupBy("bucket").agg(F.sum("df").alias("df"))


def document_frequencies(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Count the documents whose ``buckets`` contain each bucket, as ``(*group_cols, bucket, df)``.

    The ``TOTALS_BUCKET`` row holds the total document count. Tables of this form can be added and subtracted.
    """
    exploded = documents.select(
        *group_cols, explode(array_append("buckets", TOTALS_BUCKET)).alias("bucket")
    )
    return exploded.groupBy(*group_cols, "bucket").agg(count("*").alias("df"))


def with_idf(frequencies: DataFrame, frequency_col: str = "df") -> DataFrame:
    """Add ``idf``, ln((total + 1) / (df + 1)), to a ``document_frequencies`` table and drop its totals row.

    The table is read twice, so it should be stored or materialized.
    """
    is_totals_row = col("bucket") == TOTALS_BUCKET
    num_documents = frequencies.filter(is_totals_row).agg(F.max(frequency_col)).scalar()
    return frequencies.filter(~is_totals_row).withColumn(
        "idf", log((num_documents + 1) / (col(frequency_col) + 1))
    )


@dataclass(frozen=True)
class IdfModel:
    """Document frequencies of a corpus.

    The model has at most ``MAX_FEATURES`` entries regardless of corpus size, so it is safe
    to collect and broadcast.
    """

    documents: int
    buckets: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "IdfModel":
        """Fit on the output of ``with_buckets`` or ``hashed_counts``, including duplicate and token-free documents."""
        return cls.from_table(document_frequencies(documents))

    @classmethod
    def from_table(cls, frequencies: DataFrame) -> "IdfModel":
        """Load the model from a ``document_frequencies`` table."""
        in_range = col("bucket").between(TOTALS_BUCKET, MAX_FEATURES - 1)
        validated = frequencies.filter(
            assert_true(in_range, f"buckets must lie below {MAX_FEATURES}").isNull()
        )
        return cls.from_arrow(validated.select("bucket", "df").toArrow())

    @classmethod
    def from_arrow(cls, frequencies: pa.Table) -> "IdfModel":
        sorted_table = frequencies.sort_by("bucket")
        buckets = sorted_table["bucket"].to_numpy()
        counts = sorted_table["df"].to_numpy()
        is_feature = buckets != TOTALS_BUCKET
        return cls(
            int(counts[~is_feature].sum()), buckets[is_feature], counts[is_feature]
        )

    @property
    def weighted_buckets(self) -> np.ndarray:
        """The buckets used by the corpus's TF-IDF vectors, which excludes those present in every document."""
        return self.buckets[self.frequencies < self.documents]

    @property
    def weightless_buckets(self) -> np.ndarray:
        """The buckets present in every document (zero IDF). Vectors that differ only in these become identical."""
        return self.buckets[self.frequencies == self.documents]

    def factors(self, buckets: np.ndarray) -> np.ndarray:
        """Return the IDF of each given bucket. Unseen buckets have a document frequency of zero."""
        return np.log((self.documents + 1) / (self._frequencies_of(buckets) + 1))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame that ``from_table`` can load."""
        buckets = np.append(TOTALS_BUCKET, self.buckets).astype(np.int32)
        packed = pa.table(
            {"bucket": [buckets], "df": [np.append(self.documents, self.frequencies)]}
        )
        return spark.createDataFrame(packed).select(inline(arrays_zip("bucket", "df")))

    def transform(self, counts: DataFrame) -> DataFrame:
        """Multiply count vectors by their buckets' IDF, and drop the weights that become zero."""
        return self.weighing(counts.sparkSession, VectorSource.stored()).add_to(counts)

    def weighing(
        self, spark: SparkSession, counts: VectorSource, unit_length: bool = False
    ) -> VectorSource:
        """Return a source that decodes ``counts`` and applies IDF weighting in a single Python call."""
        model_bc = spark.sparkContext.broadcast(
            (self.documents, self.buckets, self.frequencies)
        )
        decode = counts.decode
        return VectorSource(
            counts.columns,
            lambda *batch: IdfModel(*model_bc.value).weigh(
                *decode(*batch), unit_length
            ),
        )

    def weigh(
        self, buckets: pa.ListArray, counts: pa.ListArray, unit_length: bool = False
    ) -> Vectors:
        """Apply IDF weighting to one Arrow batch of count vectors."""
        lengths = buckets.value_lengths().to_numpy()
        flat_buckets = buckets.flatten()
        values = counts.flatten().to_numpy()
        distinct_buckets, indices = dictionary_encode(buckets)
        factors = self.factors(distinct_buckets)[indices]
        is_nonzero = factors != 0
        if not is_nonzero.all():
            lengths = reduce_rows(np.add, is_nonzero.astype(np.int32), lengths)
            flat_buckets = flat_buckets.filter(is_nonzero)
            values = values[is_nonzero]
            factors = factors[is_nonzero]
        if unit_length:
            # Divide by the largest count first so that proportional vectors give bit-identical results.
            weights = (
                values
                / np.repeat(reduce_rows(np.maximum, values, lengths), lengths)
                * factors
            )
            weights /= np.repeat(
                np.sqrt(reduce_rows(np.add, weights * weights, lengths)), lengths
            )
        else:
            weights = values * factors
        return to_list_array(flat_buckets, lengths), to_list_array(weights, lengths)

    def count_unseen(self, spark: SparkSession, buckets: Column) -> Column:
        """Count the elements of a bucket array that do not occur in the corpus."""
        model_bc = spark.sparkContext.broadcast(
            (self.documents, self.buckets, self.frequencies)
        )

        @arrow_udf("int")
        def count_unseen_buckets(bucket_lists: pa.Array) -> pa.Array:
            distinct_buckets, indices = dictionary_encode(bucket_lists)
            is_unseen = (
                IdfModel(*model_bc.value)._frequencies_of(distinct_buckets) == 0
            ).astype(np.int32)[indices]
            return pa.array(
                reduce_rows(np.add, is_unseen, bucket_lists.value_lengths().to_numpy())
            )

        return count_unseen_buckets(buckets)

    def _frequencies_of(self, buckets: np.ndarray) -> np.ndarray:
        seen, positions = locate(self.buckets, buckets)
        frequencies = np.zeros(len(buckets))
        frequencies[seen] = self.frequencies[positions]
        return frequencies


@dataclass(frozen=True)
class TextFeatures:
    """Vectorizes ``text`` as hashed counts, with optional IDF weighting and L2 normalization.

    With ``from_hashes`` the input must come from ``hash_texts``, with the same ``num_features``.
    """

    num_features: int = NUM_FEATURES
    idf: IdfModel | None = None
    unit_length: bool = False
    from_hashes: bool = False

    def __post_init__(self):
        if self.unit_length and not self.idf:
            raise ValueError("only TF-IDF vectors can be scaled to length 1")

    @classmethod
    def tfidf(
        cls,
        lines: DataFrame,
        num_features: int = NUM_FEATURES,
        unit_length: bool = False,
        from_hashes: bool = False,
    ) -> "TextFeatures":
        """Create a TF-IDF vectorizer with IDF weights fitted on ``lines``."""
        if from_hashes:
            idf = IdfModel.from_table(
                _document_frequencies_from_hashes(lines, num_features)
            )
        else:
            idf = IdfModel.fit(with_buckets(lines, num_features))
        return cls(num_features, idf, unit_length, from_hashes)

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add the feature vector of each ``text``."""
        if self.idf or self.from_hashes:
            return self.source(lines.sparkSession).add_to(lines)
        return hashed_counts(lines, self.num_features)

    def source(self, spark: SparkSession) -> VectorSource:
        """Return a vector source. Spark tokenizes, hashes and sorts; the consuming Python call counts and weights."""
        if self.from_hashes:
            counts = VectorSource(
                [col("hashes")], lambda hashes: count_runs(from_bytes(hashes))
            )
        else:
            counts = VectorSource(
                [sort_array(token_buckets(col("text"), self.num_features))], count_runs
            )
        return (
            self.idf.weighing(spark, counts, self.unit_length) if self.idf else counts
        )


WORD_COUNTS = TextFeatures()
