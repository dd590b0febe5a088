"""Spark execution helpers: size-bounded Arrow batches, materialized intermediate results and skew joins."""

import ctypes
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    nvl2,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.llm.arrays import SLICE_BYTES, slice_by_bytes
from topicmill.runtime import (
    MAX_LOOKUP_BYTES,
    changed_settings,
    new_shared_path,
    get_size_limit,
)
from topicmill.sources.filesystem import FileSystem

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local property, so jobs that share a session keep their intermediate results isolated.
_STEPS_FOLDER_CONF = "topicmill.stepsFolder"

# A join key gets one salt value per this many rows, or per this fraction of all rows, whichever is more rows.
ROWS_PER_SALT = 50_000
ROW_FRACTION_PER_SALT = 1e-6

# Approximate per-row overhead in a broadcast hash table, excluding the row's values.
_HASHED_ROW_BYTES = 64


class _PickleByValue:
    """A wrapper that serializes an object along with its code and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for long texts, unless already configured. Spark's default assumes short rows."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name("fields", df)
    df = df.withColumn(struct_col, struct)
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` to every row. ``func`` computes them from a size-bounded slice of texts."""
    _limit_arrow_batch_size(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _to_record_batch(func(texts[row_slice]), arrow_schema)
                for row_slice in slice_by_bytes(texts)
            ]
            yield pa.concat_batches(results).to_struct_array()
        _release_memory()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return with_struct_fields(
        docs,
        arrow_udf(annotate_batches, struct_type).asNondeterministic()(
            col("text").cast("string")
        ),
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches. It must yield columns matching ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``key`` group to produce columns matching ``schema``. Callers must keep groups small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded amount of ``text``, regardless of the session's batch size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as the action finishes."""
    return changed_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


@contextmanager
def own_steps(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit. Anything needed afterwards must be written elsewhere."""
    cleanup = FileSystem(spark).make_folder(
        steps_dir := new_shared_path(spark, "steps")
    )
    previous_dir = spark.sparkContext.getLocalProperty(_STEPS_FOLDER_CONF)
    spark.sparkContext.setLocalProperty(_STEPS_FOLDER_CONF, steps_dir)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_STEPS_FOLDER_CONF, previous_dir)
        cleanup()


def new_step_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, to be cleaned up by the innermost ``own_steps`` context."""
    steps_dir = spark.sparkContext.getLocalProperty(_STEPS_FOLDER_CONF)
    return (
        f"{steps_dir}/{label}-{uuid.uuid4().hex}"
        if steps_dir
        else new_shared_path(spark, label)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning in later steps.
    """
    return materialize_at(df, new_step_path(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Like ``materialize``, but write to ``path``, which must not already exist."""
    spark = df.sparkSession
    with shuffle_cleanup(spark):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``facts`` to spread their rows across tasks.

    Each hot key accounts for over ``ROW_FRACTION_PER_SALT`` of the rows, so there are few enough to broadcast.
    Unless ``counts`` provides each key's ``count``, ``facts`` is rescanned to compute it and should be cheap to read.
    Spark auto-broadcasts a side with small files unless ``may_broadcast`` is false.
    """
    num_salts_col, salt_col, hash_col = (
        unique_column_name(name, facts, table) for name in ("salts", "salt", "hashed")
    )
    total_df = facts.agg(count("*")) if counts is None else counts.agg(F.sum("count"))
    counts = facts.groupBy(key).count() if counts is None else counts
    required_salts = ceil(
        col("count")
        / greatest(total_df.scalar() * ROW_FRACTION_PER_SALT, lit(ROWS_PER_SALT))
    )
    hot_keys_df = counts.where(col("count") > ROWS_PER_SALT).select(
        xxhash64(key).alias(hash_col), required_salts.alias(num_salts_col)
    )
    hot_keys_df = broadcast(
        hot_keys_df.where(col(num_salts_col) > 1)
        .groupBy(hash_col)
        .agg(F.max(num_salts_col).alias(num_salts_col))
    )

    # Derive the salt only from the row's values, so a retried task sends every row to the same partition.
    dtypes = (dtype for _, dtype in facts.dtypes)
    num_salts = coalesce(num_salts_col, lit(1))
    hashable_cols = [
        column
        for column, dtype in zip(quoted_columns(facts), dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    is_hot_key = xxhash64(
        col(key).cast(facts.schema[key].dataType.simpleString())
    ) == col(hash_col)
    facts = facts.join(hot_keys_df, is_hot_key, "left").withColumn(
        salt_col, nvl2(num_salts_col, pmod(xxhash64(*hashable_cols), num_salts), lit(0))
    )
    table = table.join(hot_keys_df, is_hot_key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    table = table if may_broadcast else table.hint("merge")
    return (
        facts.drop(hash_col, num_salts_col)
        .join(table.drop(hash_col, num_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def broadcast_or_salted_join(
    facts: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast join a materialized ``table`` to ``facts`` if it fits the size limit, otherwise use ``salted_join``."""
    estimated_bytes = (
        table.agg(
            F.sum(octet_length(to_json(F.struct("*"))) + _HASHED_ROW_BYTES)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= get_size_limit(facts.sparkSession, MAX_LOOKUP_BYTES):
        return facts.join(broadcast(table), key, how)
    return salted_join(facts, table, key, how)
