"""Runtime helpers for shared storage, checkpointing, caching and size limits."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

MAX_MODEL_CELLS = "spark.topicmill.maxBroadcastCells"
MAX_LOOKUP_BYTES = "spark.topicmill.maxBroadcastBytes"
MAX_FITTED_CELLS = "spark.topicmill.maxFittedCells"

_DEFAULT_LIMITS = {
    MAX_MODEL_CELLS: 1 << 24,
    MAX_LOOKUP_BYTES: 64 << 20,
    MAX_FITTED_CELLS: 1 << 28,
}

# Cap on the data collected to the driver per iteration, as a fraction of the model size limit.
_MAX_COLLECT_FRACTION = 1 / 16

# Target number of vectors per task. Smaller tables are split across the cores, subject to the minimum.
ROWS_PER_TASK = 100_000
MIN_ROWS_PER_TASK = 2_500


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Return a size limit from the session config, falling back to its default.

    ``MAX_MODEL_CELLS`` limits clusters times buckets in a broadcast model (128 MiB of doubles by
    default), and ``MAX_LOOKUP_BYTES`` limits a broadcast lookup table. Both only affect plan selection.
    ``MAX_FITTED_CELLS`` limits the dense centroids fitted by MLlib; larger models are rejected.
    """
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def is_cheap_to_collect(spark: SparkSession, num_cells: int) -> bool:
    """Return whether the driver can collect ``num_cells`` values per iteration. If not, use shared storage."""
    return num_cells <= _MAX_COLLECT_FRACTION * get_size_limit(spark, MAX_MODEL_CELLS)


@contextmanager
def changed_settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="topicmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/topicmill/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def persisted(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block.

    Partitions on a lost executor are recomputed from lineage. Materialize any result needed after
    the block while still inside it, or the DataFrame will be recomputed.
    """
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``persisted``, but coalesce small partitions to avoid unnecessary tasks on each scan."""
    with persisted(frame):
        n_rows = frame.count()
        cores = frame.sparkSession.sparkContext.defaultParallelism
        yield frame.coalesce(
            max(
                math.ceil(n_rows / ROWS_PER_TASK),
                min(cores, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
                2,
            )
        )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits; otherwise return it unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan
