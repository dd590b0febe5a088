"""Run pipeline stages sequentially, with support for resuming from the last completed stage."""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from topicmill.llm.execution import own_steps, new_step_path, materialize_at
from topicmill.sources.filesystem import FileSystem

StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]
Stage = tuple[str, StageFunction]


class PipelineResult(NamedTuple):
    """The final stage's output and the output row count of each stage."""

    result: DataFrame
    rows: dict[str, int]


def _run_stage(
    stage: StageFunction, docs: DataFrame, data_dir: str, output_path: str
) -> DataFrame:
    """Materialize a stage's output and clean up its intermediate tables."""
    with own_steps(docs.sparkSession):
        return materialize_at(stage(docs.sparkSession, docs, data_dir), output_path)


def run_stages(docs: DataFrame, stages: Sequence[Stage], data_dir: str) -> DataFrame:
    """Apply the stages to ``docs``, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next stage completes, so only the final table remains, or none on failure.
    This ensures that no copy of a text is retained after the stage that drops or redacts it.
    """
    spark, cleanups = docs.sparkSession, []
    try:
        for name, stage in stages:
            cleanups.append(
                FileSystem(spark).make_folder(stage_dir := new_step_path(spark, name))
            )
            docs = _run_stage(stage, docs, data_dir, f"{stage_dir}/table")
            if len(cleanups) > 1:
                cleanups.pop(0)()
        cleanups.clear()
    finally:
        for cleanup in cleanups:
            cleanup()
    return docs


def _file_checksum(
    spark: SparkSession, data_dir: str, tables: Sequence[str] | None
) -> str:
    """Changes when a file of these tables is added, removed or written again. No file is opened."""
    names = [
        name for name in FileSystem(spark).names(data_dir) if name.endswith(".parquet")
    ]
    paths = [
        f"{data_dir}/{name}"
        for name in names
        if tables is None or name.removesuffix(".parquet") in tables
    ]
    if not paths:
        return ""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.sum(xxhash64("path", "length", "modificationTime").cast("decimal(38)"))
        ).first()[0]
    )


def run_resumable(
    docs: DataFrame,
    stages: Sequence[Stage],
    data_dir: str,
    run_dir: str,
    tables: Sequence[str] | None = None,
) -> PipelineResult:
    """Apply the stages to ``docs``, checkpointing each output in ``run_dir`` and skipping completed stages.

    A stage is complete once its commit marker, ``<number>-<name>.json``, points to its table. Each attempt
    writes a new table, so partial output from an interrupted attempt is never read and nothing is overwritten.

    Markers written for different input or upstream stages are rejected. The input fingerprint covers the files
    of ``docs`` and the path, size and modification time of every file in ``tables``, the tables in ``data_dir``
    that the stages read (by default, all its Parquet tables). Use a new ``run_dir`` after changing a stage's code.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession)
    row_counts = {}
    inputs = [
        fs.uri(data_dir),
        sorted(docs.inputFiles()),
        _file_checksum(spark, data_dir, tables),
    ]
    lineage = hashlib.sha256(json.dumps(inputs).encode())
    for number, (name, stage) in enumerate(stages, 1):
        stage_id = f"{number}-{name}"
        lineage.update(stage_id.encode())
        if not fs.exists(marker_path := f"{run_dir}/{stage_id}.json"):
            table = f"{stage_id}-{uuid.uuid4().hex}"
            count = _run_stage(stage, docs, data_dir, f"{run_dir}/{table}").count()
            fs.publish_text(
                marker_path,
                json.dumps(
                    {"lineage": lineage.hexdigest(), "table": table, "rows": count}
                ),
            )
        marker = json.loads(fs.read_text(marker_path))
        if marker["lineage"] != lineage.hexdigest():
            raise ValueError(
                f"{run_dir} holds a run on other input or with other stages"
            )
        docs, row_counts[name] = (
            spark.read.parquet(f"{run_dir}/{marker['table']}"),
            marker["rows"],
        )
    return PipelineResult(docs, row_counts)
