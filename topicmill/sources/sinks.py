"""Output writers that reject non-empty directories unless a job is overwriting its own previous output."""

import posixpath

from pyspark.sql import DataFrame

from topicmill.runtime import materialize
from topicmill.sources.filesystem import FileSystem

# Marks a directory that the job's next run may overwrite. Readers skip names with a leading underscore.
REPLACEABLE_MARKER = "_REPLACEABLE"
_WRITING, _WRITTEN = "writing", "written"


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    replace: bool = False,
) -> None:
    """Write to a new or empty directory or, with ``replace``, overwrite output also written with ``replace``.

    Other files are never overwritten, so a mistyped path can't cause data loss. The new rows are
    materialized before the old files are deleted. Overwriting also deletes the marker, so a state
    file next to the directory tracks the in-progress write and lets a retry complete it.
    """
    fs, (parent, name) = FileSystem(df.sparkSession), posixpath.split(path.rstrip("/"))
    state_path = posixpath.join(parent, f"_{name}.state")
    was_interrupted = (
        replace and fs.exists(state_path) and fs.read_text(state_path) == _WRITING
    )
    should_overwrite = was_interrupted or (
        replace and fs.exists(f"{path}/{REPLACEABLE_MARKER}")
    )
    if not should_overwrite and fs.names(path):
        raise FileExistsError(f"{path} already holds files")
    writer = (
        materialize(df).write.mode("overwrite")
        if should_overwrite
        else df.write.mode("append")
    )
    if replace:
        fs.write_text(state_path, _WRITING)
    writer.option("partitionOverwriteMode", "static").save(
        path, file_format, partitionBy=partition_by
    )
    if replace:
        fs.write_text(f"{path}/{REPLACEABLE_MARKER}", "")
        fs.write_text(state_path, _WRITTEN)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, replace: bool = False
) -> DataFrame:
    """Write a Parquet table to ``path`` and return a DataFrame that reads it back."""
    write_folder(df, path, "parquet", partition_by, replace)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
