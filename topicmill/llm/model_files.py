"""Persist trained models to shared storage so that later crawls can reuse them.

A model is a folder of Parquet tables and a JSON metadata file, which is written last as the commit marker.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.filesystem import FileSystem

METADATA_FILE = "model.json"


def save_model(
    spark: SparkSession, folder: str, kind: str, values: dict, **tables: DataFrame
) -> None:
    """Write each table to a subfolder named after it, then ``values`` as metadata. Fail if ``folder`` isn't empty."""
    fs = FileSystem(spark)
    if fs.names(folder):
        raise FileExistsError(f"{folder} already holds files")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    fs.publish_text(f"{folder}/{METADATA_FILE}", json.dumps({"kind": kind, **values}))


def load_model_values(spark: SparkSession, folder: str, kind: str) -> dict:
    """Load the metadata ``values`` of a committed model, validating that it is of the expected ``kind``."""
    fs = FileSystem(spark)
    metadata_path = f"{folder}/{METADATA_FILE}"
    if not fs.exists(metadata_path):
        raise FileNotFoundError(f"{folder} holds no finished model")
    values = json.loads(fs.read_text(metadata_path))
    if (actual_kind := values.pop("kind", None)) != kind:
        raise ValueError(f"{folder} holds a {actual_kind}, not a {kind}")
    return values
