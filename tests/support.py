"""Helpers for building small test DataFrames and comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.operators.centroids import Centroids
from topicmill.operators.relational import create_local_df
from topicmill.operators.vectors import to_sparse
from topicmill.sources.tables import SCHEMAS


def make_lines(spark, texts):
    return create_local_df(spark, enumerate(texts), "line_id bigint, text string")


def make_vectors(spark, points):
    """Build a DataFrame of sparse vectors from dense points or scalars, with ``vec_id`` starting at 0."""
    rows = enumerate(np.atleast_1d(point).astype(float).tolist() for point in points)
    return to_sparse(
        create_local_df(spark, rows, "vec_id bigint, values array<double>"), "values"
    )


def make_centroids(spark, points):
    """Build centroids with cluster IDs starting at 1."""
    rows = [
        (cluster_id, bucket, float(weight))
        for cluster_id, point in enumerate(points, 1)
        for bucket, weight in enumerate(np.atleast_1d(point))
    ]
    return Centroids.from_table(
        create_local_df(spark, rows, SCHEMAS["start_centroids"])
    )


def write_rows(data_dir, table_name, rows):
    """Write dict rows to Parquet using the table's schema in ``SCHEMAS``. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{table_name}.parquet"
    )


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_text_files(directory):
    files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8-sig").split("\n")[:-1]
    ]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if (Path(data_dir) / f"{table_name}.parquet").exists():
                connection.register(
                    table_name, pq.read_table(Path(data_dir) / f"{table_name}.parquet")
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_normalize_value(row) for row in result]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, np.ndarray | np.generic):
        value = value.tolist()
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _mask_floats(value):
    if isinstance(value, tuple):
        return tuple(map(_mask_floats, value))
    return None if isinstance(value, float) else value


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(collect_rows(rows), key=lambda row: (repr(_mask_floats(row)), repr(row)))
        for rows in (actual, expected)
    )
    assert [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ][:3] == []
    assert len(actual) == len(expected)


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
