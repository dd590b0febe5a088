"""Cluster sizes and errors, and the report that joins them with top terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
)

from topicmill.functions.vectors import TOTALS_BUCKET, entries
from topicmill.operators.vectors import summarize_copies
from topicmill.runtime import materialize

# Errors against fitted centroids are reported as 0 below this threshold.
ERROR_EPSILON = 1e-6


def zero_if_negligible(col_name: str, threshold: float = ERROR_EPSILON) -> Column:
    return when(col(col_name) < threshold, 0.0).otherwise(col(col_name)).alias(col_name)


def distinct_members(assigned_df: DataFrame) -> DataFrame:
    """Return ``(copies, cluster_id, sq_dist)`` for each distinct assigned vector."""
    return summarize_copies(
        assigned_df,
        F.min("cluster_id").alias("cluster_id"),
        F.min("sq_dist").alias("sq_dist"),
    )


def sizes_and_errors(assigned_df: DataFrame) -> DataFrame:
    """Return ``(cluster_id, size, error)`` for each non-empty cluster, where ``error`` is the sum of ``sq_dist``."""
    return assigned_df.groupBy("cluster_id").agg(
        count("*").alias("size"), F.sum("sq_dist").alias("error")
    )


def fill_missing_clusters(totals_df: DataFrame, cluster_ids_df: DataFrame) -> DataFrame:
    """Return totals for every cluster in ``cluster_ids_df``, filling missing ones with zeros."""
    return cluster_ids_df.join(totals_df, "cluster_id", "left").fillna(0)


def cluster_totals(assigned_df: DataFrame, cluster_ids_df: DataFrame) -> DataFrame:
    """Return ``(cluster_id, size, error)`` for every cluster in ``cluster_ids_df``, including empty ones."""
    return fill_missing_clusters(sizes_and_errors(assigned_df), cluster_ids_df)


def totals_and_sums(
    assigned_df: DataFrame, cluster_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute ``cluster_totals`` and the per-cluster vector sums in a single scan."""
    is_totals_row = col("bucket") == TOTALS_BUCKET
    grouped = assigned_df.select("cluster_id", "sq_dist", entries(tally=True)).groupBy(
        "cluster_id", "bucket"
    )
    sums_df = materialize(
        grouped.agg(F.sum("weight").alias("weight"), F.sum("sq_dist").alias("error"))
    )
    totals_df = sums_df.filter(is_totals_row).select(
        "cluster_id", col("weight").cast("bigint").alias("size"), "error"
    )
    return fill_missing_clusters(totals_df, cluster_ids_df), sums_df.filter(
        ~is_totals_row
    ).drop("error")


def nest_report(algorithm: str, totals_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Build the report as a single row of ``(algorithm, wsse, clusters)``.

    ``clusters`` is an array of ``(id, size, error, terms)`` ordered by cluster_id, with IDs renumbered from 1.
    """
    cluster_struct = struct(
        "cluster_id", "size", "error", nvl("terms", array()).alias("terms")
    )
    clusters = transform(
        sort_array(collect_list(cluster_struct)),
        lambda row, i: struct(
            (i + 1).alias("id"),
            *(row[name].alias(name) for name in ("size", "error", "terms"))
        ),
    )
    return totals_df.join(terms_df, "cluster_id", "left").agg(
        lit(algorithm).alias("algorithm"),
        nvl(F.sum("error"), lit(0.0)).alias("wsse"),
        clusters.alias("clusters"),
    )


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Flatten a nested report to one row per cluster: ``(algorithm, wsse, id, size, error, terms)``."""
    return report_df.select("algorithm", "wsse", inline("clusters"))
