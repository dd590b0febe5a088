"""Run a batch of clustering requests on one corpus, from a table of raw user-supplied arguments."""

import itertools
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, when

from topicmill.operators.estimators import ModelTooLarge
from topicmill.operators.relational import create_local_df
from topicmill.operators.seeding import TooFewVectors
from topicmill.plans.clustering import Corpus, Mode, Run
from topicmill.runtime import materialize
from topicmill.sources.filesystem import FileSystem
from topicmill.sources.reports import report_to_json

ARGUMENT_COLUMNS = ["mode", "k", "iterations"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into ``(request_id, mode, k, iterations, fault)``; ``fault`` is null for valid requests."""
    mode = col("run_mode")
    k = _parse_int("num_clusters")
    iterations = _parse_int("iterations")
    min_iterations = coalesce(
        *(when(mode == supported.value, supported.min_iterations) for supported in Mode)
    )
    error = (
        when(min_iterations.isNull(), "bad_mode")
        .when(k.isNull() | (k < 1), "bad_clusters")
        .when(iterations.isNull() | (iterations < min_iterations), "bad_iterations")
    )
    return requests.select("request_id", mode, k, iterations, error).toDF(
        "request_id", *ARGUMENT_COLUMNS, "fault"
    )


def _parse_int(col_name: str) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer. Returns null for anything else."""
    return when(col(col_name).rlike(r"\A[+-]?[0-9]+\z"), col(col_name).try_cast("int"))


def run_requests(
    requests: DataFrame, lines: DataFrame, report_folder: str
) -> DataFrame:
    """Run every valid request and write its report to ``report_folder/request-<id>.json``.

    All requests are validated first, and those with the same parsed arguments share one run. Returns
    ``(request_id, status, algorithm, members, wsse)``; a rejected request has only its status.
    Requests are sorted by their arguments, so only one report is held in memory at a time.
    """
    spark = requests.sparkSession
    fs = FileSystem(spark)
    validated = materialize(validate_requests(requests))
    valid_rows = (
        validated.filter(col("fault").isNull())
        .orderBy(*ARGUMENT_COLUMNS)
        .toLocalIterator()
    )
    outcomes = []
    with Corpus(lines) as corpus:
        for (mode, k, iterations), request_group in itertools.groupby(
            valid_rows, key=itemgetter(*ARGUMENT_COLUMNS)
        ):
            report, *outcome = _try_run(corpus, Run(Mode(mode), k, iterations))
            outcomes.append((mode, k, iterations, *outcome))
            for request in request_group if report else ():
                fs.write_text(
                    f"{report_folder}/request-{request.request_id}.json", report
                )

    schema = "mode string, k int, iterations int, status string, algorithm string, members bigint, wsse double"
    results = validated.join(
        create_local_df(spark, outcomes, schema), ARGUMENT_COLUMNS, "left"
    )
    return results.select(
        "request_id",
        coalesce("fault", "status").alias("status"),
        "algorithm",
        "members",
        "wsse",
    )


def _try_run(corpus: Corpus, config: Run) -> tuple:
    """Attempt a run and return its report JSON, status, algorithm, member count and WSSE."""
    try:
        report = corpus.report(config)
    except TooFewVectors:
        return None, "too_few_vectors", None, None, None
    except ModelTooLarge:
        return None, "too_many_clusters", None, None, None
    member_count = aggregate(
        "clusters.size", lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return tuple(
        report.select(
            report_to_json(), lit("done"), "algorithm", member_count, "wsse"
        ).first()
    )
