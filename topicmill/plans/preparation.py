"""Jobs that turn raw reviews into corpus files and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from topicmill.functions.text import DEFAULT_SEED
from topicmill.operators.corpus import sample_reviews, normalize, prepare_reviews
from topicmill.operators.relational import create_local_df
from topicmill.runtime import persisted
from topicmill.sources.review_json import REVIEW_COLUMNS, parse_reviews
from topicmill.sources.sinks import write_table
from topicmill.sources.text_files import read_lines, write_lines

OUTCOMES = ("repeated", "malformed", "no_text", "too_short", "written")


def write_corpus(reviews: DataFrame, folder: str) -> None:
    """Write one line of cleaned text per review that meets the minimum length, overwriting previous output."""
    write_lines(prepare_reviews(reviews), "text", folder, replace=True)


def write_extracts(
    reviews: DataFrame, sizes: dict[str, int], folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a reproducible random sample of each named size to ``folder/<name>``.

    Smaller samples are subsets of larger ones. Returns ``(extract_name, review_id, text)``.
    """
    sampled = sample_reviews(reviews, max(sizes.values()), seed)
    for name, size in sizes.items():
        write_lines(sampled.filter(col("place") <= size), "text", f"{folder}/{name}")
    extract_names = array_compact(
        array(*(when(col("place") <= size, name) for name, size in sizes.items()))
    )
    return sampled.select(
        explode(extract_names).alias("extract_name"), "review_id", "text"
    )


def load_dump(dump: DataFrame, table_folder: str, quarantine_folder: str) -> DataFrame:
    """Parse ``(dump_id, payload)`` rows into a review table, and quarantine those without id or text.

    Returns every row as stored, with a ``status`` of ok, malformed, no_id or no_text.
    """
    status = (
        when(col("malformed"), "malformed")
        .when(col("review_id").isNull(), "no_id")
        .when(col("text").isNull(), "no_text")
        .otherwise("ok")
    )
    rejected_payload = when(status != "ok", col("payload")).alias("payload")
    parsed = parse_reviews(dump).select(
        "dump_id", status.alias("status"), *REVIEW_COLUMNS, rejected_payload
    )
    with persisted(parsed):
        accepted = write_table(
            parsed.filter("status = 'ok'").drop("status", "payload"), table_folder
        )
        rejected = write_table(parsed.filter("status != 'ok'"), quarantine_folder)
    return rejected.drop("payload").unionByName(
        accepted.withColumn("status", lit("ok"))
    )


def export_to_corpus(
    spark: SparkSession, export_path: str, corpus_folder: str, quarantine_folder: str
) -> DataFrame:
    """Convert JSON Lines files to corpus files, and count all non-blank lines by outcome.

    Malformed lines are quarantined unchanged. Returns ``(outcome, n_lines, n_words)`` for each
    of the ``OUTCOMES``, after reconciling the written count against the corpus files.
    """
    payloads = (
        spark.read.text(export_path).toDF("payload").filter(col("payload").rlike(r"\S"))
    )
    outcome = (
        when(col("malformed"), "malformed")
        .when(col("clean_text").isNull(), "no_text")
        .when(~col("kept"), "too_short")
        .otherwise("written")
    )
    output = when(col("malformed"), col("payload")).when(col("kept"), col("clean_text"))
    classified = normalize(parse_reviews(payloads.groupBy("payload").count())).select(
        outcome.alias("outcome"), "count", "n_words", output.alias("output")
    )
    with persisted(classified):
        write_lines(classified.filter("outcome = 'written'"), "output", corpus_folder)
        write_lines(
            classified.filter("outcome = 'malformed'"), "output", quarantine_folder
        )
        stats = (
            classified.groupBy("outcome")
            .agg(count("*"), F.sum("n_words"), F.sum(col("count") - 1))
            .collect()
        )

    totals = {name: (0, 0) for name in OUTCOMES} | {
        name: (n_lines, n_words) for name, n_lines, n_words, _ in stats
    }
    totals["repeated"] = (sum(n_duplicates for *_, n_duplicates in stats), 0)
    actual_count = read_lines(spark, corpus_folder).count()
    if actual_count != totals["written"][0]:
        raise OSError(
            f"{corpus_folder} holds {actual_count} lines, but {totals['written'][0]} were written"
        )
    rows = [(name, *counts) for name, counts in totals.items()]
    return create_local_df(
        spark, rows, "outcome string, n_lines bigint, n_words bigint"
    )
