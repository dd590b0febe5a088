"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the ``documents`` schema. When run as a script, the pipeline writes each stage to an
output directory and resumes from there after an interruption.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from topicmill.llm.decontamination import drop_contaminated
from topicmill.llm.jaccard_join import JaccardJoin
from topicmill.llm.packing import pack
from topicmill.llm.personal_data import SpanClassifier
from topicmill.llm.queries import (
    SEQUENCE_LENGTH,
    checksummed_pieces,
    fit_language_identifier,
    read_benchmark,
)
from topicmill.llm.stages import run_resumable, run_stages
from topicmill.session import get_session
from topicmill.sources.tables import read_table_repartitioned


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labeled in ``lang``.

    Drops null and empty texts, texts without letters, noise, other languages, and ties between two
    languages. A document does not need its own label or id to be kept. If no training document is labeled,
    all rows are dropped. Long texts are not truncated, duplicate rows are kept or dropped together, extra
    columns pass through regardless of name, and empty input yields empty output.
    """
    model, _ = fit_language_identifier(docs)
    return model.keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, the one with the smallest id, per cluster of exact and near duplicates.

    Identical rows are deduplicated too, and null ids sort last. Null and empty texts never match other
    texts, so one is kept per id. Long texts are not truncated, extra columns pass through regardless of
    name, and empty input yields empty output.
    """
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or dropped
    together. Extra columns pass through regardless of name, nulls included. Either table may be empty.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` from the redacted text.

    All rows are kept, including duplicates. Null and empty texts are unchanged, long texts are not
    truncated, and overlapping spans are merged into one tag. Extra columns pass through regardless of
    name, nulls included, and empty input yields empty output.
    """
    return (
        SpanClassifier.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a 1,024-token sequence.

    A null or empty text yields only the EOS token, and long texts are split into as many pieces as needed.
    Pieces of equal length are placed in id order, nulls first. Duplicate rows are packed separately, extra
    columns are dropped, and empty input yields no rows.
    """
    packed = pack(checksummed_pieces(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return run_stages(
        read_table_repartitioned(spark, sf_dir, "documents"), STAGES, sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the table of each stage; name it again to resume"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    args = parser.parse_args(argv)
    docs = read_table_repartitioned(get_session(args.local), args.data_dir, "documents")
    result = run_resumable(
        docs, STAGES, args.data_dir, args.output, ["documents", "benchmark"]
    )
    for name, row_count in {"documents": docs.count(), **result.rows}.items():
        print(f"{name:16}{row_count:>15,} rows")


if __name__ == "__main__":
    main()
