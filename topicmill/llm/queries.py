"""Predefined jobs that run each operator on a full table from a directory of the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from topicmill.llm.decontamination import mark_contamination
from topicmill.llm.execution import own_steps, new_step_path
from topicmill.llm.fill_in_middle import FillInMiddle
from topicmill.llm.filter_audit import TextFilters
from topicmill.llm.jaccard_join import JaccardJoin
from topicmill.llm.language_id import LanguageIdentifier
from topicmill.llm.language_model import LanguageModel
from topicmill.llm.packing import split_into_pieces, pack
from topicmill.llm.personal_data import SpanClassifier
from topicmill.llm.quality_rules import QualityRules
from topicmill.llm.tokenizer import CompiledTokenizer, count_tokens
from topicmill.llm.training_shards import write_shards
from topicmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_alias_links,
    apply_url_rules,
)
from topicmill.llm.warc import write_archives
from topicmill.operators.relational import create_local_df
from topicmill.runtime import new_shared_path
from topicmill.sources.tables import read_table_repartitioned, read_table

SEQUENCE_LENGTH, END_ID = 1024, 2
TOKEN_LIMIT = 512
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, based on a hash of ``doc_id`` that any engine can reproduce."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_language_identifier(docs: DataFrame) -> tuple[LanguageIdentifier, Column]:
    """Fit a model with a third of the documents held out, and return it with the holdout predicate."""
    held_out = in_fold(3, 1)
    return LanguageIdentifier.fit(docs.filter(~held_out)), held_out


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most one sequence, each with its token ``ids`` and their checksum."""
    return split_into_pieces(
        docs, CompiledTokenizer(), SEQUENCE_LENGTH, END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 1,024-token sequences and return the position of each piece."""
    return pack(
        checksummed_pieces(read_table_repartitioned(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with over 512 tokens."""
    counts_df = count_tokens(
        read_table_repartitioned(spark, data_dir, "documents"), CompiledTokenizer()
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarize the matching items."""
    contamination_df = mark_contamination(
        read_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that are blocked, either by a rule or as an alias of a blocked URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    flagged_df = apply_url_rules(
        pages.select("page_id", "url"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
        extract_alias_links(pages),
    )
    return flagged_df.drop("url")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag the third of the documents held out from training."""
    docs = read_table_repartitioned(spark, data_dir, "documents")
    model, held_out = fit_language_identifier(docs)
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base kinds."""
    docs = read_table_repartitioned(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = SpanClassifier.fit(docs).find(docs)
    base_spans = F.filter("spans", lambda span: span.base)
    return spans_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    return LanguageModel.fit_and_score(docs, ~col("held_out"))[1]


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a Jaccard threshold of 0.8."""
    return (
        JaccardJoin()
        .classify(read_table(spark, data_dir, "documents").select("doc_id", "text"))
        .drop("text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules after line-level cleaning, with the metrics used."""
    quality_df = QualityRules().apply(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reason_cols = quality_df.drop(*leading_cols, "text", "clean_text").columns
    return quality_df.select(
        *leading_cols, *reason_cols, crc32("clean_text").alias("clean_crc32")
    )


def training_order(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as shuffled token shards, then read the files back and return one row per slot."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or new_shared_path(spark, "shards")
    slots = write_shards(
        docs, output_dir, CompiledTokenizer(), key, SEQUENCE_LENGTH, END_ID
    ).to_frame(spark)
    return slots.withColumn("ids_crc32", crc32("ids")).drop("ids")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the text restored from it."""
    infilling = FillInMiddle()
    return infilling.transform(
        read_table_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        *(
            length(infilling.part(part)).cast("bigint").alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ),
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restored(), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and labels removed at each step of every permutation of the five filters, per source."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return TextFilters().audit(
        read_table_repartitioned(spark, data_dir, "documents"), labels, col("source")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives deduplicated by payload, then read back and return their records."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    output_dir = output or new_shared_path(spark, "archives")
    with own_steps(spark):
        archives = write_archives(
            pages, new_step_path(spark, "captures"), level=1
        ).deduplicate(output_dir)
    return archives.resolved().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
