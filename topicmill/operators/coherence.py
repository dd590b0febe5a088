"""Topic coherence: term co-occurrence scored by normalized pointwise mutual information (NPMI)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from topicmill.functions.text import tokens
from topicmill.operators.relational import create_local_df

# Coherence scores closer to zero than this are treated as rounding error.
COHERENCE_EPSILON = 1e-9


def with_coherence(topics: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the ``coherence`` of each report row's ``terms`` over the whole corpus, using exact token matches.

    Coherence is the mean NPMI over pairs of distinct terms, or null if there are no pairs or no corpus lines.
    NPMI ranges from -1 (never co-occur) to 1 (only occur together), but is 0 if every line contains both terms.

    A single scan counts lines by topic and term occurrence pattern. Pairs are generated only from
    those counts, so a ten-term topic has at most 1,024 patterns regardless of corpus size.
    """
    term_lists = [
        row.terms
        for row in topics.select("terms").filter("size(terms) > 1").distinct().collect()
    ]
    if not term_lists:
        return topics.withColumn("coherence", lit(None).cast("double"))
    matches = corpus.select(
        array_intersect(
            tokens(col("text")), lit(sorted(set().union(*term_lists)))
        ).alias("held")
    )
    patterns = [
        array(*(array_contains("held", term) for term in dict.fromkeys(terms)))
        for terms in term_lists
    ]
    counts = (
        matches.select(posexplode(array(*patterns)).alias("topic", "holds"))
        .groupBy("topic", "holds")
        .count()
    )

    pairs = counts.select("*", posexplode("holds").alias("first", "x"))
    pairs = pairs.select("*", posexplode("holds").alias("second", "y")).filter(
        "first < second"
    )
    probabilities = (
        expr(f"sum(if({condition}, count, 0)) / sum(count)")
        for condition in ("x", "y", "x AND y")
    )
    pairs = (
        pairs.groupBy("topic", "first", "second")
        .agg(*probabilities)
        .toDF("topic", "first", "second", "x", "y", "xy")
    )
    mean_npmi = avg(
        expr("CASE xy WHEN 0 THEN -1 WHEN 1 THEN 0 ELSE ln(xy / (x * y)) / -ln(xy) END")
    )
    coherence = when(F.abs(mean_npmi) > COHERENCE_EPSILON, mean_npmi).otherwise(0)
    scores = pairs.groupBy("topic").agg(coherence.alias("coherence"))
    scores = scores.join(
        create_local_df(
            corpus.sparkSession, enumerate(term_lists), "topic int, terms array<string>"
        ),
        "topic",
    )
    return topics.join(scores.drop("topic"), "terms", "left").select(
        *topics.columns, "coherence"
    )


def with_shared_terms(topics: DataFrame, group_col: str) -> DataFrame:
    """Add ``shared_terms``: the number of a row's ``terms`` also found in another row with the same ``group_col``."""
    distinct_terms = array_distinct("terms")
    windowed_df = topics.withColumn(
        "shared_terms", collect_list(distinct_terms).over(Window.partitionBy(group_col))
    )
    shared = F.filter(
        distinct_terms,
        lambda term: size(
            F.filter("shared_terms", lambda terms: array_contains(terms, term))
        )
        > 1,
    )
    return windowed_df.withColumn("shared_terms", size(shared))
