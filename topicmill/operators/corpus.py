"""Corpus preparation: clean, filter, deduplicate and sample raw texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform

from topicmill.functions.text import (
    DEFAULT_SEED,
    clean_text,
    random_sort_key,
    is_sampled,
    word_count,
)
from topicmill.operators.relational import with_global_row_number
from topicmill.runtime import cached

# A text must have more than this many words to be included in the corpus.
MIN_WORDS = 50


def normalize(
    texts: DataFrame, unicode: bool = False, min_words: int = MIN_WORDS
) -> DataFrame:
    """Replace ``text`` with ``clean_text``, ``n_words`` and a ``kept`` flag for texts longer than ``min_words``."""
    cleaned = transform(
        array(clean_text(col("text"), unicode)),
        lambda line: struct(
            line.alias("clean_text"), word_count(line).alias("n_words")
        ),
    )
    # The generator blocks predicate pushdown, so filtering on ``kept`` won't clean a text twice.
    return (
        texts.select("*", inline(cleaned))
        .drop("text")
        .withColumn("kept", col("n_words") > min_words)
    )


def prepare(
    texts: DataFrame, unicode: bool = False, min_words: int = MIN_WORDS
) -> DataFrame:
    """Clean ``text`` and keep rows with more than ``min_words`` words. Supports streaming DataFrames."""
    filtered_df = normalize(texts, unicode, min_words).filter("kept")
    return filtered_df.drop("n_words", "kept").withColumnRenamed("clean_text", "text")


def prepare_reviews(reviews: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop short reviews and deduplicate, returning ``review_id``, the given columns and the cleaned ``text``.

    Rows with the same review_id are duplicates. They are deduplicated within each task before the shuffle.
    """
    return prepare(reviews.select("review_id", *columns, "text")).dropDuplicates(
        ["review_id"]
    )


def prepare_changes(changes: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop deletes and short texts from the change feed, returning ``change_id``, ``columns`` and cleaned ``text``."""
    return prepare(
        changes.filter(~col("deleted")).select("change_id", *columns, "text")
    )


def sample_reviews(
    reviews: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first ``sample_size`` prepared reviews in seeded hash order, as ``(place, review_id, text)``.

    Hashes are uniform, so the sample falls below a hash threshold that can be estimated, and only
    reviews below it are cleaned and sorted. If too few remain, the threshold is raised, so the
    result matches that of a full sort.
    """
    keyed_df = reviews.withColumn("draw", random_sort_key(col("review_id"), seed))
    fraction = 2 * max(sample_size, 1) / max(reviews.count(), 1)
    while True:
        with cached(
            prepare_reviews(
                keyed_df.filter(is_sampled(col("draw"), fraction)), ["draw"]
            )
        ) as candidates_df:
            if fraction >= 1 or candidates_df.count() >= sample_size:
                ranked_df = with_global_row_number(
                    candidates_df, ["draw", "review_id"], "place"
                )
                return ranked_df.filter(col("place") <= sample_size).select(
                    "place", "review_id", "text"
                )
        fraction *= 4
