"""Text cleaning, tokenization and feature hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    md5,
    pmod,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

NUM_FEATURES = 1 << 20

# Maximum size of the hashed feature space. It bounds every per-bucket table that is collected or broadcast.
MAX_FEATURES = 1 << 22

DEFAULT_SEED = 42


def clean_text(text: Column, unicode: bool = False) -> Column:
    """Remove special characters, lowercase the text and normalize whitespace.

    Letters, digits and underscores are kept: ASCII only by default, or from any script with
    ``unicode``. Only ASCII whitespace separates words, so "well-made" becomes "wellmade".
    """
    if unicode:
        stripped = regexp_replace(text, r"[^\p{L}\p{N}\w\s]+", "")
        # The root collation makes lowercasing independent of the executor's locale.
        lowered = collate(lower(collate(stripped, "UNICODE")), "UTF8_BINARY").cast(
            "string"
        )
    else:
        lowered = lower(regexp_replace(text, r"[^\w\s]+", ""))
    return trim(regexp_replace(lowered, r"\s+", " "))


def word_count(cleaned_text: Column) -> Column:
    """Count the words in a cleaned text, returning 0 if it is null or empty."""
    return when(cleaned_text != "", size(split(cleaned_text, " "))).otherwise(0)


def tokens(line: Column) -> Column:
    """Split a corpus line on single spaces, without normalizing the tokens.

    Empty tokens are kept, except trailing ones. An empty line has one empty token; an all-space or
    null line has none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(array())


def bucket_of(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """Return a term's feature bucket: its Murmur3 hash modulo ``num_features``.

    This matches Spark's RDD-based HashingTF on the JVM, but not the one in ``pyspark.ml``.
    """
    if not 1 <= num_features <= MAX_FEATURES:
        raise ValueError(
            f"num_features must be between 1 and {MAX_FEATURES}, not {num_features}"
        )
    # Coalescing marks buckets as non-nullable, so Spark sorts them as primitives.
    return coalesce(pmod(F.hash(term), lit(num_features)), lit(0))


def token_buckets(line: Column, num_features: int = NUM_FEATURES) -> Column:
    """Tokenize a line and hash each token to its bucket."""
    return transform(tokens(line), lambda token: bucket_of(token, num_features))


def random_sort_key(value: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic pseudo-random sort key: the MD5 hex digest of ``<seed>:<value>``."""
    return md5(concat(lit(f"{seed}:"), value.cast("string")))


def is_sampled(sort_key: Column, fraction: float) -> Column:
    """Return whether a ``random_sort_key`` falls in the lowest ``fraction`` of the key space."""
    return lit(True) if fraction >= 1 else sort_key < f"{int(fraction * 16**16):016x}"
