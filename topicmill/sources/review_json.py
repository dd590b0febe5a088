"""Parse a JSON Lines export into typed review columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

# Read fields as variants to preserve their JSON types. Otherwise Spark would silently coerce
# numbers and objects to strings.
RECORD_SCHEMA = (
    "struct<review_id:variant, user_id:variant, business_id:variant, stars:variant, date:variant, text:variant, "
    "_end_of_line:bigint>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "posted_on", "text")


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` and add ``REVIEW_COLUMNS`` and a ``malformed`` flag. Bad records never fail the job.

    A line that is not exactly one complete JSON object is malformed, and all its fields are null.
    A field that is missing, of the wrong JSON type or out of range is null without affecting the others.
    """
    record = col("_record")
    date_str = regexp_extract(
        _variant_to_string(record["date"]), r"\A\d{4}-\d{2}-\d{2}\z", 0
    )
    return lines.withColumn(
        "_record", explode_outer(_parse_single_object(col("payload")))
    ).select(
        *lines.columns,
        record.isNull().alias("malformed"),
        _variant_to_integer(record["review_id"], "bigint").alias("review_id"),
        _variant_to_integer(record["user_id"], "bigint").alias("user_id"),
        _variant_to_integer(record["business_id"], "bigint").alias("business_id"),
        _variant_to_integer(record["stars"], "int").alias("stars"),
        when(~date_str.startswith("0000"), date_str.try_cast("date")).alias(
            "posted_on"
        ),
        _variant_to_string(record["text"]).alias("text"),
    )


def _parse_single_object(payload: Column) -> Column:
    """Return an array containing the parsed record, or an empty array if the payload is not exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in
    a JSON array and require the second element to be a sentinel containing the payload's hash.
    """
    sentinel = xxhash64(payload)
    json_array = concat(
        lit("["),
        _truncate_long_numbers(payload),
        format_string(',{"_end_of_line":%s}]', sentinel),
    )
    parsed = from_json(json_array, f"array<{RECORD_SCHEMA}>", STRICT_JSON_OPTIONS)
    valid_pairs = F.filter(
        array(parsed), lambda pair: get(pair, 1)["_end_of_line"] == sentinel
    )
    return transform(valid_pairs, lambda pair: pair[0])


def _truncate_long_numbers(payload: Column) -> Column:
    """Truncate numbers to 300 digits to stay under the parser's 1,000-digit limit. They still overflow any column."""
    truncated = regexp_replace(payload, r'("(?:[^"\\]++|\\.)*+"?)|(\d{300})\d+', "$1$2")
    return when(payload.rlike(r"\d{301}"), truncated).otherwise(payload)


def _variant_to_integer(value: Column, sql_type: str) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", sql_type)
    )


def _variant_to_string(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )
