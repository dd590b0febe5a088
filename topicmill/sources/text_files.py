"""Read and write corpus files: UTF-8 text with one document per line and no IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    url_decode,
    when,
)

from topicmill.operators.relational import (
    skew_safe_join,
    position_in_partition,
    with_running_offsets,
)
from topicmill.runtime import materialize, repartition_small_scan
from topicmill.sources.sinks import write_folder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files as ``(text)``."""
    return repartition_small_scan(spark.read.text(path).toDF("text"))


def normalize_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Prepare a column to round-trip through text files. Values must not contain line breaks."""
    line = col(text_col)
    # Readers strip one byte order mark (BOM) at the start of a file, so double a leading BOM on the first line.
    needs_bom = (position_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    return df.select(
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("value")
    )


def write_lines(df: DataFrame, text_col: str, path: str, replace: bool = False) -> None:
    """Write one line per row to a directory of text files."""
    write_folder(normalize_lines(df, text_col), path, "text", replace=replace)


def write_lines_in_order(
    df: DataFrame, text_col: str, order_col: str, path: str
) -> None:
    """Write text files that are globally sorted by ``order_col`` when read in file name order."""
    spark = df.sparkSession
    # Spark pads file numbers to five digits, so names sort correctly up to this many files.
    num_files = min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2), 100_000
    )
    write_lines(
        df.repartitionByRange(num_files, order_col).sortWithinPartitions(order_col),
        text_col,
        path,
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, text)``, numbering lines from 1 across files in name order.

    A line's number is its position within its file split plus the number of lines in all preceding
    splits, which avoids sorting the lines themselves.
    """
    scan = spark.read.text(path).select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("scan_position"),
        col("value").alias("text"),
    )
    # Checkpoint because a second scan could split the files differently, for example after executor loss.
    lines = materialize(scan)
    split_stats = lines.groupBy("split").agg(
        count("*").alias("lines"), F.min("scan_position").alias("first")
    )
    # Spark reports percent-encoded paths, so decode them to sort by the actual file names.
    decoded_path = url_decode(F.replace("split.file_path", lit("+"), lit("%2B")))
    offsets = with_running_offsets(
        split_stats.withColumn("name", decoded_path),
        ["name", "split.file_block_start"],
        "lines",
    )
    shifts = offsets.select("split", (col("offset") - col("first") + 1).alias("shift"))
    joined = skew_safe_join(
        lines, materialize(shifts), "split", spread_by="scan_position"
    )
    return joined.select((col("scan_position") + col("shift")).alias("line_no"), "text")
