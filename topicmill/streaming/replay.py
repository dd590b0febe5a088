"""Replay a stored table through a streaming job, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, width_bucket

from topicmill.sources.text_files import normalize_lines
from topicmill.streaming.common import StreamingJob


def replay_table(
    job: StreamingJob,
    source_df: DataFrame,
    order_col: Column,
    text: str | None = None,
    num_chunks: int = 3,
) -> DataFrame:
    """Replay a table as files, split into equal-width ranges of numeric ``order_col``, and return the job's result.

    After each chunk is written to the landing directory, the job processes all available files and
    stops, so the next chunk restarts it from its checkpoint. Chunks are written as Parquet or, if
    ``text`` names a column, as text files containing only that column.
    """
    landing_path = f"{job.folder}/landing"
    order_value = order_col.cast("double")
    min_value, max_value = (
        source_df.agg(F.min(order_value), F.max(order_value)).fillna(0).first()
    )
    # Assign the maximum value and any nulls to the last chunk.
    chunk_col = least(
        width_bucket(order_value, lit(min_value), lit(max_value), num_chunks),
        lit(num_chunks),
    )
    for chunk_id in range(1, num_chunks + 1):
        chunk_df = source_df.filter(chunk_col == chunk_id)
        if text:
            normalize_lines(chunk_df, text).write.mode("append").text(landing_path)
            stream_df = job.spark.readStream.text(landing_path).toDF(text)
        else:
            chunk_df.write.mode("append").parquet(landing_path)
            stream_df = job.spark.readStream.schema(source_df.schema).parquet(
                landing_path
            )
        job.start(stream_df).awaitTermination()
    return job.read()
