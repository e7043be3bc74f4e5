"""Streaming sources: arrival files landing in a folder, read in arrival order.

Each file is a Parquet batch of raw records carrying its arrival file name
and line numbers.  ``files_per_batch`` bounds how many new files one
micro-batch takes; reports that are defined per arrival file group by the
file name, so they do not depend on it.  Without it a micro-batch takes files
up to ``BATCH_BYTES``: a state store commits once per micro-batch and
partition, so many small files would otherwise cost more than their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_FEED_SCHEMA = "file_name string, line_no int, arrived_at timestamp, line string"
ACCESS_LOG_SCHEMA = "file_name string, line_no int, line string"
BOOK_LINES_SCHEMA = "book_id bigint, line_no int, lang string, value string"
BATCH_BYTES = 64 << 20


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = 1) -> DataFrame:
    """New Parquet files in ``folder`` as an unbounded table, oldest first."""
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(schema)
            .option(*bound)
            .option("latestFirst", False)
            .parquet(folder))


def text_stream(spark: SparkSession, folder: str, schema: str, separator: str = ",", files_per_batch: int = 1) -> DataFrame:
    """New delimited text files in ``folder`` as an unbounded table typed by ``schema``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .option("sep", separator)
            .csv(folder))
