"""Streaming word counts over a corpus arriving one book (file) at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_words
from quarry.streaming.runner import latest_rows, per_batch, read_batches, run_available, run_folders
from quarry.streaming.sources import BOOK_LINES_SCHEMA, file_stream


def running_word_count(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8, prefix: str = "") -> DataFrame:
    """Cumulative occurrences of every white-space word that starts with ``prefix``, kept in checkpointed state.

    A micro-batch writes the words that it changed.
    """
    lines = file_stream(spark, landing, BOOK_LINES_SCHEMA, files_per_batch)
    words = lines.select(F.explode(whitespace_words(F.col("value"))).alias("word")).filter(F.col("word").startswith(prefix))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    store = per_batch(f"{out}/batches", lambda batch, _: batch, skip_empty=False)
    run_available(spark, counts.writeStream.outputMode("update").foreachBatch(store), f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/batches", "word string, occurrences bigint", ["word"])


def batch_word_count(spark: SparkSession, landing: str | Sequence[str], out: str, files_per_batch: int = 1) -> DataFrame:
    """Word counts within each arriving book only; no state crosses batches."""
    def build(batch: DataFrame, _: int) -> DataFrame:
        words = batch.select("book_id", F.explode(whitespace_words(F.col("value"))).alias("word"))
        return words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))

    run_folders(lambda folder: file_stream(spark, folder, BOOK_LINES_SCHEMA, files_per_batch), landing, out, build)
    return read_batches(spark, f"{out}/batches", "book_id bigint, word string, occurrences bigint")
