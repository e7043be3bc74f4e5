"""Message-bus and socket sources and sinks for order lines.

Publishing turns table rows into delimited text messages; consuming turns
message values back into lines, one message possibly holding several.  The
Kafka connector and a reachable broker (or a line server for sockets) are
needed to run them; the payload steps are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows as (key, value) messages: value is the comma-delimited text of ``columns``."""
    value = F.to_csv(F.struct(*[F.col(c) for c in columns]))
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))


def message_lines(messages: DataFrame, value: str = "value") -> DataFrame:
    """One row per line of each message value (binary or text); empty lines dropped."""
    text = F.col(value).cast("string")
    lines = messages.select(F.explode(F.split(text, "\\r?\\n", -1)).alias("line"))
    return lines.filter(F.col("line") != "")


def publish(df: DataFrame, brokers: str, topic: str) -> None:
    """Write (key, value) messages to a topic in one batch."""
    df.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()


def subscribe_lines(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """A stream of the lines carried by a topic's messages."""
    messages = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return message_lines(messages)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines from a TCP line server."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().withColumnRenamed(
        "value", "line")
