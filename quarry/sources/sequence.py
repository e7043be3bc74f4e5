"""Hadoop SequenceFile sink and source for (Text, IntWritable or LongWritable) pairs.

SequenceFiles have no DataFrame reader or writer, so the pair RDD API is used;
rows are converted to Hadoop writables per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITABLES = {
    "string": "org.apache.hadoop.io.Text",
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "double": "org.apache.hadoop.io.DoubleWritable",
}


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` pairs as a SequenceFile folder, one part per partition."""
    pairs = df.select(key, value).rdd.map(lambda row: (row[0], row[1]))
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a SequenceFile folder into a two-column DataFrame of the given schema."""
    names = [part.strip().split()[0] for part in schema.split(",")]
    types = [part.strip().split()[1].lower() for part in schema.split(",")]
    pairs = spark.sparkContext.sequenceFile(path, WRITABLES[types[0]], WRITABLES[types[1]])
    return spark.createDataFrame(pairs, schema).toDF(*names)
