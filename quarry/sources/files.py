"""File sources and sinks: text, delimited, JSON, Parquet and key/value text.

Every reader takes a declared schema where the format allows it; inference is
opt-in.  Paths are any Hadoop URI, so the same calls read local folders,
HDFS or object stores, and compressed text is decoded by extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def write_lines(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Text sink of a single string column; ``single_file`` only for small results."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = False, null_value: str | None = None,
                   defaults: dict | None = None) -> DataFrame:
    """Separated records with a declared schema, a null marker and column defaults."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    return df.fillna(defaults) if defaults else df


def read_multiline_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV whose quoted fields may span lines."""
    return spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Quoted CSV that round-trips: nulls stay null, empty strings stay empty, blanks survive.

    Fields are quoted where needed (separators, quotes, line breaks) and an
    empty string is written as ``""``, so it stays apart from a null, which
    is written as nothing.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    (writer.mode(mode)
       .option("header", header)
       .option("quote", '"')
       .option("escape", '"')
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Stands in for a quoted empty field while reading, so it is not taken for a null.
EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read what ``write_csv`` wrote, with a declared schema: ``""`` is an empty string, nothing is null."""
    df = (spark.read.schema(schema)
          .option("header", header)
          .option("escape", '"')
          .option("multiLine", True)
          .option("emptyValue", EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST")
          .csv(path))
    restored = {f.name: F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.withColumns(restored) if restored else df


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred nested schema (batch only)."""
    return spark.read.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", codec).parquet(path)


def read_key_value_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Each line split at its first separator into ``key`` and ``value``."""
    parts = F.split(F.col("value"), _literal_regex(sep), 2)
    return spark.read.text(path).select(
        F.try_element_at(parts, F.lit(1)).alias("key"), F.try_element_at(parts, F.lit(2)).alias("value")
    )


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def write_checked(rows: DataFrame, good: list[str], bad: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Store rows in one pass, split by their column ``valid``, and return ``(good, bad)`` with their own columns.

    Each kind of row lies in a folder of its own, and columns of the other kind are null there.
    """
    own = lambda name: F.col(name) if name in good and name in bad else F.when(F.col("valid") == (name in good), F.col(name)).alias(name)
    stored = rows.select(*map(own, dict.fromkeys([*good, *bad])), "valid")
    stored.write.partitionBy("valid").parquet(path)
    back = rows.sparkSession.read.schema(stored.schema).parquet(path)
    return back.filter("valid").select(*good), back.filter(~F.col("valid")).select(*bad)
