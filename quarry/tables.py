"""Loading the raw tables: one Parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a table; naming columns lets the Parquet reader skip the others."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
