"""Catalog tables: import into a database, reconcile counts, create-and-load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def import_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str,
                  codec: str = "snappy") -> None:
    """Copy each source table, all rows and columns, into ``database`` as compressed Parquet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, df in tables.items():
        (df.write.mode("overwrite").format("parquet").option("compression", codec)
           .saveAsTable(f"{database}.{name}"))


def reconcile_row_counts(spark: SparkSession, sources: dict[str, DataFrame], database: str) -> DataFrame:
    """Row count of each table on both sides of an import, with a match flag.

    Each side is one global count per table; the per-table rows are stacked
    and joined on the table name.
    """
    def counts(frames: dict[str, DataFrame], col: str) -> DataFrame:
        parts = [df.agg(F.count(F.lit(1)).alias(col)).withColumn("table_name", F.lit(name))
                 for name, df in frames.items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    source = counts(sources, "source_rows")
    target = counts({name: spark.table(f"{database}.{name}") for name in sources}, "target_rows")
    return (source.join(target, "table_name", "full")
            .withColumn("counts_match", F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)))
            .select("table_name", "source_rows", "target_rows", "counts_match"))


def create_and_load_table(spark: SparkSession, name: str, schema: str, path: str, sep: str = ",") -> DataFrame:
    """Create the table if absent and append the rows of a delimited file."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet")
    rows = spark.read.schema(schema).option("sep", sep).csv(path)
    rows.write.insertInto(name)
    return spark.table(name)


def load_bucketed_table(rows: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Create the catalogue table ``name`` if absent, add ``rows`` to it, and return it.

    Its files are dealt out and sorted by ``key``, so that tables with as many
    buckets join and group by their keys without a shuffle, in this session and later ones.
    """
    (rows.repartition(buckets, key).write.mode("append").format("parquet")
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return rows.sparkSession.table(name)
