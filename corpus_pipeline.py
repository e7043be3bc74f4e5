"""Turn raw documents into token ids for training, one saved table after the other.

Rejected documents go first, then exact and near copies; what is left is mixed by
source and encoded. Each stage's table stays in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts
from quarry.llm.exact_dedup import exact_copies
from quarry.llm.jobs import SOURCE_WEIGHTS, vocabulary_path
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_copies
from quarry.llm.quality_rules import quality_verdicts
from quarry.session import run_dir
from quarry.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept, without their failed lines; ``n_chars`` is the length of what is left."""
    kept = quality_verdicts(docs).filter("kept")
    cleaned = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[cleaned.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; of rows that repeat its id as well, the first by their other columns."""
    kept = exact_copies(docs).filter("kept").select(F.struct("doc_id", "text_sha256").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.struct(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).alias("key"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("document"))
    return rows.join(kept, "key", "left_semi").withColumn("copy", first).filter("copy = 1").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Those without an id stay, and so do different texts that share an id, as the id doesn't tell which one is a copy.
    """
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = near_copies(docs).groupBy(F.struct("doc_id").alias("key")).agg(
        F.count(F.lit(1)).alias("texts"), F.bool_or(first).alias("first")).filter("first or texts > 1").select("key")
    rows = docs.select(F.struct("*").alias("document"), F.struct("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it: never, once or twice. Documents without words go."""
    copies = mix_sources(docs, SOURCE_WEIGHTS).filter("taken > 0").groupBy(F.struct("doc_id").alias("key")).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("document"), F.struct("doc_id").alias("key"))
    return rows.join(copies, "key").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for packing into training sequences."""
    return encode_texts(docs, vocabulary_path()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_prose),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written as Parquet and read by the next."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
