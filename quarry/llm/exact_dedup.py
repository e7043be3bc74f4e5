"""Exact copies found by comparing lists of chunk identifiers instead of whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import id_and_text, join_groups


def content_chunks(text: Column, smallest: int = 512, largest: int = 8192) -> Column:
    """Cut a text where its content says so: after the first sentence or line end past ``smallest`` characters.

    A stretch without such an end is cut at ``largest`` characters. The chunks
    joined together are the text, and an edit changes only the chunks near it.
    """
    cut = rf"(?s).{{{smallest},{largest - 1}}}?[.!?\n]|.{{1,{largest}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def two_hashes(chunk: Column) -> Column:
    return F.struct(F.xxhash64(chunk), F.xxhash64(F.lit(1), chunk))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identify: Callable[[Column], Column] = two_hashes) -> DataFrame:
    """Group rows whose texts are identical; the row with the largest id of each group stays.

    Each text becomes a recipe, the ordered list of its chunks' identifiers.
    Distinct chunks are gathered once to verify that no identifier stands for
    two different chunks; if one does, SHA-256 digests take the place of all
    identifiers. Then only recipes are shuffled and compared.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.
    Null texts count as empty, and all empty texts are copies of each other.
    Rows that repeat an id and its text count as rows of the group and share a
    verdict. A group whose ids are all null keeps its rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    chunks = texts.select(F.explode(content_chunks(F.col("text"))).alias("chunk"))
    clashes = (chunks.select(identify(F.col("chunk")).alias("name"), "chunk").distinct()
               .groupBy("name").count().filter("count > 1"))
    if not clashes.isEmpty():
        identify = lambda chunk: F.sha2(chunk, 256)
    recipes = texts.select("doc_id", F.transform(content_chunks(F.col("text")), identify).alias("recipe"),
                           F.sha2("text", 256).alias("text_sha256"))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return join_groups(recipes, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
