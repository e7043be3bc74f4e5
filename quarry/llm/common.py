"""Column expressions and joins that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text counts as empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def word_array(text: Column) -> Column:
    return F.filter(F.split(text, SPACES, -1), lambda w: w != F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def computed(rows: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Columns that are computed once per row, even if a later filter uses them.

    Spark moves a filter below a projection and copies the projected
    expressions into it, again for each projection. It leaves a filter above ``inline``.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key``; null keys match.

    An aggregate leaves its rows dealt out by the key, and a join on the same
    key would reuse that, which ties all rows of a hot key to one task.
    Wrapping the key makes both sides shuffle for the join, and then adaptive
    execution can split a hot key or broadcast a side that it measured as small.
    """
    other = groups.select(F.struct(key).alias("_group"), *[c for c in groups.columns if c != key])
    return rows.withColumn("_group", F.struct(key)).join(other, "_group", how).drop("_group")


def text_groups(batch: pd.DataFrame, most_chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch with a ``text`` column into parts of about ``most_chars`` characters, or a longer single text."""
    ends = batch["text"].str.len().cumsum()
    for _, part in batch.groupby((ends // most_chars).astype("int64")):
        yield part
