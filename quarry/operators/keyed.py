"""Keyed tables built from a log of writes (inserts replace a row, updates set named columns).

The current row of a key is an aggregation, not a replay: each column takes
the value of the latest write that sets it, ordered by ``(written_at,
write_id)``.  ``max_by`` is partially aggregated per task, so a key written
very often costs one row per task before the shuffle.  The same aggregation
merges a stored table with new writes, because the stored table keeps, per
column, the order stamp of the write that set it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stamp(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def column_setters(writes: DataFrame, key: str, columns: Sequence[str], order: Sequence[str],
                   kind: str = "kind", set_columns: str = "set_columns") -> DataFrame:
    """One row per write with, per column, the write's order stamp when it sets that column."""
    sets = {c: (F.col(kind) == "insert") | F.array_contains(F.col(set_columns), c) for c in columns}
    stamp = _stamp(order)
    return writes.select(
        key, F.col(order[0]).alias("_last"),
        *[F.col(c) for c in columns],
        *[F.when(sets[c], stamp).alias(f"_at_{c}") for c in columns])


def fold_setters(setters: DataFrame, key: str | list[str], columns: Sequence[str]) -> DataFrame:
    """Per key, each column's latest set value with its stamp (stored form)."""
    aggs = []
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.col(f"_at_{c}")).alias(c))
        aggs.append(F.max(f"_at_{c}").alias(f"_at_{c}"))
    return setters.groupBy(key).agg(F.max("_last").alias("_last"), *aggs)


def current_table(writes: DataFrame, key: str, columns: Sequence[str], order: Sequence[str],
                  last: str = "last_written_at") -> DataFrame:
    """The table after applying every write in order; duplicate deliveries count once."""
    folded = fold_setters(column_setters(writes, key, columns, order), key, columns)
    return present(folded, key, columns, last)


def present(stored: DataFrame, key: str, columns: Sequence[str], last: str = "last_written_at") -> DataFrame:
    return stored.select(key, *columns, F.col("_last").alias(last))


def upsert(table: DataFrame, rows: DataFrame, key: Sequence[str], order: str | None = None) -> DataFrame:
    """Insert ``rows``; an existing key is replaced.  Duplicate keys in ``rows`` keep the last by ``order``."""
    keys = list(key)
    if order is not None:
        from quarry.operators.relational import first_per_group

        rows = first_per_group(rows, keys, [F.desc(order)])
    kept = table.join(rows.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(rows.select(*table.columns))


def update_by_key(table: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set the named columns for keys in ``changes``; other columns stay; an unknown key adds a row."""
    keys = list(key)
    c = changes.select(*keys, *[F.col(x).alias(f"_new_{x}") for x in columns], F.lit(True).alias("_changed"))
    joined = table.withColumn("_present", F.lit(True)).join(c, keys, "full")
    out = []
    for col in table.columns:
        if col in keys:
            out.append(F.col(col))
        elif col in columns:
            out.append(F.when(F.col("_changed"), F.col(f"_new_{col}")).otherwise(F.col(col)).alias(col))
        else:
            out.append(F.col(col))
    return joined.select(*out)


def lookup_by_key(table: DataFrame, keys: DataFrame | None, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Project the rows for the given keys (all rows when ``keys`` is None)."""
    cols = [*key, *columns]
    if keys is None:
        return table.select(*cols)
    return table.join(keys.select(*key).distinct(), list(key), "left_semi").select(*cols)


def versions(writes: DataFrame, key: str, columns: Sequence[str], order: Sequence[str],
             kind: str = "kind", set_columns: str = "set_columns") -> DataFrame:
    """The whole row of a key after each of its writes, numbered, with the span of time in which it held.

    ``order`` is the time of a write and its id. A key's writes are cut into
    hours: each hour takes over the values that earlier hours left, known from
    one row per hour, so a key that is written very often isn't tied to one task.
    """
    time, write_id = order
    sets = {c: (F.col(kind) == "insert") | F.array_contains(F.col(set_columns), c) for c in columns}
    # A struct tells a column that was set to null from one that was not set.
    rows = writes.select(write_id, key, time, F.date_trunc("hour", time).alias("_hour"), *[
        F.when(sets[c], F.struct(F.col(c).alias("value"))).alias(c) for c in columns])
    hours = rows.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_writes"), F.min(time).alias("_first"), *[
        F.max_by(c, F.when(F.col(c).isNotNull(), _stamp(order))).alias(c) for c in columns])
    by_hour = Window.partitionBy(key).orderBy("_hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "_hour", F.coalesce(F.sum("_writes").over(earlier), F.lit(0)).alias("_before"),
                         F.lead("_first").over(by_hour).alias("_next"),
                         *[F.last(c, True).over(earlier).alias(f"_old_{c}") for c in columns])
    within = Window.partitionBy(key, "_hour").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.select(write_id, key, time, "_hour", F.row_number().over(within).alias("_row"), F.lead(time).over(within).alias("_later"),
                      *[F.last(c, True).over(so_far).alias(c) for c in columns])
    return own.join(hours, [key, "_hour"]).select(
        write_id, key, (F.col("_before") + F.col("_row")).cast("int").alias("version"),
        *[F.coalesce(c, f"_old_{c}")["value"].alias(c) for c in columns],
        F.col(time).alias("valid_from"), F.coalesce("_later", "_next").alias("valid_to"))
