"""Ordered computations expressed as window functions that stay skew-safe."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir


def prefix_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
               block: int = 4096, inclusive: bool = False) -> DataFrame:
    """Running sum of ``value`` within each key group in ``order`` (an integer position).

    A plain window would put a whole group in one task.  Here rows are first
    cut into blocks of ``block`` consecutive positions: block totals get a
    running sum over blocks (one row per block), and rows get a running sum
    within their block only, so no window partition holds more than ``block``
    rows or one row per block.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_block_total"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_block_total").over(before), F.lit(0))).drop("_block_total")
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = blocked.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (local.join(offsets, [*keys, "_block"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_block", "_offset", "_local"))


def next_in_order(df: DataFrame, keys: Sequence[str], order: str, out: str, block: int = 4096) -> DataFrame:
    """The next value of ``order`` within each key group (null for the last), skew-safe.

    Rows are cut into blocks of ``block`` consecutive positions: inside a
    block ``lead`` finds the next row; the last row of a block takes the
    first position of the next non-empty block, found over block minima
    (one row per block).
    """
    keys = list(keys)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    within = Window.partitionBy(*keys, "_block").orderBy(order)
    local = blocked.withColumn("_next_local", F.lead(order).over(within))
    firsts = blocked.groupBy(*keys, "_block").agg(F.min(order).alias("_first"))
    after = Window.partitionBy(*keys).orderBy("_block")
    firsts = firsts.withColumn("_next_block_first", F.lead("_first").over(after)).drop("_first")
    return (local.join(firsts, [*keys, "_block"])
            .withColumn(out, F.coalesce(F.col("_next_local"), F.col("_next_block_first")))
            .drop("_block", "_next_local", "_next_block_first"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that it is computed once and never changes."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def part_offsets(rows: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
    """For each ``_part``, what the parts before it add up to. One row per part, whatever the number of rows."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part").agg(*[total.alias(name) for name, total in sums.items()])
    return totals.select("_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])


def running_sums(df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, str]) -> DataFrame:
    """Running sums over all rows in ``order``, each row included: new columns named by ``sums`` for the columns it gives.

    Spark sorts the rows into ranges, one per task. Each task sums its own range
    in one pass for all columns; then every range adds the totals of those before
    it. No task sees more than its range and one row per range. Nulls count as 0.
    ``order`` must tell all rows apart, or equal ones go in any order.
    """
    ranged = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.select("*", *[F.coalesce(value, F.lit(0)).alias(out) for out, value in sums.items()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = dict.fromkeys(sums, 0)
        for batch in batches:
            columns = batch.columns
            for out in sums if len(batch) else ():
                at = batch.schema.get_field_index(out)
                columns[at] = pc.cumulative_sum(columns[at], start=pa.scalar(so_far[out], columns[at].type))
                so_far[out] = columns[at][-1].as_py()
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    rows = saved(local.mapInArrow(scan, local.schema), "running-sums")
    offsets = part_offsets(rows, {f"_{out}": F.sum(value) for out, value in sums.items()})
    return rows.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(out) + F.coalesce(f"_{out}", F.lit(0))).alias(out) for out in sums])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], out: str) -> DataFrame:
    """The place of each row within its group of ``keys`` by ``order``, from 0; null keys are a group.

    Rows are sorted into ranges over all groups, so a group of any size spreads
    over many tasks. A row's place is its place in the range, plus the rows of
    earlier ranges, less the rows of earlier groups. Spark samples ``df`` to find
    the ranges, which repeats the work since its last shuffle; save it first if that is costly.
    """
    mask = (1 << 33) - 1
    ranged = df.orderBy(*keys, *order).withColumn("_tag", F.monotonically_increasing_id())
    rows = saved(ranged, "numbered").withColumn("_part", F.shiftright("_tag", 33))
    offsets = part_offsets(rows, {"_before": F.count(F.lit(1))})
    placed = rows.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_before") + F.col("_tag").bitwiseAND(F.lit(mask)))
    if not keys:
        return placed.select(*df.columns, out)
    starts = placed.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.min(out).alias("_start"))
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return placed.join(starts, same).select(*df.columns, (F.col(out) - F.col("_start")).alias(out))
