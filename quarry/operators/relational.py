"""Relational building blocks: ranking, top-k, set operations, sampling, gates.

All of them are compositions of DataFrame operators.  Global top-k uses
``orderBy().limit()`` so Spark plans a partial top-k per task
(``TakeOrderedAndProject``) instead of sorting everything; per-group top-k
filters a ``row_number`` so Spark inserts a ``WindowGroupLimit`` before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _cols(order: Order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Order, k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``order`` must end in a unique key so ties are broken deterministically.
    Only ``k`` rows per task reach the final single-task step.
    """
    cols = _cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """The single first row of each group by ``order``."""
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def dense_index(df: DataFrame, col: str, index: str) -> DataFrame:
    """Zero-based index of each distinct value of ``col`` in ascending order, no gaps.

    The distinct values are range-partitioned and sorted, and each row is
    tagged with ``monotonically_increasing_id`` (partition number in the high
    bits, position in the low bits); the tagged rows are checkpointed so the
    tags stay fixed.  One count per partition gives each partition's offset,
    and index = offset + position.  No step gathers the values in one task.
    """
    from quarry.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    low_bits = (1 << 33) - 1
    tagged = (df.select(col).distinct().orderBy(col)
              .withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright(F.col("_tag"), 33)
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(part.alias("_p")).count().collect())
    offsets, total = [], 0
    for p, n in counts:
        offsets.append((p, total))
        total += n
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_p long, _offset long")
    return (tagged.withColumn("_p", part).join(F.broadcast(offset_table), "_p")
            .select(col, (F.col("_offset") + F.col("_tag").bitwiseAND(F.lit(low_bits))).cast("int").alias(index)))


def intersect_by_key(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of both inputs whose key occurs on both sides: m + n rows per key, never m x n.

    Each side is semi-joined to the other side's distinct keys, then the two
    are stacked.
    """
    keys = [key] if isinstance(key, str) else list(key)
    left_keys = left.select(*keys).distinct()
    right_keys = right.select(*keys).distinct()
    return left.join(right_keys, keys, "left_semi").unionByName(right.join(left_keys, keys, "left_semi"))


def remove_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Rows with ``|x - mean| < k * population stddev``; with stddev 0 no row stays.

    The two moments are one aggregate; they return to the driver as literals so
    the filter runs in the scan's stage with no join.
    """
    stats = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    if stats is None or stats["m"] is None:
        return df.limit(0)
    return df.filter(F.abs(F.col(col) - F.lit(stats["m"])) < F.lit(k) * F.lit(stats["s"]))


def quality_gate(valid: DataFrame, n_valid: int, n_invalid: int, ratio: float = 0.1) -> DataFrame:
    """Release ``valid`` only when ``n_invalid < ratio * n_valid``; otherwise no rows."""
    return valid if n_invalid < ratio * n_valid else valid.limit(0)


def hash_code(col: Column | str) -> Column:
    """Non-negative 64-bit code from a fixed hash of the value alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(c).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) from a hash of the seed and the given columns.

    Unlike ``rand``, the value does not depend on partitioning, so a split
    keyed on a row key is the same for the same seed on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def draw_per_row(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_u``, a uniform number from a hash of the whole row and its ordinal among equal rows.

    So a sample doesn't depend on how the input is split into tasks. Equal rows meet in one shuffle.
    """
    ordinal = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    return df.withColumn("_copy", ordinal).withColumn("_u", seeded_uniform(seed, *df.columns, "_copy"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same rows for the same seed and input."""
    return draw_per_row(df, seed).filter(F.col("_u") < fraction).select(*df.columns)


def exact_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly ``floor(n * fraction)`` rows, the same for the same seed and input.

    The rows with the smallest draws are wanted. A share a few standard deviations
    above theirs is sure to hold them; the surplus, which is small, is trimmed by
    finding the cut among its largest draws, so the sample itself is never gathered.
    """
    n = df.count()
    want = int(n * fraction)
    if want <= 0:
        return df.limit(0)
    drawn = draw_per_row(df, seed)
    share = min(1.0, (want + 6.0 * want ** 0.5 + 16.0) / n)
    candidates = drawn.filter(F.col("_u") < F.lit(share)) if share < 1.0 else drawn
    have = candidates.count()
    if have < want:
        candidates, have = drawn, n
    if have == want:
        return candidates.select(*df.columns)
    # Rows with the same draw are told apart by their values.
    order = F.struct("_u", F.xxhash64(*df.columns, "_copy"), *df.columns, "_copy")
    cut = candidates.select(order.alias("o")).orderBy(F.desc("o")).limit(have - want).agg(F.min("o").alias("o"))
    return candidates.join(F.broadcast(cut), order < F.col("o")).select(*[candidates[c] for c in df.columns])


def split_by_key(df: DataFrame, weights: Sequence[float], seed: int, names: Sequence[str],
                 key: Sequence[str], col: str = "split") -> DataFrame:
    """Label each row with one of ``names`` drawn with ``weights``, repeatable for a seed.

    The draw hashes the seed, the row key and the row's ordinal among rows
    sharing that key, so exact copies are decided separately and the result
    does not depend on partitioning.  ``key`` must be nearly unique: the
    ordinal is a window over it.
    """
    total = float(sum(weights))
    w = Window.partitionBy(*key).orderBy(*key)
    tagged = df.withColumn("_dup", F.row_number().over(w))
    u = seeded_uniform(seed, *key, "_dup")
    label = None
    edge = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        edge += weight / total
        label = F.when(u < F.lit(edge), F.lit(name)) if label is None else label.when(u < F.lit(edge), F.lit(name))
    label = F.lit(names[-1]) if label is None else label.otherwise(F.lit(names[-1]))
    return tagged.withColumn(col, label).drop("_dup")


def lookup_join(df: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to a lookup ``table`` and keep the column order of ``df``; Spark broadcasts by measured size."""
    joined = df.join(table, on, how)
    return joined.select(*df.columns, *[c for c in joined.columns if c not in df.columns])


def bag_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between ``a`` and ``b``, with ``_diff`` = copies in a - in b.

    One aggregation over the tagged union (one shuffle, partially aggregated)
    instead of two ``exceptAll`` passes.  Nulls compare equal, as in grouping.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_diff")).filter(F.col("_diff") != 0)


def bags_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether ``a`` and ``b`` hold the same rows with the same multiplicities."""
    return bag_differences(a, b).isEmpty()
