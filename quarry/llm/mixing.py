"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import word_count
from quarry.operators.relational import seeded_uniform


def text_quality(text: Column) -> Column:
    """Sampling weight in (0, 1]: the share of characters that are letters with their marks, digits or white space, at least 0.05."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_epochs: float) -> DataFrame:
    """Share ``total_share`` of all words among the sources by weight, none above ``most_epochs`` times its size.

    ``sizes`` holds ``source, source_size``, one row per source. Weights go to the
    sources in code-point order, null last, and start over when they run out.
    What a full source cannot take is shared again by weight. In the order of
    ``limit / weight`` the full sources come first, so running sums over the
    sources find the level at which the rest is filled.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
            .withColumn("room", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("open_level", F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), ignorenulls=True).over(whole))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("open_level"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, most_epochs: float = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, slices: int = 1024) -> DataFrame:
    """How many words the mix takes from each document so that every source meets its target.

    A source first gives all its documents once for each complete epoch that
    fits its target. The rest comes from a weighted sample without replacement:
    each document draws the key ``u ** (1 / quality)``, and documents are taken
    from the largest key down until the running sum of their words is nearest
    to what is missing. ``u`` is a hash of the seed and the id, so reruns agree.

    The running sum has two levels: sums over ``slices`` equal ranges of the key,
    and a running sum within each range, so a source of any size spreads over
    many tasks.

    Returns ``doc_id, size, source_size, target, taken``. Null and empty texts
    have size 0 and take nothing. A null source is a source of its own. Rows
    that repeat an id are separate documents with the same key.
    """
    sized = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    sized = sized.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                         F.pow(seeded_uniform(seed, "doc_id"), 1 / text_quality(F.col("text"))).alias("key"))
    sized = sized.withColumn("slice", F.floor((1 - F.col("key")) * slices))

    slice_sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slice_sums.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slice_sums.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
            .withColumnRenamed("source", "_source").withColumnRenamed("slice", "_slice")
            .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
            .withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size")))
    order = Window.partitionBy("source", "slice").orderBy(F.desc("key"), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.col("earlier") + F.sum("size").over(order)
    chosen = (running - F.col("size") / 2 <= F.col("missing")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
            .withColumn("chosen", chosen)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + F.when(F.col("missing") > 0, F.col("chosen")).otherwise(0)))
                    .cast("long").alias("taken")))
