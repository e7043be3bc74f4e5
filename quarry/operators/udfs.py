"""Extension points: SQL-registered functions, per-partition clients, external programs,
mergeable aggregates and flat maps."""

from __future__ import annotations

import shlex
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_text_length(spark: SparkSession, name: str = "text_length") -> None:
    """Register a vectorised code-point length function callable from SQL."""

    @F.pandas_udf("int")
    def text_length(s: pd.Series) -> pd.Series:
        return s.str.len().astype("Int32")

    spark.udf.register(name, text_length)


def enrich_partitions(df: DataFrame, key: str, client_factory: Callable[[], Callable[[str], str | None]],
                      schema: str, answer: str = "answer") -> DataFrame:
    """Look up each distinct key with one client per partition; empty answers are dropped.

    Keys are de-duplicated first so each is asked once; the client is built
    once per task and asked a whole Arrow batch at a time.
    """
    keys = df.select(key).distinct()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            answers = batch[key].map(client)
            out = pd.DataFrame({key: batch[key], answer: answers})
            yield out[out[answer].notna() & (out[answer].astype(str).str.len() > 0)]

    return keys.mapInPandas(ask, schema)


def pipe_rows(df: DataFrame, command: str, env: dict | None = None) -> DataFrame:
    """Stream each partition's rows, as CSV lines, through an external program.

    Returns one ``line`` row per line the program prints.  The program must be
    present on every executor.
    """
    lines = df.select(F.to_csv(F.struct(*df.columns)).alias("line")).rdd.map(lambda row: row[0])
    piped = lines.pipe(command if env is None else command, env=env or {})
    return piped.map(lambda text: (text,)).toDF("line string")


def shell_command(*argv: str) -> str:
    return " ".join(shlex.quote(a) for a in argv)


def mergeable_aggregate(df: DataFrame, keys: list[str], value: str, partial: Callable[[pd.DataFrame], pd.DataFrame],
                        merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str, schema: str) -> DataFrame:
    """A caller-defined aggregate with a per-partition partial step and a per-key merge step.

    ``partial`` turns a batch of rows into partial states per key; the states
    are shuffled by key and ``merge`` combines all states of one key.  As in a
    combiner, only partial states cross the network.
    """
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield partial(batch)

    states = df.select(*keys, value).mapInPandas(partials, partial_schema)
    return states.groupBy(*keys).applyInPandas(merge, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Apply a caller's one-row-to-many function batch by batch (Arrow), yielding rows of ``schema``."""
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [row for record in batch.to_dict("records") for row in fn(record)]
            yield pd.DataFrame(out) if out else pd.DataFrame(columns=[p.strip().split()[0] for p in schema.split(",")])

    return df.mapInPandas(expand, schema)


def merge_summaries(df: DataFrame, summarise: Callable[[pd.DataFrame], pd.DataFrame],
                    merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, at_once: int = 64) -> DataFrame:
    """One summary of all rows by a caller's functions: ``summarise`` a batch, and ``merge`` two summaries into one.

    Each task merges its batches as they come, so it holds two summaries. Those
    of the tasks are then merged ``at_once`` to a group, until one is left. The
    summaries must be of bounded size, whatever they are made of.
    """
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for batch in batches:
            whole = summarise(batch) if whole is None else merge(whole, summarise(batch))
        if whole is not None:
            yield whole

    def of_group(summaries: pd.DataFrame) -> pd.DataFrame:
        group = summaries["_part"].iloc[0] // at_once
        parts = [part.drop(columns="_part") for _, part in summaries.groupby("_part")]
        return reduce(merge, parts).assign(_part=group)

    parts = df.rdd.getNumPartitions()
    summaries = df.mapInPandas(of_task, schema).withColumn("_part", F.spark_partition_id().cast("long"))
    while parts > 1:
        summaries = summaries.groupBy(F.floor(F.col("_part") / at_once)).applyInPandas(of_group, f"{schema}, _part long")
        parts = -(-parts // at_once)
    return summaries.drop("_part")


def heavy_items(df: DataFrame, item: str, weight: str, share: float) -> DataFrame:
    """Every ``item`` that may hold more than ``share`` of all ``weight``, in one pass; some others may come along.

    A summary keeps the heaviest items. When there are more than ``1 / share``, the
    weight of the next one is taken off them all. So an item loses less than the share in all,
    and one above it is never lost. Weights are whole numbers, none below 0.
    """
    most = int(1 / share)

    def trim(sums: pd.Series) -> pd.DataFrame:
        sums = sums.sort_values(ascending=False)
        if len(sums) > most:
            sums = sums.iloc[:most] - sums.iloc[most]
        return sums[sums > 0].rename(weight).rename_axis(item).reset_index()

    add = lambda rows: trim(rows.groupby(item)[weight].sum())
    kind = df.schema[item].dataType.simpleString()
    return merge_summaries(df.select(item, weight), add, lambda a, b: add(pd.concat([a, b])), f"{item} {kind}, {weight} long").select(item)
