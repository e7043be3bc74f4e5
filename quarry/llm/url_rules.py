"""Judge urls by the most specific of many host and path rules, in one sorted sweep."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a slash, which no host holds.

    A host and its subdomains share the host's key as a prefix, so they form one interval.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "/"), F.lit("/"))


def sweep(rows: Iterator[tuple[str, int, str, object]]) -> Iterator[tuple[object, tuple | None]]:
    """Pair every url with its rule. ``rows`` are ``(key, kind, path, payload)`` in order, rules (kind 0) before urls.

    The stack holds the rules whose interval is open: those of the current host
    and of the domains around it, the most specific on top.
    """
    stack: list[tuple[str, str, object]] = []
    for key, kind, path, payload in rows:
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if kind == 0:
            stack.append((key, path, payload))
        else:
            yield payload, next((rule for _, start, rule in reversed(stack) if path.startswith(start)), None)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", urls_per_range: int = 1_000_000) -> DataFrame:
    """Verdict of every url: ``page_id, host, path, rule, verdict``.

    ``rules`` holds ``host, path, verdict``. A rule fits its host and all
    subdomains where the url's path starts with the rule's. The longest host
    wins, then the longest path; equal rules go by verdict, allow before block.
    Urls that no rule fits get ``default`` and a null rule.

    Urls are dealt out by ranges of their reversed host, so a hot host is split
    over many tasks. A rule goes to every range that its interval meets, and
    each range is swept once in order.

    A null url, or one without ``://``, has an empty host and path. Repeated rows
    are judged alike. Rules with a null host or path fit nothing.
    """
    spark = urls.sparkSession
    url = F.coalesce(urls[url_col], F.lit(""))
    rows = urls.select(urls[id_col].cast("string").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("key", host_key(F.col("host"))).withColumn("tie", F.xxhash64("id", "path"))
    ranges = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // urls_per_range)
    # Any bounds give the same verdicts; these come from 20 urls per range, picked by hash.
    sample = sorted((row.key, row.tie) for row in rows.select("key", "tie").orderBy("tie", "key").limit(20 * ranges).collect())
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, pair) for pair in zip(key, tie)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_met(key: pd.Series) -> pd.Series:
        keys = [bound[0] for bound in bounds]
        return pd.Series([list(range(bisect_left(keys, k), bisect_right(keys, k[:-1] + "0") + 1)) for k in key])

    swept = rows.select(range_of("key", "tie").alias("range"), "key", F.lit(1).alias("kind"), "path", "id", "host",
                        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    known = rules.dropna(subset=["host", "path"]).dropDuplicates(["host", "path", "verdict"])
    opened = known.withColumn("key", host_key(F.translate("host", UPPER, LOWER))).select(
        F.explode(ranges_met("key")).alias("range"), "key", F.lit(0).alias("kind"), "path", F.lit(None).cast("string").alias("id"), "host",
        F.concat("host", "path").alias("rule"), "verdict")
    # Longer paths later, so that they lie on top of the stack.
    dealt = (swept.unionByName(opened).repartition(ranges // 4, "range")
             .sortWithinPartitions("range", "key", "kind", F.length("path"), "path", F.desc("verdict")))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The range leads the key, so a new range closes all intervals of the last one.
        def in_order() -> Iterator[tuple]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    yield f"{row.range}\t{row.key}", row.kind, row.path, (
                        (row.rule, row.verdict) if row.kind == 0 else (row.id, row.host, row.path))

        found: list[tuple] = []
        for page, rule in sweep(in_order()):
            found.append((*page, *(rule or (None, default))))
            if len(found) == 10_000:
                yield table(found)
                found = []
        yield table(found)

    def table(found: Sequence[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["page_id", "host", "path", "rule", "verdict"])

    judged = dealt.mapInPandas(judge, "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast(urls.schema[id_col].dataType))
