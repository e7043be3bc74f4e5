"""Merged summaries, JSON profiles and bucketed tables, on rows made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.json_profile import json_profile
from quarry.operators.stats import five_number_summary
from quarry.operators.udfs import heavy_items
from quarry.plans import retail
from quarry.sources.quoted_csv import write_quoted_csv


@pytest.mark.parametrize("parts", [1, 150])
def test_no_heavy_item_is_lost(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.choice([f"light{rng.randrange(3000)}", f"heavy{rng.randrange(8)}"]), rng.choice([0, 1, 10, 500])) for _ in range(6000)]
    sums = Counter()
    for item, weight in rows:
        sums[item] += weight
    for share in (0.01, 0.05, 0.5):
        found = [r.item for r in heavy_items(spark.createDataFrame(rows, "item string, size long").repartition(parts), "item", "size", share).collect()]
        assert {item for item, n in sums.items() if n > share * sum(sums.values())} <= set(found)
        assert len(found) == len(set(found)) <= 1 / share


def test_json_profile(spark):
    lines = ['{"a": 1, "b": {"c": [1, 2.0, "x", {"d": null}]}}', ' {"a": 1e3, "a": true}\n', '{"b": {}, "é.x": "y"}', '{"a": 123456789012345678901234567890}',
             "", None, "[1]", '{"a": 1} x', '{"a": NaN}', '{"a": 01}', "7", '{"a": ' + "[" * 100000, '{"b": {}}', '{"b": {}}']
    found = {(r.path, r.type): r.lines for r in json_profile(spark.createDataFrame([(x,) for x in lines], "line string"), "line").collect()}
    assert found == {
        ("", "object"): 6, ("a", "integer"): 2, ("a", "boolean"): 1, ("b", "object"): 4, ("b.c", "array"): 1, ("b.c[]", "integer"): 1,
        ("b.c[]", "decimal"): 1, ("b.c[]", "string"): 1, ("b.c[]", "object"): 1, ("b.c[].d", "null"): 1, ("é.x", "string"): 1, (None, "invalid"): 8}


def test_loaded_sales_join_without_a_shuffle(spark, sf0001, tmp_path):
    for name in ("orders", "lineitem"):
        write_quoted_csv(spark.read.parquet(f"{sf0001}/{name}.parquet"), str(tmp_path / name))
    database = f"sales_{tmp_path.name}"
    found = retail.load_sales(spark, str(tmp_path / "orders"), str(tmp_path / "lineitem"), database)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    again = retail.reconcile_orders(spark.table(f"{database}.sales_orders"), spark.table(f"{database}.sales_lines"))
    assert found.exceptAll(again).isEmpty()
    assert found.agg(F.sum("line_count")).first()[0] == spark.read.parquet(f"{sf0001}/lineitem.parquet").count()


def test_exact_quartiles_of_many_distinct_values(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, "large").when(F.col("id") < 30, "small").when(F.col("id") < 33, "none").alias("kind"),
        F.when((F.col("id") % 7 > 0) & ~F.col("id").between(30, 32), F.xxhash64("id") / 1e12).alias("size"))
    found = {r.kind: tuple(r)[1:] for r in five_number_summary(rows, "size", "kind").collect()}
    percentiles = F.percentile("size", F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)]))
    expected = {r.kind: r.p for r in rows.groupBy("kind").agg(percentiles.alias("p")).collect()}
    assert found.keys() == expected.keys() == {"large", "small", "none", None}
    for kind, values in expected.items():
        assert found[kind] == ((None,) * 5 if values is None else pytest.approx(values, rel=1e-12))
