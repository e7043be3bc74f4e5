"""Running sums and row numbers over ranges, against plain loops on rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import number_rows, running_sums

SCHEMA = "city string, day int, sold long, price double"


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(3)
    city = lambda: rng.choice(["Bern", "Bern", "Bern", None, "Ulm", ""])  # half of all rows share one city
    return [(city(), day, rng.choice([None, 0, 5, -2, 40]), rng.choice([None, 0.5, 2.25])) for day in rng.sample(range(5000), 3000)]


def test_running_sums(spark, sales):
    found = running_sums(spark.createDataFrame(sales, SCHEMA).repartition(8), ["day"], {"all_sold": "sold", "paid": "price"})
    assert found.columns == ["city", "day", "sold", "price", "all_sold", "paid"]
    sold, paid = 0, 0.0
    for row in sorted(found.collect(), key=lambda r: r.day):
        sold, paid = sold + (row.sold or 0), paid + (row.price or 0)
        assert (row.all_sold, row.paid) == (sold, pytest.approx(paid))
    assert sold == sum(row[2] or 0 for row in sales)


def test_number_rows_within_groups(spark, sales):
    found = number_rows(spark.createDataFrame(sales, SCHEMA).repartition(8), ["city"], [F.desc("day")], "place").collect()
    assert len(found) == len(sales)
    for city in {row[0] for row in sales}:
        days = sorted((row[1] for row in sales if row[0] == city), reverse=True)
        assert [row.day for row in sorted((r for r in found if r.city == city), key=lambda r: r.place)] == days
        assert sorted(r.place for r in found if r.city == city) == list(range(len(days)))


def test_empty_and_equal_rows(spark):
    rows = spark.createDataFrame([("Ulm", 1, 2, 0.5)] * 5, SCHEMA)
    assert sorted(r.total for r in running_sums(rows, ["day"], {"total": "sold"}).collect()) == [2, 4, 6, 8, 10]
    assert sorted(r.place for r in number_rows(rows, [], ["day"], "place").collect()) == list(range(5))
    assert running_sums(rows.limit(0), ["day"], {"total": "sold"}).count() == 0
    assert number_rows(rows.limit(0), ["city"], ["day"], "place").count() == 0
