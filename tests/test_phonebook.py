"""The phone book merged day by day: late days count, and a merged day is never merged again."""

import datetime as dt
import tempfile

from quarry.plans.phonebook import PERSON_COLUMNS, DailyMerge

SCHEMA = "write_id bigint, person_id bigint, written_at timestamp, kind string, set_columns array<string>, " + ", ".join(
    f"{c} string" for c in PERSON_COLUMNS)


def write(write_id, person, day, city, kind="insert"):
    return (write_id, person, dt.datetime(2026, 1, day, 12), kind, ["city"], "Ann", None, city, None, None, None)


def cities(book):
    return {r.person_id: r.city for r in book.current().collect()}


def test_late_day_stop_and_rerun(spark):
    writes = [write(1, 1, 1, "Rome"), write(3, 1, 3, "Oslo", "update"), write(4, 2, 3, "Bonn")]
    book = DailyMerge(spark, tempfile.mkdtemp(prefix="book-"))
    assert cities(book) == {}
    log = spark.createDataFrame(writes, SCHEMA)
    assert book.merge(log, most_days=1) == ["2026-01-01"] and cities(book) == {1: "Rome"}
    assert book.merge(log) == ["2026-01-03"] and cities(book) == {1: "Oslo", 2: "Bonn"}
    late = spark.createDataFrame([*writes, write(2, 1, 2, "Lima"), write(5, 3, 2, "Kyiv")], SCHEMA)
    assert book.merge(late) == ["2026-01-02"] and cities(book) == {1: "Oslo", 2: "Bonn", 3: "Kyiv"}
    assert book.merge(late) == [] and cities(book) == {1: "Oslo", 2: "Bonn", 3: "Kyiv"}
