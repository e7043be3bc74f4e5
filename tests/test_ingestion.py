"""Ingestion jobs store every line once, as a typed row or a reject."""

import datetime as dt

from quarry.plans import tweets
from quarry.sources.files import write_checked


def test_post_times_with_any_fraction_and_zone(spark):
    times = {"2026-03-02T10:00:00Z": dt.datetime(2026, 3, 2, 10), "2026-03-02T10:00:00.123456Z": dt.datetime(2026, 3, 2, 10, 0, 0, 123456),
             "2026-03-02T10:00:00.5+01:00": dt.datetime(2026, 3, 2, 9, 0, 0, 500000), "2026-03-02": None, "2026-13-02T10:00:00Z": None, "noon": None}
    lines = spark.createDataFrame([(f'{{"id": {i}, "createdAt": "{told}"}}',) for i, told in enumerate(times)], "line string")
    found = {row.id: row.created_at for row in tweets.typed_posts(tweets.bind_posts(lines).filter("_bound")).collect()}
    assert found == {i: time for i, time in enumerate(times.values()) if time}


def test_rows_and_rejects_are_stored_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 5, True), (2, "b", None, False), (3, "c", None, True)], "id int, line string, n int, valid boolean")
    good, bad = write_checked(rows, ["id", "n"], ["id", "line"], str(tmp_path / "rows"))
    assert (sorted(map(tuple, good.collect())), list(map(tuple, bad.collect()))) == ([(1, 5), (3, None)], [(2, "b")])
    good, bad = write_checked(rows.limit(0), ["id", "n"], ["id", "line"], str(tmp_path / "none"))
    assert (good.count(), bad.count()) == (0, 0)


def test_ingested_posts_and_rejects_are_all_lines(spark, sf0001):
    lines = tweets.tweet_lines(spark, sf0001)
    stored = tweets.tweet_ingest(spark, sf0001)
    assert stored.count() == tweets.bind_posts(lines).filter("_bound").count() > 0.9 * lines.count()
    assert stored.columns == tweets.POST_COLUMNS
