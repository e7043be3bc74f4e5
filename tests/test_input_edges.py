"""Inputs at the edge of what the jobs accept. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.geodesy import vincenty_inverse
from quarry.functions.orders import LINE_SHAPE
from quarry.operators.relational import bernoulli_sample, exact_sample
from quarry.plans import books, radio, tweets


def test_order_line_must_end_after_its_side(spark):
    line = "2026-03-02 09:30:00,1,2,ABC,5,1.5,B"
    rows = spark.createDataFrame([(line,), (line + "\r",), (line + "\n",)], "line string")
    assert [r[0] for r in rows.select(F.col("line").rlike(LINE_SHAPE)).collect()] == [True, False, False]


def test_call_sign_must_match_as_a_whole(spark):
    rows = spark.createDataFrame([("K1ABC",), ("K1ABC\n",), (" ",), (None,)], "callsign string")
    assert [r[0] for r in rows.select(radio.sign_validity()).collect()] == ["valid", "invalid", "blank", "blank"]


def test_post_line_is_one_object(spark):
    lines = ['{"id":1}', '{"id":1} junk', '{"id":2}{"id":3}', '\t{"id":4}', '[{"id":5}]', ""]
    rows = tweets.bind_posts(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r[0] for r in rows.select("_bound").collect()] == [True, False, False, True, False, False]


def test_post_counts_by_its_row_that_has_the_value(spark, tmp_path):
    lines = [('{"id":1,"text":"a","user":null}', "2026-03-02 00:00:00"),
             ('{"id":1,"text":"a","retweetCount":7,"user":{"id":3,"name":"n","favouritesCount":1}}', "2026-03-02 00:00:01")]
    spark.createDataFrame(lines, "line string, at string").select(
        "line", F.to_timestamp("at").alias("received_at")).write.parquet(f"{tmp_path}/tweet_json.parquet")
    assert [r.retweet_count for r in tweets.top_retweeted(spark, str(tmp_path)).collect()] == [7]
    assert [(r.user_id, r.posts) for r in tweets.tweet_user_totals(spark, str(tmp_path)).collect()] == [(3, 1)]


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(2000).select((F.col("id") % 700).alias("a"), F.lit("x").alias("b"))
    for sample in (bernoulli_sample, exact_sample):
        one, many = (sorted(map(tuple, sample(rows.repartition(n), 0.1, 3).collect())) for n in (1, 7))
        assert one == many
    assert len(exact_sample(rows, 0.1, 3).collect()) == 200


def test_opposite_points():
    found = vincenty_inverse(np.array([0.0, 0.0]), np.array([0.0, 0.0]), np.array([0.0, 0.5]), np.array([180.0, 179.7]))
    assert found == pytest.approx([20003931, 19936288], rel=1e-3)


def test_language_without_words_keeps_its_row(spark, tmp_path):
    spark.createDataFrame([(1, 1, "en", "One two."), (2, 1, "fr", "...")], "book_id long, line_no int, lang string, value string").write.parquet(
        f"{tmp_path}/book_lines.parquet")
    rows = {r.lang: r for r in books.corpus_statistics(spark, str(tmp_path)).collect()}
    assert rows["en"].n_words == 2
    assert (rows["fr"].n_words, rows["fr"].chars_per_word) == (0, None)
