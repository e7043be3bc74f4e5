"""Stream jobs over small files written here: final results equal batch results."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from quarry.streaming import words as W


def _land(folder, name, columns, mtime):
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(columns), path, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (mtime, mtime))


def _orders_file(folder, name, lines, mtime, arrived):
    _land(folder, name, {
        "file_name": [name] * len(lines), "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
        "arrived_at": pa.array([arrived] * len(lines), pa.timestamp("us", tz="UTC")), "line": lines}, mtime)


def test_running_word_count_adds_up_across_books(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, text in enumerate(["rain  fell on Oslo", "", "on and on, rain"]):
        _land(landing, f"book-{i}", {"book_id": [i], "line_no": pa.array([1], pa.int32()), "lang": ["en"], "value": [text]}, 1_700_000_000 + i)
    out = tempfile.mkdtemp(prefix="out-")
    counts = {r.word: r.occurrences for r in W.running_word_count(spark, landing, out, files_per_batch=1).collect()}
    assert counts == {"rain": 2, "fell": 1, "on": 2, "Oslo": 1, "and": 1, "on,": 1}


def test_message_payload_round_trip(spark):
    from pyspark.sql import functions as F

    from quarry.functions.orders import split_orders
    from quarry.streaming.bus import message_lines, to_messages

    # Made-up order rows published as delimited messages and read back as lines.
    rows = spark.createDataFrame(
        [("2026-03-02 09:30:05", 1, 352, "IRUW", 33, "7.03", "S"), ("2026-03-02 09:30:06", 2, 35, "AB", 5, "1.5", "B")],
        "time string, order_id bigint, client_id bigint, symbol string, amount int, price string, side string")
    messages = to_messages(rows, rows.columns, key="order_id")
    batched = messages.agg(F.concat_ws("\n", F.collect_list("value")).alias("value"))
    lines = message_lines(batched).withColumn("file_name", F.lit("bus")).withColumn("line_no", F.lit(0))
    ok, bad = split_orders(lines)
    assert ok.count() == 2 and bad.count() == 0


def _client_files(spark, folder, files):
    """Made-up orders: per file, pairs of client and traded value."""
    arrived = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    for i, orders in enumerate(files):
        lines = [f"2026-03-02 10:00:{i:02d},{n},{client},SYM,1,{value},B" for n, (client, value) in enumerate(orders)]
        _orders_file(folder, f"f{i:02d}", lines, 1_700_000_000 + i, arrived)


def _ranked(files, k=5):
    sums = {}
    for client, value in (order for orders in files for order in orders):
        sums[client] = sums.get(client, 0) + value
    return sorted(sums.items(), key=lambda item: (-item[1], item[0]))[:k]


# Values fall in the last files, so that clients outside the old top return to it.
FALLING = [[(c, 10 * c) for c in range(1, 9)], [(1, 5), (2, 60)], [(8, -75), (7, -70)], [(9, 1)], [(2, -80), (6, -59)], [(3, 0)]]


def test_running_word_count_keeps_few_state_stores(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    _land(landing, "book", {"book_id": [1], "line_no": pa.array([1], pa.int32()), "lang": ["en"], "value": ["a b a"]}, 1_700_000_000)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert sorted(map(tuple, W.running_word_count(spark, landing, out).collect())) == [("a", 2), ("b", 1)]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    stores = [name for name in os.listdir(f"{out}/checkpoint/state/0") if name.isdigit()]
    assert len(stores) <= spark.sparkContext.defaultParallelism
