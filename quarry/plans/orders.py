"""Batch jobs over the stock-order feed: ingestion, per-symbol and global figures.

Each job takes the folder holding the raw tables and returns a DataFrame.
The reference SQL next to a job states the same result for DuckDB, over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.orders import ORDER_COLUMNS, split_orders, with_order_fields
from quarry.operators.relational import hash_code, remove_outliers
from quarry.operators.windows import number_rows
from quarry.session import run_dir, use_utc
from quarry.sources import files as io
from quarry.tables import read_table

FEED_COLUMNS = ["file_name", "line_no", "arrived_at", "line"]

# Valid order lines, typed; shared by the reference SQL of every job below.
VALID_ORDERS_SQL = r"""
WITH parts AS (
  SELECT file_name, line_no, arrived_at, line, string_split(line, ',') AS f FROM order_feed
), valid_orders AS (
  SELECT file_name, line_no, arrived_at,
         try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS time,
         TRY_CAST(f[2] AS BIGINT) AS order_id, TRY_CAST(f[3] AS BIGINT) AS client_id,
         f[4] AS symbol, TRY_CAST(f[5] AS INTEGER) AS amount, TRY_CAST(f[6] AS DOUBLE) AS price,
         f[7] AS side
  FROM parts
  WHERE len(f) = 7
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND length(f[4]) > 0
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL
    AND f[7] IN ('B', 'S')
)
"""

ORDER_FILE_INGEST_SQL = VALID_ORDERS_SQL + """
SELECT file_name, line_no, time, order_id, client_id, symbol, amount, price, side FROM valid_orders
"""

ORDER_SYMBOL_STATS_SQL = VALID_ORDERS_SQL + """
SELECT symbol, count(*) AS orders, count(DISTINCT client_id) AS clients,
       CAST(sum(amount) AS BIGINT) AS total_amount, sum(price) / count(*) AS mean_price,
       count(*) FILTER (WHERE side = 'B') / count(*) AS buy_share
FROM valid_orders GROUP BY symbol
"""

ORDER_TOTALS_SQL = VALID_ORDERS_SQL + """
SELECT count(*) AS lines, count(DISTINCT order_id) AS distinct_orders,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount, avg(price) AS mean_price
FROM valid_orders
"""

FREQUENT_SYMBOLS_SQL = VALID_ORDERS_SQL + """
SELECT symbol, count(*) AS orders FROM valid_orders GROUP BY symbol HAVING count(*) > 1000
"""

ORDER_FILE_MEAN_PRICE_SQL = VALID_ORDERS_SQL + """
SELECT file_name, count(*) AS prices, avg(price) AS mean_price FROM valid_orders GROUP BY file_name
"""

ORDER_PRICE_OUTLIERS_REMOVED_SQL = VALID_ORDERS_SQL + """
, stats AS (SELECT avg(price) AS m, stddev_pop(price) AS s FROM valid_orders)
SELECT file_name, line_no, symbol, price FROM valid_orders, stats WHERE abs(price - m) < 3 * s
"""

DISTINCT_CLIENT_SYMBOLS_SQL = VALID_ORDERS_SQL + """
SELECT DISTINCT client_id, symbol FROM valid_orders
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = VALID_ORDERS_SQL + """
SELECT symbol, CAST(count(*) AS INTEGER) AS order_count FROM valid_orders GROUP BY symbol
"""


def order_feed(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "order_feed", columns or FEED_COLUMNS)


def valid_orders(spark: SparkSession, base_dir: str, with_arrival: bool = False) -> DataFrame:
    """Typed valid order lines with their file name and line number."""
    use_utc(spark)
    keep = ("file_name", "line_no", "arrived_at") if with_arrival else ("file_name", "line_no")
    return split_orders(order_feed(spark, base_dir), keep=keep)[0]


def order_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type every order line, quarantine bad ones, and write both as tables.

    The declared split (no schema inference) yields typed orders and the raw
    rejects; both are written as Parquet in one pass and the typed table
    is returned from storage.  valid + rejected equals the input.
    """
    use_utc(spark)
    place = ["file_name", "line_no"]
    orders, _ = io.write_checked(with_order_fields(order_feed(spark, base_dir)), [*place, *ORDER_COLUMNS], [*place, "line"],
                                 run_dir(spark, "order_file_ingest"))
    return orders


def order_symbol_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: orders, distinct clients, total amount, mean price and buy share."""
    orders = valid_orders(spark, base_dir)
    return orders.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        (F.sum("price") / F.count(F.lit(1))).alias("mean_price"),
        (F.count_if(F.col("side") == "B") / F.count(F.lit(1))).alias("buy_share"),
    )


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: valid lines, distinct order ids, summed amount and mean price."""
    orders = valid_orders(spark, base_dir)
    return orders.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_amount"),
        F.avg("price").alias("mean_price"),
    )


def frequent_symbols(spark: SparkSession, base_dir: str, above: int = 1000) -> DataFrame:
    """Symbols with strictly more than ``above`` valid lines."""
    orders = valid_orders(spark, base_dir)
    return orders.groupBy("symbol").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") > above)


def order_file_mean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival file: number of valid prices and their mean."""
    orders = valid_orders(spark, base_dir)
    return orders.groupBy("file_name").agg(F.count(F.lit(1)).alias("prices"), F.avg("price").alias("mean_price"))


def order_price_outliers_removed(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Valid lines whose price is within k population standard deviations of the mean."""
    orders = valid_orders(spark, base_dir).select("file_name", "line_no", "symbol", "price")
    return remove_outliers(orders, "price", k)


def distinct_client_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (client, symbol) pairs that traded."""
    return valid_orders(spark, base_dir).select("client_id", "symbol").distinct()


def symbol_hash_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fixed non-negative 64-bit hash code per traded symbol, for use as a feature."""
    symbols = valid_orders(spark, base_dir).select("symbol").distinct()
    return symbols.withColumn("code", hash_code("symbol"))


def symbol_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = valid_orders(spark, base_dir)
    return orders.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("order_count"))


def sequence_file_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write per-symbol counts as Hadoop (Text, IntWritable) sequence files and read them back."""
    from quarry.sources.sequence import read_sequence_file, write_sequence_file

    path = f"{run_dir(spark, 'sequence_file_roundtrip')}/symbol_counts"
    write_sequence_file(symbol_counts(spark, base_dir), "symbol", "order_count", path)
    return read_sequence_file(spark, path, "symbol string, order_count int")


ORDER_CLIENT_DAILY_VOLUME_SQL = VALID_ORDERS_SQL + """
, daily AS (
  SELECT CAST(time AS DATE) AS trade_date, client_id, count(*) AS orders, sum(amount * price) AS traded_value
  FROM valid_orders GROUP BY ALL
)
SELECT trade_date, client_id, orders, traded_value,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY traded_value DESC, client_id) AS INTEGER) AS day_rank
FROM daily
"""


def order_client_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trading day and client: valid orders and traded value, ranked within the day.

    The days' clients are sorted into ranges, so a day with any number of clients spreads over many tasks.
    """
    orders = valid_orders(spark, base_dir)
    daily = orders.groupBy(F.to_date("time").alias("trade_date"), "client_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount") * F.col("price")).alias("traded_value"))
    ranked = number_rows(daily, ["trade_date"], [F.desc("traded_value"), "client_id"], "day_rank")
    return ranked.withColumn("day_rank", (F.col("day_rank") + 1).cast("int"))


ORDER_SYMBOL_HOURLY_VWAP_SQL = VALID_ORDERS_SQL + """
SELECT symbol, date_trunc('hour', time) AS hour_start, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS total_amount,
       CASE WHEN sum(amount) <> 0 THEN sum(amount * price) / sum(amount) END AS vwap
FROM valid_orders GROUP BY ALL
"""


def order_symbol_hourly_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and hour of the order's own time; null where no amount was traded."""
    traded = F.sum(F.col("amount") * F.col("price"))
    return valid_orders(spark, base_dir).groupBy("symbol", F.date_trunc("hour", "time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("bigint").alias("total_amount"),
        F.try_divide(traded, F.sum("amount")).alias("vwap"))
