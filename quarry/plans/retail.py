"""Retail jobs over purchase lines and the product catalogue.

Money is summed as decimals, so totals do not depend on row order.  Top-k
results are cut before any join: the product lookups join at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import bags_equal, bernoulli_sample, dense_index, exact_sample, top_k
from quarry.session import run_dir
from quarry.sources import catalog
from quarry.sources import files as io
from quarry.sources.quoted_csv import read_quoted_csv
from quarry.tables import read_table

PURCHASE_COLUMNS = ["receipt_id", "tx_date", "tx_time", "customer_id", "product_id", "quantity", "price_paid"]
PURCHASE_SCHEMA = ("receipt_id bigint, tx_date date, tx_time string, customer_id bigint, product_id bigint, "
                   "quantity int, price_paid decimal(18,2)")
TIME_24H_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_12H_SHAPE = r"^[0-9]{1,2}:[0-9]{2} (AM|PM)$"

PURCHASE_LOAD_SQL = r"""
WITH t AS (
  SELECT p.*, trim(tx_time, ' ') AS tt FROM purchases p
), norm AS (
  SELECT t.*, CASE
      WHEN regexp_full_match(tt, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tt, '%H:%M:%S')
      WHEN regexp_full_match(tt, '[0-9]{1,2}:[0-9]{2} (AM|PM)') THEN try_strptime(tt, '%I:%M %p')
    END AS parsed
  FROM t
)
SELECT n.receipt_id, n.tx_date, strftime(n.parsed, '%H:%M:%S') AS tx_time, n.customer_id, n.product_id,
       trim(pr.product_name, ' ') AS product_name, n.quantity, n.price_paid
FROM norm n JOIN products pr ON n.product_id = pr.product_id
WHERE n.customer_id IS NOT NULL AND n.price_paid IS NOT NULL AND n.quantity >= 1 AND n.parsed IS NOT NULL
"""

TOP_DAILY_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(price_paid) DESC NULLS LAST, customer_id, tx_date) AS INTEGER) AS rank,
       customer_id, tx_date, CAST(sum(price_paid) AS DECIMAL(18,2)) AS spend
FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id, tx_date ORDER BY rank LIMIT 5
"""

CUSTOMER_REVENUE_SQL = """
SELECT customer_id, CAST(sum(quantity * price_paid) AS DECIMAL(38,2)) AS revenue, count(*) AS line_count
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMER_PRODUCTS_SQL = """
WITH days AS (
  SELECT customer_id, tx_date FROM purchases WHERE customer_id IS NOT NULL
  GROUP BY customer_id, tx_date ORDER BY sum(price_paid) DESC NULLS LAST, customer_id, tx_date LIMIT 5
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM purchases WHERE customer_id IN (SELECT customer_id FROM days)
)
SELECT b.customer_id, b.product_id, trim(p.product_name, ' ') AS product_name
FROM bought b LEFT JOIN products p ON b.product_id = p.product_id
"""

TOP_PRODUCTS_SQL = """
WITH units AS (
  SELECT product_id, sum(quantity) AS units FROM purchases GROUP BY product_id
  ORDER BY units DESC, product_id LIMIT 10
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY u.units DESC, u.product_id) AS INTEGER) AS units_rank,
         u.product_id, trim(p.product_name, ' ') AS product_name, CAST(u.units AS BIGINT) AS units, p.unit_price,
         CAST(u.units * p.unit_price AS DECIMAL(38,2)) AS total_value
  FROM units u LEFT JOIN products p ON u.product_id = p.product_id
)
SELECT units_rank, CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, product_id) AS INTEGER) AS value_rank,
       product_id, product_name, units, unit_price, total_value
FROM ranked
"""

TOP_RECEIPTS_BY_QUANTITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, receipt_id) AS INTEGER) AS rank, receipt_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM purchases GROUP BY receipt_id ORDER BY rank LIMIT 10
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, 'unsold' AS side, trim(product_name, ' ') AS product_name, CAST(0 AS BIGINT) AS line_count
FROM products WHERE product_id NOT IN (SELECT product_id FROM purchases)
UNION ALL
SELECT product_id, 'unknown' AS side, CAST(NULL AS VARCHAR) AS product_name, count(*) AS line_count
FROM purchases WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
"""

PRODUCT_NAME_INDEX_SQL = """
SELECT product_name, CAST(row_number() OVER (ORDER BY product_name COLLATE c) - 1 AS INTEGER) AS name_index
FROM (SELECT DISTINCT product_name FROM products)
"""

CATALOG_IMPORT_RECONCILE_SQL = """
SELECT 'products' AS table_name, count(*) AS source_rows, count(*) AS target_rows, true AS counts_match FROM products
UNION ALL
SELECT 'purchases', count(*), count(*), true FROM purchases
"""

PURCHASE_EXPORT_ROUNDTRIP_SQL = """
SELECT f.format, count(*) AS rows_written, count(*) AS rows_read, true AS identical
FROM purchases, (VALUES ('csv'), ('json'), ('parquet')) f(format) GROUP BY f.format
"""


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases", PURCHASE_COLUMNS)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products", ["product_id", "product_name", "unit_price", "quantity"])


def catalogue_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id to trimmed name and unit price."""
    return products(spark, base_dir).select(
        "product_id", F.trim(F.col("product_name")).alias("product_name"), "unit_price")


def normalise_time(tx_time: str = "tx_time"):
    """``HH:mm:ss`` or ``h:mm AM/PM`` (blanks trimmed) as 24-hour ``HH:mm:ss``; null otherwise."""
    t = F.trim(F.col(tx_time))
    parsed = (F.when(t.rlike(TIME_24H_SHAPE), F.try_to_timestamp(t, F.lit("HH:mm:ss")))
               .when(t.rlike(TIME_12H_SHAPE), F.try_to_timestamp(t, F.lit("h:mm a"))))
    return F.date_format(parsed, "HH:mm:ss")


VALID_COLUMNS = ["receipt_id", "tx_date", "tx_time", "customer_id", "product_id", "product_name", "quantity", "price_paid"]


def checked_purchases(purchase_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every line with its product's name, ``valid``, and the first failing ``reason`` if it is not.

    The catalogue is joined once (left), so every line keeps its row and learns whether its product exists.
    A rejected line keeps its time as it was.
    """
    names = catalogue.select("product_id", F.trim(F.col("product_name")).alias("product_name"),
                             F.lit(True).alias("_known"))
    lines = purchase_rows.withColumn("_time", normalise_time()).join(names, "product_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "null customer_id")
               .when(F.col("price_paid").isNull(), "null price_paid")
               .when(F.col("quantity") < 1, "quantity below 1")
               .when(F.col("_time").isNull(), "bad tx_time")
               .when(F.col("_known").isNull(), "unknown product_id"))
    valid = F.col("reason").isNull()
    return lines.withColumn("reason", reason).withColumn("valid", valid).withColumn(
        "tx_time", F.when(valid, F.col("_time")).otherwise(F.col("tx_time")))


def purchase_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, validated purchase lines with product names; rejects written with a reason, in the same pass.

    The typed tables are registered as views ``purchase_lines`` and ``catalogue``
    for SQL.
    """
    catalogue_rows = products(spark, base_dir)
    loaded, _ = io.write_checked(checked_purchases(purchases(spark, base_dir), catalogue_rows), VALID_COLUMNS,
                                 [*PURCHASE_COLUMNS, "reason"], run_dir(spark, "purchase_load"))
    loaded.createOrReplaceTempView("purchase_lines")
    catalogue_rows.createOrReplaceTempView("catalogue")
    return loaded


def daily_spend(purchase_rows: DataFrame) -> DataFrame:
    return (purchase_rows.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "tx_date")
            .agg(F.sum("price_paid").cast("decimal(18,2)").alias("spend")))


def top_daily_spenders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k customer-days with the largest total price paid; null spends rank last."""
    spend = daily_spend(purchases(spark, base_dir))
    ranked = top_k(spend, [F.desc_nulls_last("spend"), "customer_id", "tx_date"], k)
    return ranked.select("rank", "customer_id", "tx_date", "spend")


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of quantity x price paid and line count per customer."""
    rows = purchases(spark, base_dir).filter(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("price_paid")).cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))


def top_customer_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Products bought by the customers behind the k largest customer-day spends.

    The top customers are at most k ids; they come back to the driver and
    become an ``IN`` filter pushed into the purchases scan.  The catalogue
    lookup is a left join.
    """
    rows = purchases(spark, base_dir)
    top_customers = sorted({r["customer_id"] for r in top_daily_spenders(spark, base_dir, k).collect()})
    bought = rows.filter(F.col("customer_id").isin(top_customers)).select("customer_id", "product_id").distinct()
    names = catalogue_names(spark, base_dir).select("product_id", "product_name")
    return bought.join(names, "product_id", "left").select("customer_id", "product_id", "product_name")


def _lookup_bounded(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of a k-row key table (a top-k result) to a large table.

    The k rows are computed once and brought back; their keys become an
    ``IN`` filter that the Parquet scan of the large table pushes down, and
    the k rows are left-joined to the few matches.  The large table is
    neither shuffled nor joined in full, and the top-k is not recomputed.
    """
    spark = keys.sparkSession
    rows = keys.collect()
    small = spark.createDataFrame(rows, keys.schema)
    ids = [r[key] for r in rows]
    matched = table.filter(F.col(key).isin(ids)) if ids else table.limit(0)
    return small.join(F.broadcast(matched), key, "left")


def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Best sellers by units, with name, unit price and value, ranked by units and by value."""
    units = purchases(spark, base_dir).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    best = top_k(units, [F.desc("units"), "product_id"], k, "units_rank")
    enriched = _lookup_bounded(best, catalogue_names(spark, base_dir), "product_id").withColumn(
        "total_value", (F.col("units") * F.col("unit_price")).cast("decimal(38,2)"))
    by_value = F.row_number().over(Window.orderBy(F.desc_nulls_last("total_value"), "product_id"))
    return enriched.withColumn("value_rank", by_value.cast("int")).select(
        "units_rank", "value_rank", "product_id", "product_name", "units", "unit_price", "total_value")


def top_receipts_by_quantity(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    totals = purchases(spark, base_dir).groupBy("receipt_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"))
    return top_k(totals, [F.desc("total_quantity"), "receipt_id"], k).select("rank", "receipt_id", "total_quantity")


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products never bought, and purchased product ids missing from the catalogue."""
    counts = purchases(spark, base_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    catalogue = catalogue_names(spark, base_dir).select("product_id", "product_name")
    unsold = catalogue.join(counts, "product_id", "left_anti").select(
        "product_id", F.lit("unsold").alias("side"), "product_name", F.lit(0).cast("bigint").alias("line_count"))
    unknown = counts.join(catalogue, "product_id", "left_anti").select(
        "product_id", F.lit("unknown").alias("side"), F.lit(None).cast("string").alias("product_name"), "line_count")
    return unsold.unionByName(unknown)


def purchase_sample_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return bernoulli_sample(purchases(spark, base_dir), fraction, seed)


def purchase_sample_exact(spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return exact_sample(purchases(spark, base_dir), fraction, seed)


def product_name_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense zero-based index of the distinct product names in code-point order."""
    return dense_index(products(spark, base_dir), "product_name", "name_index")


def catalog_import_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy purchases and products into a catalogue database as Snappy Parquet and reconcile counts."""
    sources = {"purchases": purchases(spark, base_dir), "products": products(spark, base_dir)}
    location = run_dir(spark, "catalog_import")
    database = "retail_import_" + location.rsplit("/", 1)[-1]
    catalog.import_tables(spark, sources, database, location)
    return catalog.reconcile_row_counts(spark, sources, database)


def purchase_export_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write purchases as quoted CSV, JSON lines and Parquet, read each back with the schema, compare bags."""
    rows = purchases(spark, base_dir)
    out = run_dir(spark, "purchase_export")
    io.write_csv(rows, f"{out}/csv")
    io.write_json(rows, f"{out}/json")
    io.write_parquet(rows, f"{out}/parquet")
    back = {
        "csv": io.read_csv(spark, f"{out}/csv", PURCHASE_SCHEMA),
        "json": io.read_json_typed(spark, f"{out}/json", PURCHASE_SCHEMA),
        "parquet": spark.read.schema(PURCHASE_SCHEMA).parquet(f"{out}/parquet"),
    }
    written = rows.count()
    report = [(fmt, written, df.count(), bags_equal(rows, df.select(*PURCHASE_COLUMNS))) for fmt, df in back.items()]
    return spark.createDataFrame(report, "format string, rows_written bigint, rows_read bigint, identical boolean")


DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def database_range_read(spark: SparkSession, base_dir: str, lo: int | None = None, hi: int | None = None,
                        parts: int = 4) -> DataFrame:
    """Insert the catalogue into a database partition by partition, then read a key range back in parallel.

    The database is an in-process Derby instance, visible only to this JVM;
    on a cluster, pass the URL of a shared database instead.
    """
    from quarry.sources.jdbc import insert_rows, read_key_range

    catalogue = products(spark, base_dir)
    bounds = catalogue.agg(F.min("product_id"), F.max("product_id")).first()
    lo = bounds[0] if lo is None else lo
    hi = bounds[1] if hi is None else hi
    name = run_dir(spark, "derby").rsplit("/", 1)[-1]
    url = f"jdbc:derby:memory:catalogue_{name};create=true"
    insert_rows(catalogue, url, "PRODUCTS", mode="overwrite", properties=DERBY_DRIVER)
    rows = read_key_range(spark, url, "PRODUCTS", "PRODUCT_ID", lo, hi, parts, DERBY_DRIVER)
    return rows.toDF(*[c.lower() for c in rows.columns])


PURCHASE_REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, product_id, count(DISTINCT tx_date) AS days, CAST(sum(quantity) AS BIGINT) AS units
FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id, product_id HAVING count(DISTINCT tx_date) >= 2
"""


def purchase_repeat_customers(spark: SparkSession, base_dir: str, min_days: int = 2) -> DataFrame:
    """Customers who bought the same product on at least ``min_days`` different days, with days and units."""
    rows = purchases(spark, base_dir).filter(F.col("customer_id").isNotNull())
    per = rows.groupBy("customer_id", "product_id").agg(
        F.count_distinct("tx_date").alias("days"), F.sum("quantity").cast("bigint").alias("units"))
    return per.filter(F.col("days") >= min_days)


PRODUCT_BASKET_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT receipt_id, product_id FROM purchases WHERE quantity >= 1),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       baskets * (SELECT count(DISTINCT receipt_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id
"""


def product_basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought on one receipt, with how often and how much more often than by chance.

    Pairs are counted per task before they move, so a pair that is in very
    many baskets costs one row per task.
    """
    items = purchases(spark, base_dir).filter("quantity >= 1").select("receipt_id", "product_id").distinct()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.count_distinct("receipt_id")).scalar()
    first, second = (items.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = first.join(second, "receipt_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets"))
    counted = pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
    return counted.select(
        "product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


ORDERS = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
          "o_orderpriority string")
LINE_ITEMS = ("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
              "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz")

SALES_ORDER_RECONCILE_SQL = """
WITH l AS (
  SELECT l_orderkey, count(*) AS line_count, coalesce(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 0) AS lines_total
  FROM lineitem GROUP BY l_orderkey
)
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_orderkey IS NOT NULL AS has_order, o_totalprice AS order_total,
       coalesce(line_count, 0) AS line_count, coalesce(lines_total, 0) AS lines_total
FROM orders FULL JOIN l ON o_orderkey = l_orderkey
"""


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's stated total beside the number and sum of its lines, for orders or lines without the other too."""
    due = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    sums = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("line_count"), F.sum(due).alias("lines_total"))
    return orders.join(sums, F.col("o_orderkey") == F.col("l_orderkey"), "full").select(
        F.coalesce("o_orderkey", "l_orderkey").alias("order_key"), F.col("o_orderkey").isNotNull().alias("has_order"),
        F.col("o_totalprice").alias("order_total"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("lines_total", F.lit(0.0)).alias("lines_total"))


def load_sales(spark: SparkSession, orders_path: str, lines_path: str, database: str, buckets: int = 32) -> DataFrame:
    """Load delivered text files of orders and their lines into lasting tables of ``database``, and reconcile the two."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    orders = catalog.load_bucketed_table(read_quoted_csv(spark, orders_path, ORDERS), f"{database}.sales_orders", "o_orderkey", buckets)
    lines = catalog.load_bucketed_table(read_quoted_csv(spark, lines_path, LINE_ITEMS), f"{database}.sales_lines", "l_orderkey", buckets)
    return reconcile_orders(orders, lines)
