"""Stock figures from purchase files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.streaming.runner import latest_rows, per_batch, run_available
from quarry.streaming.sources import text_stream

PURCHASE_SCHEMA = ("receipt_id bigint, tx_date date, tx_time string, customer_id bigint, product_id bigint, "
                   "quantity int, price_paid decimal(12,2)")


def product_stock(spark: SparkSession, landing: str, out: str, products: DataFrame, files_per_batch: int = 16) -> DataFrame:
    """Units sold and left of every catalogue product, and the first day at whose end none were left.

    The stream keeps the units of each product and day, so files may arrive in
    any order; the running stock is worked out over one row per product and day.
    """
    lines = text_stream(spark, landing, PURCHASE_SCHEMA, "#", files_per_batch)
    daily = lines.groupBy("product_id", "tx_date").agg(F.sum("quantity").alias("units"))
    run_available(spark, daily.writeStream.outputMode("update").foreachBatch(per_batch(f"{out}/batches", lambda batch, _: batch)),
                  f"{out}/checkpoint")
    daily = latest_rows(spark, f"{out}/batches", "product_id bigint, tx_date date, units bigint", ["product_id", "tx_date"])
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("tx_date"))
    sold = products.select("product_id", "quantity").join(daily, "product_id", "left").withColumn("so_far", so_far)
    units = F.coalesce(F.sum("units"), F.lit(0))
    return sold.groupBy("product_id", "quantity").agg(
        units.alias("units_sold"), (F.col("quantity") - units).cast("bigint").alias("stock_left"),
        F.min(F.when(F.col("quantity") <= F.col("so_far"), F.col("tx_date"))).alias("sold_out_on")).drop("quantity")
