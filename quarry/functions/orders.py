"""Typing of stock-order lines ``time,order_id,client_id,symbol,amount,price,side``.

Everything is a JVM-side column expression, so parsing stays inside whole-stage
code generation and works the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import computed_once

ORDER_COLUMNS = ["time", "order_id", "client_id", "symbol", "amount", "price", "side"]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The whole line's shape in one pass: seven comma-separated fields of the right forms.
LINE_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    r",[+-]?[0-9]+,[+-]?[0-9]+,[^,]+,[+-]?[0-9]+,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+),[BS]\z"
)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def order_fields(line: Column, parts: Column) -> dict[str, Column]:
    """Typed fields of an order line plus its validity flag ``valid``; ``parts`` is the line split at commas.

    A line is valid when it splits at commas into exactly seven untrimmed
    fields: a real ``yyyy-MM-dd HH:mm:ss`` time, integer ids and amount, a
    non-empty symbol, a decimal price and side ``B`` or ``S``.
    """
    raw = {name: _field(parts, i) for i, name in enumerate(ORDER_COLUMNS)}
    typed = {
        "time": F.try_to_timestamp(raw["time"], F.lit(TIME_FORMAT)),
        "order_id": raw["order_id"].try_cast("bigint"),
        "client_id": raw["client_id"].try_cast("bigint"),
        "symbol": raw["symbol"],
        "amount": raw["amount"].try_cast("int"),
        "price": raw["price"].try_cast("double"),
        "side": raw["side"],
    }
    # One anchored pattern checks every field's form; the casts then reject
    # impossible dates and numbers that overflow their type.
    valid = (line.rlike(LINE_SHAPE) & typed["time"].isNotNull() & typed["order_id"].isNotNull()
             & typed["client_id"].isNotNull() & typed["amount"].isNotNull() & typed["price"].isNotNull())
    typed["valid"] = F.coalesce(valid, F.lit(False))
    return typed


def with_order_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed order fields and ``valid`` to each row."""
    split = computed_once(df, F.split(line, ",", -1), "_parts")
    return split.withColumns(order_fields(F.col(line), F.col("_parts"))).drop("_parts")


def split_orders(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Return ``(orders, rejects)``: typed valid lines and the raw invalid ones."""
    parsed = with_order_fields(df, line)
    orders = parsed.filter("valid").select(*keep, *ORDER_COLUMNS)
    rejects = parsed.filter(~F.col("valid")).select(*keep, line)
    return orders, rejects


def valid_orders(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    return split_orders(df, line, keep)[0]
