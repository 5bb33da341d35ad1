"""Order lines as nested arrays, built once per order and joined on read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_TYPE = "array<struct<name:string,qty:int,unit:string,price:decimal(10,2)>>"


def nested_lines(items: DataFrame) -> DataFrame:
    """One row per order_id with ``items``: its lines as (name, qty, unit, price) in line id
    order, NULL fields kept.  The collected list is one order's cart, so its size is bounded
    by the cart, not the table."""
    collected = items.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("id"), F.col("material_name").alias("name"), F.col("quantity").alias("qty"),
        F.col("unit"), F.col("price")))).alias("_lines"))
    return collected.select(
        "order_id",
        F.transform("_lines", lambda x: F.struct(
            x["name"].alias("name"), x["qty"].alias("qty"), x["unit"].alias("unit"),
            x["price"].alias("price"))).alias("items"))


def attach_lines(orders: DataFrame, items: DataFrame, order_key: str = "id") -> DataFrame:
    """Left-join each order to its nested lines; an order without lines gets ``[]``."""
    lines = nested_lines(items.join(orders.select(F.col(order_key).alias("order_id")).distinct(),
                                    "order_id", "left_semi"))
    joined = orders.join(lines, orders[order_key] == lines["order_id"], "left").drop(
        lines["order_id"])
    return joined.withColumn("items", F.coalesce(F.col("items"), F.array().cast(LINE_TYPE)))
