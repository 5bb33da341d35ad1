"""Goods that go back into stock when orders are cancelled, and out again when they are revived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _void(status: str) -> Column:
    return F.coalesce(F.col(status).isin("cancelled", "rejected"), F.lit(False))


def returned_stock(before: DataFrame, after: DataFrame, items: DataFrame, materials: DataFrame) -> DataFrame:
    """(material_id, returned, retaken, stock_before, stock_after) of every known material with a line
    of an order that became void, or was void and is not any more, between ``before`` and ``after``."""
    turned = (before.select(F.col("id").alias("order_id"), _void("status").alias("_was"))
              .join(after.select(F.col("id").alias("order_id"), _void("status").alias("_is")), "order_id")
              .filter("_was != _is"))

    def quantity(when: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(when), F.col("quantity"))), F.lit(0)).cast("bigint")

    moved = (items.join(turned, "order_id").groupBy("material_id")
             .agg(quantity("_is").alias("returned"), quantity("_was").alias("retaken")))
    stock = materials.select(F.col("id").alias("material_id"), F.col("stock").alias("stock_before"))
    after_all = F.col("stock_before") + F.col("returned") - F.col("retaken")
    return moved.join(stock, "material_id").select("material_id", "returned", "retaken", "stock_before",
                                                   after_all.cast("bigint").alias("stock_after"))


def restocked(materials: DataFrame, moved: DataFrame) -> DataFrame:
    """``materials`` with the stock that ``returned_stock`` gives them."""
    new = moved.select(F.col("material_id").alias("id"), F.lit(True).alias("_moved"), "stock_after")
    stock = F.when(F.col("_moved"), F.col("stock_after").cast("int")).otherwise(F.col("stock")).alias("stock")
    return materials.join(new, "id", "left").select(*[stock if c == "stock" else c for c in materials.columns])
