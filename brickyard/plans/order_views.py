"""Order views over shop_orders, order_items and order_lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import order_views as ops
from brickyard.operators.deliveries import delivery_rounds
from brickyard.sources.tables import read_log, read_table


def track_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_orders(read_log(spark, data_dir, "order_lookups"),
                            read_table(spark, data_dir, "shop_orders"),
                            read_table(spark, data_dir, "order_items"))


def order_board(spark: SparkSession, data_dir: str, status: str = "") -> DataFrame:
    return ops.order_board(read_table(spark, data_dir, "shop_orders"),
                           read_table(spark, data_dir, "order_items"), status)


def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_lines_flat(read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "order_items"))


def pack_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pack_order_items(read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "order_items"))


def unpack_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs every order's lines, then reads the packed text back."""
    return ops.unpack_order_items(pack_order_items(spark, data_dir))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_total_mismatches(read_table(spark, data_dir, "shop_orders"),
                                      read_table(spark, data_dir, "order_items"))


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_labels(read_table(spark, data_dir, "shop_orders"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_amounts(read_table(spark, data_dir, "order_items"))


def plan_delivery_rounds(spark: SparkSession, data_dir: str, stops: int = 20) -> DataFrame:
    """Rounds of neighbouring places, with at most ``stops`` orders each, for all confirmed orders."""
    return delivery_rounds(read_table(spark, data_dir, "shop_orders"), stops)
