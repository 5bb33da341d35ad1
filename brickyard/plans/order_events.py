"""Order event jobs over shop_orders and order_events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import order_events as ops
from brickyard.operators.returns import restocked, returned_stock
from brickyard.session import materialize
from brickyard.sources.callbacks import parse_callbacks as parse
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table


def apply_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event log, publish the new orders table and return what events can change."""
    orders = read_table(spark, data_dir, "shop_orders")
    changed = ops.apply_order_events(orders, read_log(spark, data_dir, "order_events"))
    written = publish_tables(spark, "order-events", {"shop_orders": changed.select(*orders.columns)})
    return written["shop_orders"].select("id", "status", "notes", "updated_at")


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_status_timeline(read_table(spark, data_dir, "shop_orders"),
                                     read_log(spark, data_dir, "order_events"))


def parse_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(read_log(spark, data_dir, "order_events")).select(
        "seq", "kind", "order_number", "value", "action")


def callback_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.callback_outcomes_daily(read_log(spark, data_dir, "order_events"))


def return_cancelled_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event log, put goods of orders it voids back into stock and take those of revived
    orders, publish orders and materials together, and return the materials that moved."""
    orders, items, materials = (read_table(spark, data_dir, name) for name in ("shop_orders", "order_items", "materials"))
    changed = materialize(ops.apply_order_events(orders, read_log(spark, data_dir, "order_events")), "returns-orders")
    moved = materialize(returned_stock(orders, changed, items, materials), "returns")
    publish_tables(spark, "returns", {"materials": restocked(materials, moved), "shop_orders": changed})
    return moved
