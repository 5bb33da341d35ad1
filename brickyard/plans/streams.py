"""Streaming jobs run to completion over a folder of log files.

``source`` is a folder (or file pattern) of Parquet log files that arrive in seq order; the
snapshot tables come from ``data_dir``.  Each job runs its stream with an available-now
trigger below ``root`` (checkpoint and published versions) and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.session import new_run_dir
from brickyard.sources.tables import read_table, table_path
from brickyard.streaming import catalog as catalog_stream
from brickyard.streaming import intake as intake_stream
from brickyard.streaming import low_stock, order_state


def stream_order_intake(spark: SparkSession, data_dir: str, source: str | None = None,
                        root: str | None = None, files_per_batch: int = 1) -> DataFrame:
    root = root or new_run_dir(spark, "stream-intake")
    intake_stream.run_order_intake_stream(
        spark, source or table_path(data_dir, "order_requests"), root,
        read_table(spark, data_dir, "materials"), read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
        files_per_batch)
    return intake_stream.stream_outcomes(spark, root)


def stream_order_state(spark: SparkSession, data_dir: str, source: str | None = None,
                       root: str | None = None, files_per_batch: int = 1) -> DataFrame:
    root = root or new_run_dir(spark, "stream-order-state")
    orders = read_table(spark, data_dir, "shop_orders")
    order_state.run_order_state_stream(
        spark, source or table_path(data_dir, "order_events"), root, orders, False,
        files_per_batch)
    return order_state.current_orders(spark, root, orders).select(
        "id", "status", "notes", "updated_at")


def stream_daily_revenue(spark: SparkSession, data_dir: str, source: str | None = None,
                         root: str | None = None, files_per_batch: int = 1) -> DataFrame:
    root = root or new_run_dir(spark, "stream-daily-revenue")
    orders = read_table(spark, data_dir, "shop_orders")
    order_state.run_order_state_stream(
        spark, source or table_path(data_dir, "order_events"), root, orders, True,
        files_per_batch)
    return order_state.current_daily(spark, root, orders).select("date", "revenue", "orders")


def stream_catalog_changes(spark: SparkSession, data_dir: str, source: str | None = None,
                           root: str | None = None, files_per_batch: int = 1) -> DataFrame:
    root = root or new_run_dir(spark, "stream-catalog")
    materials = read_table(spark, data_dir, "materials")
    catalog_stream.run_catalog_stream(
        spark, source or table_path(data_dir, "material_changes"), root, materials,
        files_per_batch)
    return catalog_stream.current_materials(spark, root, materials)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                            files_per_batch: int = 1, threshold: int = 50) -> DataFrame:
    root = root or new_run_dir(spark, "stream-low-stock")
    low_stock.run_low_stock_stream(spark, source or table_path(data_dir, "order_requests"), root,
                                   read_table(spark, data_dir, "materials"), threshold, files_per_batch)
    return low_stock.published_alerts(spark, root)
