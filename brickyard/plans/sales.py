"""Sales reports over order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators import sales as ops
from brickyard.sources.tables import read_log, read_table


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bought_together(read_table(spark, data_dir, "order_items"))


def material_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.material_sales(*[read_table(spark, data_dir, name)
                                for name in ("shop_orders", "order_items", "materials")])


def restock_plan(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 12, 3)) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in ("materials", "shop_orders", "order_items")]
    return ops.restock_plan(*tables, F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))


def underpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in ("order_items", "shop_orders", "materials")]
    return ops.underpriced_sales(*tables, read_log(spark, data_dir, "material_changes"))
