"""Export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.session import new_run_dir
from brickyard.sources import export
from brickyard.sources.tables import read_table


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every order as a JSON document and return what the folder holds."""
    path = new_run_dir(spark, "orders-json")
    export.export_orders_json(read_table(spark, data_dir, "shop_orders"),
                              read_table(spark, data_dir, "order_items"), path)
    return export.read_exported(spark, path)
