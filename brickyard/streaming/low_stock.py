"""Low-stock alerts from the order request stream.

Each batch is decided against the stock that the batches before it left, as in order intake, and
publishes the materials that its accepted requests took below the threshold together with the new
stock.  Stock only falls here, so a material alerts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.allocation import allocate_stock, low_stock_crossings
from brickyard.operators.intake import candidate_lines, checked_requests
from brickyard.session import materialize
from brickyard.sources import publish as pub
from brickyard.sources.tables import SCHEMAS
from brickyard.streaming.common import StateTables, changes, overlay, run_snapshot_stream

STOCK = ["id", "name", "stock", "active"]


def low_stock_step(materials: DataFrame, root: str, threshold: int):
    def step(batch: DataFrame, state: StateTables | None, batch_id: int) -> StateTables:
        checked = materialize(checked_requests(batch), "stream-checked")
        lines = materialize(candidate_lines(checked), "stream-lines")
        stock = materialize(overlay(
            materials.select(*STOCK), changes(batch.sparkSession, root, "material_changes", batch_id),
            lines.select(F.col("material_id").alias("id")).distinct()), "stream-stock")
        allocation = allocate_stock(stock, lines)
        accepted = materialize(allocation.lines.filter("accepted"), "stream-accepted")
        alerts = low_stock_crossings(stock, accepted, threshold).join(
            checked.select("seq", "received_at"), "seq")
        return {"alerts": alerts, "material_changes": allocation.materials}
    return step


def run_low_stock_stream(spark: SparkSession, source: str, root: str, materials: DataFrame, threshold: int = 50,
                         files_per_batch: int = 1):
    return run_snapshot_stream(spark, source, SCHEMAS["order_requests"], root, [],
                               low_stock_step(materials, root, threshold), files_per_batch,
                               changing=("material_changes",))


def published_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert of all published batches."""
    paths = [f"{pub.version_path(spark, root, v)}/alerts" for v in pub.published_versions(spark, root)]
    columns = "material_id bigint, name string, seq bigint, received_at timestamp_ntz, stock_before int, stock_after int"
    found = spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
    return found.select("material_id", "name", "seq", "received_at", "stock_before", "stock_after")
