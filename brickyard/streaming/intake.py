"""Continuous order intake: each micro-batch of order requests is placed against the stock,
customers and ids left by the batches before it.

Only the rows a batch can touch are read: the customers whose phone appears in the batch
and the materials its requests name, each taken from the starting snapshot overlaid by
earlier batches' changes.  Each batch publishes its customer changes (updated and inserted
rows), the new stock of the materials it named, the appended orders and lines, the carried
ids and order-number counters, and every request's outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators import intake
from brickyard.operators.catalog import largest_id
from brickyard.session import materialize
from brickyard.sources import publish as pub
from brickyard.sources.tables import SCHEMAS
from brickyard.streaming.common import StateTables, changes, overlay, run_snapshot_stream

STATE = ["ids", "second_counts"]


def intake_step(materials: DataFrame, customers: DataFrame, orders: DataFrame,
                items: DataFrame, root: str):
    """The batch function, closed over the snapshot tables the stream starts from."""

    def step(batch: DataFrame, state: StateTables | None, batch_id: int) -> StateTables:
        spark = batch.sparkSession
        if state is None:
            state = {
                "ids": spark.createDataFrame(
                    [(largest_id(orders), largest_id(items), largest_id(customers))],
                    "order_id bigint, item_id bigint, customer_id bigint"),
                "second_counts": spark.createDataFrame([], "second string, accepted bigint"),
            }
        order_base, item_base, customer_base = (int(v) for v in state["ids"].first())
        checked = materialize(intake.checked_requests(batch), "intake-checked")
        phones = checked.select("phone").filter(F.col("phone").isNotNull()).distinct()
        touched = materialize(overlay(customers, changes(spark, root, "customer_changes", batch_id), phones),
                              "stream-customers")
        named = (checked.select(F.explode("items").alias("i"))
                 .select(F.col("i.id").alias("id")).filter(F.col("id").isNotNull()).distinct())
        stock = materialize(overlay(materials, changes(spark, root, "material_changes", batch_id), named),
                            "stream-stock")
        result = intake.place_checked(checked, stock, touched, order_base,
                                      item_base, state["second_counts"], customer_base)
        changed = materialize(result.customers.join(result.phone_ids.select("phone"), "phone",
                                                    "left_semi").select(*customers.columns), "stream-changed")
        added = result.orders_added
        items_added = materialize(result.items_added, "stream-items")
        counts = (state["second_counts"].unionByName(
            added.groupBy(F.substring("order_number", 4, 14).alias("second"))
            .agg(F.count(F.lit(1)).alias("accepted")))
            .groupBy("second").agg(F.sum("accepted").alias("accepted")))
        max_order = added.agg(F.max("id")).first()[0]
        max_item = items_added.agg(F.max("id")).first()[0]
        max_customer = changed.agg(F.max("id")).first()[0]
        ids = spark.createDataFrame(
            [(int(max_order or order_base), int(max_item or item_base),
              max(int(max_customer or 0), customer_base))],
            "order_id bigint, item_id bigint, customer_id bigint")
        return {"material_changes": result.materials, "ids": ids, "second_counts": counts,
                "customer_changes": changed, "orders_added": added,
                "order_items_added": items_added, "rejects": result.rejects(),
                "outcomes": result.outcomes}

    return step


def run_order_intake_stream(spark: SparkSession, source: str, root: str, materials: DataFrame,
                            customers: DataFrame, orders: DataFrame, items: DataFrame,
                            files_per_batch: int = 1):
    return run_snapshot_stream(spark, source, SCHEMAS["order_requests"], root, STATE,
                               intake_step(materials, customers, orders, items, root),
                               files_per_batch, changing=("customer_changes", "material_changes"))


def current_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """The starting customers overlaid by every published batch's customer changes."""
    return overlay(customers, changes(spark, root, "customer_changes"))


def current_materials(spark: SparkSession, root: str, materials: DataFrame) -> DataFrame:
    """The starting materials overlaid by every published batch's new stock."""
    return overlay(materials, changes(spark, root, "material_changes"))


def stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every request's outcome over all published batches."""
    versions = pub.published_versions(spark, root)
    paths = [f"{pub.version_path(spark, root, v)}/outcomes" for v in versions]
    if not paths:
        return spark.createDataFrame([], "seq bigint, accepted boolean, reason string, "
                                         "total decimal(20,2)")
    return spark.read.parquet(*paths).select("seq", "accepted", "reason", "total")
