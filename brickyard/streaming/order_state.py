"""Order state and daily revenue kept current from the order event stream.

Each batch reads the orders its events name, folds the events into them with the same grouped
aggregates as the batch job, and publishes the changed orders only.  For daily revenue it compares
what each changed order added to its date before the batch and after, and revises the per-date
totals by the difference.  That table holds one row per calendar day, so it is rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.text import billable
from brickyard.operators.order_events import event_effects, fold_effects
from brickyard.operators.revenue import daily_totals
from brickyard.session import materialize
from brickyard.sources import publish as pub
from brickyard.sources.tables import SCHEMAS
from brickyard.streaming.common import StateTables, changes, latest_version, overlay, run_snapshot_stream

#: What events change, and what daily revenue is made of.
STATE = ["id", "status", "notes", "updated_at", "created_at", "total_amount"]


def dated_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and count of billable orders per date; orders without one belong to none."""
    return daily_totals(orders.filter(billable(F.col("status")) & F.col("created_at").isNotNull()))


def revise_daily(daily: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per-date totals once orders have gone from ``before`` to ``after``; dates left without
    billable orders vanish."""
    left = dated_revenue(before).select("date", (-F.col("revenue")).alias("revenue"), (-F.col("orders")).alias("orders"))
    merged = (daily.select("date", "revenue", "orders").unionByName(left).unionByName(dated_revenue(after))
              .groupBy("date").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))
    return merged.filter(F.col("orders") > 0).select(
        "date", F.col("revenue").cast("decimal(20,2)").alias("revenue"), F.col("orders").cast("bigint").alias("orders"))


def order_step(orders: DataFrame, root: str, with_revenue: bool):
    """The batch function, closed over the orders that the stream starts from."""
    def step(batch: DataFrame, state: StateTables | None, batch_id: int) -> StateTables:
        effects = materialize(event_effects(orders, batch), "stream-effects")
        touched = materialize(overlay(orders.select(*STATE), changes(batch.sparkSession, root, "changes", batch_id),
                                      effects.select(F.col("order_id").alias("id")).distinct()), "stream-orders")
        changed = materialize(fold_effects(touched, effects).select(*STATE), "stream-changes")
        if not with_revenue:
            return {"changes": changed}
        daily = dated_revenue(orders) if state is None else state["daily"]
        return {"changes": changed, "daily": revise_daily(daily, touched, changed)}

    return step


def run_order_state_stream(spark: SparkSession, source: str, root: str, orders: DataFrame,
                           with_revenue: bool = False, files_per_batch: int = 1):
    """Run the order-event stream over ``source`` until it is consumed.  Each batch
    publishes version ``batch_id`` with ``changes`` (orders changed by the batch) and, with
    ``with_revenue``, ``daily`` (the revised per-date totals)."""
    return run_snapshot_stream(spark, source, SCHEMAS["order_events"], root, ["daily"] if with_revenue else [],
                               order_step(orders, root, with_revenue), files_per_batch, changing=("changes",))


def current_orders(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """The orders snapshot overlaid by each order's latest published change."""
    state = overlay(orders.select(*STATE), changes(spark, root, "changes"))
    return orders.drop(*STATE[1:]).join(state, "id").select(*orders.columns)


def current_daily(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """The revised per-date totals, or those of ``orders`` before any batch."""
    version = latest_version(spark, root)
    return dated_revenue(orders) if version is None else pub.read_published(spark, root, version, "daily")
