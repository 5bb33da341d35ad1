"""Profile edit jobs over customers, shop_orders and profile_edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import profiles as ops
from brickyard.session import materialize
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table


def _apply_edits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(decisions, new customers).  Customers, the rejected edits and the orders of edited
    customers are published together; those orders (``order_changes``) overlay the orders
    table by id."""
    customers, orders = (read_table(spark, data_dir, name) for name in ("customers", "shop_orders"))
    decisions = materialize(ops.decide_edits(customers, read_log(spark, data_dir, "profile_edits")),
                            "profile-decisions")
    edited = decisions.filter("accepted").select("customer_id").distinct()
    touched = orders.join(edited, "customer_id", "left_semi").select(*orders.columns)
    written = publish_tables(spark, "profiles", {
        "customers": ops.apply_profile_edits(customers, decisions),
        "order_changes": ops.cascade_to_orders(touched, decisions).select(*orders.columns),
        "rejects": decisions.filter("not accepted").select("seq", "customer_id", "reason"),
    })
    return decisions, written["customers"]


def update_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edits to customers and their orders and return the new customers."""
    return _apply_edits(spark, data_dir)[1].select("id", "name", "phone", "email", "address")


def profile_edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edits and return which were accepted, and why the others were not."""
    return _apply_edits(spark, data_dir)[0].select("seq", "customer_id", "accepted", "reason")


def profile_order_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edits and return all orders with the details of edited customers."""
    decisions, _ = _apply_edits(spark, data_dir)
    return ops.cascade_to_orders(read_table(spark, data_dir, "shop_orders"), decisions).select(
        "id", "customer_name", "customer_phone", "delivery_address", "updated_at")
