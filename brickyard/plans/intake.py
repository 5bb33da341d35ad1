"""Order intake jobs over order_requests and the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import intake as ops
from brickyard.operators.allocation import allocate_stock as allocate
from brickyard.session import materialize, new_run_dir
from brickyard.sources import publish as pub
from brickyard.sources.requests import decode_requests, decoded_view
from brickyard.sources.tables import read_log, read_table


def run_intake(spark: SparkSession, data_dir: str) -> ops.Intake:
    return ops.place_orders(read_log(spark, data_dir, "order_requests"),
                            read_table(spark, data_dir, "materials"),
                            read_table(spark, data_dir, "customers"),
                            read_table(spark, data_dir, "shop_orders"),
                            read_table(spark, data_dir, "order_items"))


def publish_intake(spark: SparkSession, result: ops.Intake, root: str, version: str | int = 0) -> str:
    """Write the intake's tables as one version: the new customers and materials tables, the orders
    and lines appended, the rejected requests with their reason and every request's outcome.  The
    version becomes visible only once all are written."""
    return pub.publish(spark, {
        "customers": result.customers,
        "materials": result.materials,
        "orders_added": result.orders_added,
        "order_items_added": result.items_added,
        "rejects": result.rejects(),
        "outcomes": result.outcomes,
    }, root, version)


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake, publish its tables together and return each request's outcome."""
    _, root = _published_intake(spark, data_dir)
    return pub.read_published(spark, root, 0, "outcomes").select(
        "seq", "accepted", "reason", "total")


def _candidates(spark: SparkSession, data_dir: str, with_checked: bool = False):
    checked = materialize(ops.checked_requests(read_log(spark, data_dir, "order_requests")),
                          "intake-checked")
    materials = read_table(spark, data_dir, "materials")
    allocation = allocate(materials, ops.candidate_lines(checked))
    return (materials, allocation, checked) if with_checked else (materials, allocation)


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision of every valid request in arrival order, published with the stock it leaves."""
    _, allocation = _candidates(spark, data_dir)
    return pub.publish_tables(spark, "allocation", {
        "decisions": allocation.decisions, "materials": allocation.materials})["decisions"]


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    materials, allocation = _candidates(spark, data_dir)
    return ops.stock_shortfall(materials, allocation)


def intake_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcomes_daily(run_intake(spark, data_dir).outcomes)


def decode_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_view(decode_requests(read_log(spark, data_dir, "order_requests")))


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_totals(ops.checked_requests(read_log(spark, data_dir, "order_requests")))


def _published_intake(spark: SparkSession, data_dir: str) -> tuple[ops.Intake, str]:
    result, root = run_intake(spark, data_dir), new_run_dir(spark, "intake")
    publish_intake(spark, result, root)
    return result, root


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers after intake, whose tables are published together."""
    return pub.read_published(spark, _published_intake(spark, data_dir)[1], 0, "customers")


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders that intake appends, whose tables are published together."""
    return pub.read_published(spark, _published_intake(spark, data_dir)[1], 0, "orders_added")


def append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines that intake appends, whose tables are published together."""
    return pub.read_published(spark, _published_intake(spark, data_dir)[1], 0, "order_items_added")


def material_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material and arrival date: quantity asked, granted and refused by intake."""
    _, allocation, checked = _candidates(spark, data_dir, with_checked=True)
    return ops.material_demand_daily(checked, allocation)
