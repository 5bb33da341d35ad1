"""The nightly run: every log applied to the shop's tables, which are published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.catalog import maintain_catalog
from brickyard.operators.differences import table_differences
from brickyard.operators.intake import place_orders
from brickyard.operators.order_events import event_effects, fold_effects
from brickyard.operators.profiles import apply_profile_edits, cascade_to_orders, decide_edits
from brickyard.operators.staff import maintain_staff
from brickyard.session import materialize
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table, with_defaults

TABLES = ("materials", "customers", "shop_orders", "order_items", "staff_users")


def apply_logs(tables: dict[str, DataFrame], logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The shop's tables after all logs, with the refused requests and profile edits.

    Catalog changes come first, then staff events, profile edits, order requests and order events,
    each applied to the tables as the one before leaves them.  ``logs`` have one row per ``seq``."""
    materials = materialize(maintain_catalog(tables["materials"], logs["material_changes"]), "refresh-materials")
    edits = materialize(decide_edits(tables["customers"], logs["profile_edits"]), "refresh-edits")
    customers = materialize(apply_profile_edits(tables["customers"], edits), "refresh-customers")
    intake = place_orders(logs["order_requests"], materials, customers, tables["shop_orders"], tables["order_items"])

    def grown(table: DataFrame, name: str, added: DataFrame) -> DataFrame:
        return table.unionByName(with_defaults(added, name, F.localtimestamp()))

    orders = grown(cascade_to_orders(tables["shop_orders"], edits), "shop_orders", intake.orders_added)
    # Events find their order by keys that no edit changes.
    keys = [orders.select("id", "order_number") for orders in (tables["shop_orders"], intake.orders_added)]
    effects = event_effects(keys[0].unionByName(keys[1]), logs["order_events"])
    return {
        "materials": intake.materials, "customers": intake.customers,
        "shop_orders": fold_effects(orders, effects),
        "order_items": grown(tables["order_items"], "order_items", intake.items_added),
        "staff_users": maintain_staff(tables["staff_users"], logs["staff_events"]),
        "request_rejects": intake.rejects(),
        "edit_rejects": edits.filter("not accepted").select("seq", "customer_id", "reason"),
    }


def refresh_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logs, publish the five tables together and return every record that is not as it was:
    ``table_name, id, change, changed_columns``."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    logs = {name: read_log(spark, data_dir, name) for name in
            ("material_changes", "staff_events", "profile_edits", "order_requests", "order_events")}
    published = publish_tables(spark, "refresh", apply_logs(tables, logs))
    found = [table_differences(tables[name], published[name]).select(F.lit(name).alias("table_name"), "*")
             for name in TABLES]
    return reduce(DataFrame.unionByName, found)
