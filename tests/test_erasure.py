import datetime as dt

from pyspark.sql import functions as F

from brickyard.operators.erasure import PERSONAL, erase_inactive
from brickyard.sources.tables import SCHEMAS

OLD, NEW = dt.datetime(2023, 5, 1), dt.datetime(2025, 5, 1)


def test_people_without_recent_activity_are_erased(spark):
    # Made-up customers, orders, edits and lookups for the test.
    def customer(i, phone, at):
        return (i, f"n{i}", phone, "", "", None, None, at)

    def order(i, customer_id, phone, at, name="n"):
        return (i, f"O{i}", customer_id, name, phone, *[None] * 5, "pending", None, at, None)

    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    tables = [
        frame([customer(1, "9876543210", OLD), customer(2, "98765 43210", OLD), customer(3, "9000000003", OLD),
               customer(4, "9000000004", OLD), customer(5, "none", None)], "customers"),
        frame([order(1, 1, None, OLD), order(2, None, "+919876543210", OLD), order(3, 3, None, NEW), order(4, None, "12", OLD),
               order(5, 77, None, NEW), order(6, None, None, OLD, None), order(7, 3, None, OLD)], "shop_orders"),
        frame([(1, OLD, 2, "a", "b", "c", "d"), (2, OLD, 3, "a", "b", "c", "d"), (3, OLD, 88, "a", "b", "c", "d")], "profile_edits"),
        frame([(1, NEW, None, "90000-00004"), (2, OLD, None, "09876543210"), (3, OLD, "O1", "9876543210")], "order_lookups")]
    cutoff = F.lit("2024-12-31 00:00:00").cast("timestamp_ntz")
    found = erase_inactive(*tables, cutoff)
    got = {(r.table_name, r.id): r.last_active for r in found.erased.collect()}
    assert got == {("customers", 1): OLD, ("customers", 2): OLD, ("customers", 5): None, ("shop_orders", 1): OLD,
                   ("shop_orders", 2): OLD, ("shop_orders", 4): OLD, ("profile_edits", 1): OLD, ("order_lookups", 3): OLD}
    left = {name: df.collect() for name, df in found.tables.items()}
    assert {r.id for r in left["customers"]} == {3, 4} and {r.seq for r in left["profile_edits"]} == {2, 3}
    assert {r.seq for r in left["order_lookups"]} == {1, 2} and len(left["shop_orders"]) == 7
    for r in left["shop_orders"]:
        assert r.order_number and r.created_at and (r.customer_name is None) == (r.id in (1, 2, 4, 6))
        assert r.id not in (1, 2, 4, 6) or not any(r[c] for c in PERSONAL)
    assert erase_inactive(*found.tables.values(), cutoff).erased.collect() == []
