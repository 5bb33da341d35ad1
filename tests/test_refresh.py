"""The refresh of all tables equals its jobs run one after another over the tables each leaves."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from brickyard.operators.differences import table_differences
from brickyard.plans import catalog, intake, order_events, profiles, refresh, staff
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import SCHEMAS, read_log, read_table
from tests.compare import canonical


def _rows(df):
    return sorted((canonical(r) for r in df.collect()), key=repr)


def test_refresh_equals_the_jobs_in_turn(spark, sf0001):
    given = {name: read_table(spark, sf0001, name) for name in refresh.TABLES}
    logs = {name: read_log(spark, sf0001, name) for name in SCHEMAS if name not in given}
    work, state = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dict(given)

    def folder():
        where = tempfile.mkdtemp(dir=work)
        for name, df in (state | logs).items():
            df.write.parquet(f"{where}/{name}.parquet")
        return where

    state["materials"] = catalog.maintain_catalog(spark, sf0001)
    state["staff_users"] = staff.maintain_staff(spark, sf0001)
    contact = profiles.profile_order_cascade(spark, sf0001)
    state["shop_orders"] = given["shop_orders"].drop(*contact.columns[1:]).join(contact, "id").select(
        *given["shop_orders"].columns)
    edited = profiles.update_profiles(spark, sf0001)
    state["customers"] = given["customers"].drop(*edited.columns[1:]).join(edited, "id").select(
        *given["customers"].columns)
    where = folder()
    placed = intake.run_intake(spark, where)
    state |= {"customers": placed.customers, "materials": placed.materials,
              "order_items": state["order_items"].unionByName(placed.items_added),
              "shop_orders": state["shop_orders"].unionByName(placed.orders_added.drop("seq"))}
    where = folder()
    events = order_events.apply_order_events(spark, where)
    state["shop_orders"] = state["shop_orders"].drop(*events.columns[1:]).join(events, "id").select(
        *given["shop_orders"].columns)

    got = refresh.apply_logs(given, logs)
    for name in refresh.TABLES:
        assert _rows(got[name].select(*given[name].columns)) == _rows(state[name]), name
    report = refresh.refresh_shop_tables(spark, sf0001)
    found = {(r.table_name, r.id): (r.change, r.changed_columns) for r in report.collect()}
    expected = {}
    for name in refresh.TABLES:
        old, new = ({r.id: r for r in df.collect()} for df in (given[name], state[name]))
        for key in old.keys() | new.keys():
            if key not in old or key not in new:
                expected[name, key] = ("added" if key in new else "removed", [])
            elif differing := sorted(c for c in given[name].columns if old[key][c] != new[key][c]):
                expected[name, key] = ("changed", differing)
    assert found == expected and {change for change, _ in found.values()} == {"added", "changed"}


def test_differences_compare_nulls_as_values(spark):
    before = spark.createDataFrame([(1, "a", None), (2, None, 5), (3, "c", 1), (4, "d", 1)], "id int, b string, a int")
    after = spark.createDataFrame([(1, "a", None), (2, "x", None), (4, None, 1), (5, None, None)],
                                  "id int, b string, a int")
    assert sorted(map(tuple, table_differences(before, after).collect())) == [
        (2, "changed", ["a", "b"]), (3, "removed", []), (4, "changed", ["b"]), (5, "added", [])]
    assert table_differences(before, before).collect() == []


def test_published_tables_fill_missing_columns_and_keep_nulls(spark):
    rows = [(1, "Sand", Decimal("10.00"), None)]
    given = spark.createDataFrame(rows, "id bigint, name string, price decimal(10,2), unit string")
    (row,) = publish_tables(spark, "test", {"materials": given})["materials"].collect()
    assert (row.unit, row.stock, row.active, row.category) == (None, 0, 1, None)
    assert isinstance(row.created_at, dt.datetime)
