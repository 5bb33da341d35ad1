import datetime as dt
import os

import duckdb
import pytest

from brickyard.operators import order_events
from brickyard.operators.order_events import callback_outcomes_daily
from brickyard.sources.callbacks import parse_callbacks
from brickyard.sources.tables import SCHEMAS, read_log, read_table
from tests import serial_events


def _rows(path, cols):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')")
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_events_match_serial_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    orders = {r["id"]: r for r in _rows(f"{data_dir}/shop_orders.parquet",
                                        ["id", "order_number", "status", "notes", "updated_at"])}
    events = _rows(f"{data_dir}/order_events.parquet",
                   ["seq", "ts", "kind", "order_number", "order_id", "form_body",
                    "query_string", "status"])
    want, timeline = serial_events.apply(orders, events)
    snap = read_table(spark, data_dir, "shop_orders")
    log = read_log(spark, data_dir, "order_events")
    got = {r.id: (r.status, r.notes, r.updated_at)
           for r in order_events.apply_order_events(snap, log).collect()}
    assert got == {k: (v["status"], v["notes"], v["updated_at"]) for k, v in want.items()}
    rows = sorted(tuple(r) for r in order_events.order_status_timeline(snap, log).collect())
    assert rows == sorted(timeline)


def test_parse_callbacks_matches_model(spark, sf001):
    events = _rows(f"{sf001}/order_events.parquet",
                   ["seq", "kind", "form_body", "query_string"])
    want = {e["seq"]: serial_events.callback_value(e["kind"], e["form_body"], e["query_string"])
            for e in events if e["kind"] in ("keypress", "call_status")}
    got = {r.seq: r.value for r in parse_callbacks(read_log(spark, sf001, "order_events")).collect()}
    assert got == want


def test_form_fields(spark):
    # Made-up callback bodies for the test.
    rows = [(1, "keypress", "Digits=+1+&x=2", None), (2, "keypress", "Digits=&a", "Digits=2"),
            (3, "keypress", "Digits=7&Digits=1", None), (4, "call_status", None, None),
            (5, "call_status", "CallStatus=no%2Danswer", None), (6, "keypress", "a=b", None)]
    df = spark.createDataFrame(rows, "seq bigint, kind string, form_body string, "
                                     "query_string string").selectExpr(
        "*", "cast(null as timestamp_ntz) ts", "cast(null as string) order_number")
    got = {r.seq: (r.value, r.action) for r in parse_callbacks(df).collect()}
    assert got == {1: ("1", "confirm"), 2: ("2", "cancel"), 3: ("7", "none"),
                   4: ("unknown", "note"), 5: ("no-answer", "note"), 6: ("", "none")}


def test_a_callback_is_decoded_once(spark, capsys):
    events = spark.createDataFrame([(1, None, "keypress", "A", None, "Digits=1", None, None)], SCHEMAS["order_events"])
    parse_callbacks(events).filter("action != 'none'").explain()
    steps = [step for step in capsys.readouterr().out.splitlines() if "split(" in step]
    assert len(steps) == 1 and "Generate" in steps[0]


def test_callbacks_are_counted_by_day_and_value(spark):
    day, night = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 2)
    rows = [(1, day, "keypress", "A", None, "Digits=+1", None, None), (2, day, "keypress", "A", None, "Digits=1", None, None),
            (3, day, "keypress", None, None, "Digits=1", None, None), (4, day, "keypress", "a", None, None, None, None),
            (5, night, "call_status", "A", None, "CallStatus=", None, None),
            (6, night, "call_status", "B", None, "CallStatus=Busy", None, None),
            (7, night, "status", None, 1, None, None, "delivered")]
    got = callback_outcomes_daily(spark.createDataFrame(rows, SCHEMAS["order_events"])).collect()
    assert {tuple(r) for r in got} == {
        (day.date(), "keypress", "1", 3, 1), (day.date(), "keypress", "", 1, 1),
        (night.date(), "call_status", "unknown", 1, 1), (night.date(), "call_status", "Busy", 1, 1)}
