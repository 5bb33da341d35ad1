"""Streams end with the batch answer, whatever the batch boundaries, replays and restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from brickyard.operators.catalog import maintain_catalog
from brickyard.operators.intake import place_orders
from brickyard.operators.order_events import apply_order_events
from brickyard.sources import publish as pub
from brickyard.sources.tables import SCHEMAS, read_log, read_table
from brickyard.streaming.catalog import run_catalog_stream
from brickyard.streaming.catalog import current_materials
from brickyard.streaming import common
from brickyard.streaming.intake import (current_customers, current_materials as stock_left, run_order_intake_stream,
                                        stream_outcomes)
from brickyard.streaming.low_stock import published_alerts, run_low_stock_stream
from brickyard.streaming.order_state import current_daily, current_orders, run_order_state_stream
from tests.compare import canonical

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return sorted(map(canonical, a.collect()), key=repr) == sorted(map(canonical, b.collect()),
                                                                    key=repr)


def _orders(spark):
    rows = [(i, f"ORD{i:017d}", None, None, None, None, None, None, Decimal("1500.00"), "cod",
             "pending", None if i % 2 else "", T0 + dt.timedelta(days=i), T0) for i in range(1, 6)]
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_events"])


def test_order_state_stream_survives_restart_and_replays(spark):
    orders = _orders(spark)
    ts = lambda h: T0 + dt.timedelta(hours=h)
    first = [(1, ts(5), "keypress", "ORD00000000000000001", None, "Digits=1", None, None),
             (2, ts(1), "status", None, 2, None, None, "out_for_delivery"),
             (3, ts(2), "call_status", "ORD00000000000000003", None, "CallStatus=busy", None,
              None)]
    second = [(2, ts(1), "status", None, 2, None, None, "out_for_delivery"),  # replay
              (4, ts(0), "keypress", "ORD00000000000000001", None, None, "Digits=2", None),
              (5, ts(9), "status", None, 99, None, None, "confirmed")]       # unknown order
    source, root = os.path.join(_scratch(), "events"), os.path.join(_scratch(), "state")
    _events(spark, first).coalesce(1).write.parquet(source)
    run_order_state_stream(spark, source, root, orders)
    _events(spark, second).coalesce(1).write.mode("append").parquet(source)
    run_order_state_stream(spark, source, root, orders)     # restart on the same checkpoint
    got = current_orders(spark, root, orders).select("id", "status", "notes", "updated_at")
    want = apply_order_events(orders, _events(spark, first + second).dropDuplicates(["seq"]))
    assert _same(got, want.select("id", "status", "notes", "updated_at"))
    row = {r.id: r for r in got.collect()}[1]
    assert row.status == "cancelled" and row.updated_at == ts(0)
    assert row.notes.count("\n") == 2


def test_catalog_stream_continues_ids_across_batches(spark):
    t = dt.datetime(2024, 1, 1)
    materials = spark.createDataFrame(
        [(1, "Sand", "Sand", Decimal("10.00"), "cft", 5, "", "", 1, t, t)], SCHEMAS["materials"])
    change = lambda seq, action, mid, name: (seq, t + dt.timedelta(days=seq), action, mid, name,
                                             "Sand", Decimal("12.00"), "cft", 7, None, None, None)
    parts = [[change(1, "add", None, "Gravel")], [change(2, "add", None, "Grit"),
                                                  change(3, "edit", 2, "Gravel 20mm")],
             [change(4, "hide", 3, None), change(1, "add", None, "Gravel")]]
    source, root = os.path.join(_scratch(), "changes"), os.path.join(_scratch(), "catalog")
    for p in parts:
        spark.createDataFrame(p, SCHEMAS["material_changes"]).coalesce(1).write.mode(
            "append").parquet(source)
    run_catalog_stream(spark, source, root, materials)
    got = current_materials(spark, root, materials)
    every = spark.createDataFrame([c for p in parts for c in p], SCHEMAS["material_changes"])
    assert _same(got, maintain_catalog(materials, every.dropDuplicates(["seq"])))
    names = {r.id: (r.name, r.active) for r in got.collect()}
    assert names == {1: ("Sand", 1), 2: ("Gravel 20mm", 1), 3: ("Grit", 0)}


def _cut(log, source, cuts, replay):
    """Write a log as one file per range of seq, each with the rows ``replay`` sent once more."""
    for low, high in zip([0, *cuts], [*cuts, 10 ** 9]):
        part = log.filter(F.col("seq").between(low, high - 1))
        part.unionByName(log.filter(F.col("seq").isin(replay) & (F.col("seq") < high))).coalesce(1).write.mode(
            "append").parquet(source)


def test_daily_revenue_follows_orders_without_python_state(spark, monkeypatch):
    monkeypatch.setattr(common, "FOLD_EVERY", 2)
    undated = spark.createDataFrame([(9, "ORD9", *[None] * 6, Decimal("5.00"), None, "pending", None, None, None)],
                                    SCHEMAS["shop_orders"])
    orders = _orders(spark).unionByName(undated)
    states = ["cancelled", "pending", "rejected", None, "x", "cancelled", "delivered"]
    events = _events(spark, [(i, T0 + dt.timedelta(hours=i), "status", None, order, None, None, states[i % 7])
                             for i, order in enumerate([1, 2, 1, 3, 1, 9, 4, 4, 2, 5, 1, 9], 1)])
    source, root = os.path.join(_scratch(), "events"), os.path.join(_scratch(), "state")
    _cut(events, source, [3, 5, 8, 10], [2, 4])
    run_order_state_stream(spark, source, root, orders, with_revenue=True)
    final = apply_order_events(orders, events)
    assert _same(current_orders(spark, root, orders), final.select(*orders.columns))
    want = Counter(r.created_at.date() for r in final.collect()
                   if r.created_at and r.status not in (None, "cancelled", "rejected"))
    got = current_daily(spark, root, orders).collect()
    assert {r.date: (r.orders, r.revenue) for r in got} == {d: (n, 1500 * n) for d, n in want.items()}


def test_intake_and_alert_streams_equal_the_batch_job_for_any_cut(spark, sf0001, monkeypatch):
    monkeypatch.setattr(common, "FOLD_EVERY", 2)
    tables = [read_table(spark, sf0001, name) for name in ("materials", "customers", "shop_orders", "order_items")]
    log = read_log(spark, sf0001, "order_requests").orderBy("seq").limit(60)
    log = spark.createDataFrame(log.collect(), log.schema)
    batch = place_orders(log, *tables)
    seqs = sorted(r.seq for r in log.select("seq").collect())
    source, root = os.path.join(_scratch(), "requests"), os.path.join(_scratch(), "intake")
    _cut(log, source, [seqs[20], seqs[25], seqs[45]], seqs[3:6])
    run_order_intake_stream(spark, source, root, *tables)
    assert _same(stream_outcomes(spark, root), batch.outcomes.select("seq", "accepted", "reason", "total"))
    assert _same(stock_left(spark, root, tables[0]), batch.materials)
    assert _same(current_customers(spark, root, tables[1]), batch.customers)

    # The same alerts follow from taking each accepted request from the stock in turn.
    threshold, alerts = 400, {}
    stock = {r.id: r for r in tables[0].collect()}
    left = {i: r.stock for i, r in stock.items()}
    received = {r.seq: r.received_at for r in log.collect()}
    for r in sorted(batch.allocation.lines.filter("accepted").collect(), key=lambda r: r.seq):
        before, left[r.material_id] = left[r.material_id], left[r.material_id] - r.qty
        if stock[r.material_id].active == 1 and before >= threshold > left[r.material_id]:
            alerts[r.material_id] = (stock[r.material_id].name, r.seq, received[r.seq], before, left[r.material_id])
    root = os.path.join(_scratch(), "alerts")
    run_low_stock_stream(spark, source, root, tables[0], threshold)
    run_low_stock_stream(spark, source, root, tables[0], threshold)     # restart with nothing new
    got = published_alerts(spark, root).collect()
    assert {r.material_id: tuple(r)[1:] for r in got} == alerts and len(got) == len(alerts) > 0


def test_a_batch_is_planned_adaptively_and_replays_alone_publish_nothing(spark):
    source, root = _scratch(), _scratch()
    seen = []

    def step(batch, state, batch_id):
        seen.append((batch.sparkSession.conf.get("spark.sql.adaptive.enabled"), batch.count()))
        return {"rows": batch}

    for _ in range(2):
        spark.range(5).select(F.col("id").alias("seq")).coalesce(1).write.mode("append").parquet(source)
    common.run_snapshot_stream(spark, source, "seq BIGINT", root, [], step)
    assert seen == [("true", 5)]
    assert pub.published_versions(spark, root) == ["0"]
