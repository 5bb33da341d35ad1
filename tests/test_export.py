import json
import os
import tempfile

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brickyard.sources import export
from brickyard.sources.tables import read_table


def test_export_round_trip(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    orders = read_table(spark, sf0001, "shop_orders")
    items = read_table(spark, sf0001, "order_items")
    export.export_orders_json(orders, items, path)
    with pytest.raises(AnalysisException):
        export.export_orders_json(orders, items, path)  # never replaces what a folder holds
    stored = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    texts = export.read_exported(spark, path).agg(F.sum(F.octet_length("json"))).first()[0]
    assert stored < texts / 2
    back = {r.id: json.loads(r.json) for r in export.read_exported(spark, path).collect()}
    con = duckdb.connect()
    n_orders, n_lines = con.execute(
        f"SELECT (SELECT count(*) FROM read_parquet('{sf0001}/shop_orders.parquet')), "
        f"(SELECT count(*) FROM read_parquet('{sf0001}/order_items.parquet') i WHERE order_id IN "
        f"(SELECT id FROM read_parquet('{sf0001}/shop_orders.parquet')))").fetchone()
    assert len(back) == n_orders
    assert sum(len(d["items"]) for d in back.values()) == n_lines
    sample = con.execute(f"SELECT id, total_amount, status, notes FROM "
                         f"read_parquet('{sf0001}/shop_orders.parquet') ORDER BY id LIMIT 50").fetchall()
    for oid, total, status, notes in sample:
        doc = back[oid]
        assert set(doc) == set(export.ORDER_FIELDS) | {"items"}
        assert (doc["status"], doc["notes"]) == (status, notes)
        assert (None if total is None else float(total)) == doc["total_amount"]
        ids = [i["id"] for i in doc["items"]]
        assert ids == sorted(ids)


def test_upgrade_adds_default_payment_method(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    older = export.upgrade_orders(orders.limit(5).drop("payment_method"))
    assert {r.payment_method for r in older.collect()} == {"cod"}
    current = export.upgrade_orders(orders)
    assert sorted(tuple(r) for r in current.collect()) == sorted(tuple(r) for r in orders.collect())
