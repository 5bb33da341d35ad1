"""Purchase plan, price audit and returned stock against plain versions over the test tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brickyard.operators.order_events import apply_order_events
from brickyard.operators.returns import restocked, returned_stock
from brickyard.operators.sales import restock_plan, underpriced_sales
from brickyard.plans import sales
from brickyard.sources.tables import SCHEMAS, read_log, read_table

VOID = ("cancelled", "rejected")


def test_forecast_beats_the_last_period_and_ignores_later_orders(spark, sf001):
    start = dt.datetime(2025, 12, 3)
    plan = {r.material_id: r for r in sales.restock_plan(spark, sf001).collect()}
    materials, orders, items = (read_table(spark, sf001, n) for n in ("materials", "shop_orders", "order_items"))
    placed = {r.id: r.created_at for r in orders.select("id", "created_at", "status").collect()
              if r.created_at and r.status is not None and r.status not in VOID}
    actual, last = dict.fromkeys(plan, 0), dict.fromkeys(plan, 0)
    for r in items.select("order_id", "material_id", "quantity").collect():
        if r.material_id in plan and r.order_id in placed:
            period = (placed[r.order_id] - start) // dt.timedelta(days=28)
            if period in (0, -1):
                (last if period else actual)[r.material_id] += r.quantity
    assert sum(abs(plan[m].forecast - actual[m]) for m in plan) <= sum(abs(last[m] - actual[m]) for m in plan)
    assert all(r.buy >= 0 and r.buy >= r.forecast - (r.stock or 0) for r in plan.values())
    assert set(plan) == {r.id for r in materials.filter("active = 1").collect()}
    as_of = F.lit("2025-12-03 00:00:00").cast("timestamp_ntz")
    earlier = restock_plan(materials, orders.filter(F.col("created_at") < as_of), items, as_of)
    assert {r.material_id: r for r in earlier.collect()} == plan


def test_prices_are_compared_with_the_catalog_of_their_moment(spark):
    t = lambda day: dt.datetime(2025, 1, day)
    money = Decimal

    def change(seq, day, action, material, price):
        return (seq, t(day), action, material, "m", None, price and money(price), None, 1, None, None, None)

    materials = spark.createDataFrame([(1, "m", None, money("10.00"), None, 5, None, None, 0, t(1), t(1))], SCHEMAS["materials"])
    changes = spark.createDataFrame([
        change(1, 5, "edit", 1, "20.00"), change(2, 3, "edit", 1, "15.00"), change(3, 6, "edit", 1, None),
        change(4, 8, "add", None, "7.00"), change(5, 9, "edit", 99, "1.00")], SCHEMAS["material_changes"])
    orders = spark.createDataFrame([(day, f"O{day}", *[None] * 10, t(day), None) for day in range(1, 13)]
                                   + [(50, "O50", *[None] * 12)], SCHEMAS["shop_orders"])
    lines = [(1, 2, 1, "9.00"), (2, 3, 1, "14.00"), (3, 4, 1, "15.00"), (4, 5, 1, "14.00"), (5, 7, 2, "1.00"),
             (6, 8, 2, "6.50"), (7, 50, 1, "1.00"), (8, 77, 1, "1.00"), (9, 9, None, "1.00"), (10, 9, 1, None)]
    items = spark.createDataFrame([(i, order, material, "m", 2, None, price and money(price))
                                   for i, order, material, price in lines], SCHEMAS["order_items"])
    got = {r.line_id: (r.catalog_price, r.loss) for r in underpriced_sales(items, orders, materials, changes).collect()}
    # On day 5 the change of seq 2 had come too, and is the later one in the log.
    assert got == {1: (money("10.00"), money("2.00")), 2: (money("15.00"), money("2.00")),
                   4: (money("15.00"), money("2.00")), 6: (money("7.00"), money("1.00"))}


def test_returned_stock_follows_orders_that_turn_void_or_valid(spark, sf0001):
    orders, items, materials = (read_table(spark, sf0001, n) for n in ("shop_orders", "order_items", "materials"))
    after = apply_order_events(orders, read_log(spark, sf0001, "order_events"))
    was, now = ({r.id: r.status in VOID for r in df.select("id", "status").collect()} for df in (orders, after))
    stock, moved = {r.id: r.stock for r in materials.collect()}, {}
    for r in items.collect():
        if r.material_id in stock and was.get(r.order_id) != now.get(r.order_id):
            moved.setdefault(r.material_id, [0, 0])[was[r.order_id]] += r.quantity
    got = returned_stock(orders, after, items, materials)
    assert {r.material_id: [r.returned, r.retaken] for r in got.collect()} == moved != {}
    new = {r.id: r.stock for r in restocked(materials, got).collect()}
    assert new == {i: s if s is None or i not in moved else s + moved[i][0] - moved[i][1] for i, s in stock.items()}
    assert returned_stock(after, after, items, materials).collect() == []
