import datetime as dt
import json
import os
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb
import pytest

from brickyard.operators import intake
from brickyard.sources.requests import decode_requests, decoded_view
from brickyard.sources.tables import SCHEMAS, read_log, read_table
from tests import serial_intake


def _duck(path, sql):
    con = duckdb.connect()
    return con.execute(sql.replace("FROM T", f"FROM read_parquet('{path}')")).fetchall()


def _serial(data_dir):
    requests = _duck(f"{data_dir}/order_requests.parquet", "SELECT seq, received_at, body FROM T")
    stock = dict(_duck(f"{data_dir}/materials.parquet", "SELECT id, stock FROM T"))
    customers = [dict(zip(["id", "phone", "name", "address"], r)) for r in
                 _duck(f"{data_dir}/customers.parquet", "SELECT id, phone, name, address FROM T")]
    max_order = _duck(f"{data_dir}/shop_orders.parquet", "SELECT max(id) FROM T")[0][0]
    max_line = _duck(f"{data_dir}/order_items.parquet", "SELECT max(id) FROM T")[0][0]
    return serial_intake.run(requests, stock, customers, max_order, max_line)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_intake_matches_serial_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    outcomes, cust, new_orders, new_lines, stock = _serial(data_dir)
    result = intake.place_orders(read_log(spark, data_dir, "order_requests"),
                                 read_table(spark, data_dir, "materials"),
                                 read_table(spark, data_dir, "customers"),
                                 read_table(spark, data_dir, "shop_orders"),
                                 read_table(spark, data_dir, "order_items"))
    got = {r.seq: (r.accepted, r.reason, r.total) for r in result.outcomes.collect()}
    assert got == outcomes
    orders = {r.seq: r for r in result.orders_added.collect()}
    assert len(orders) == len(new_orders)
    for o in new_orders:
        r = orders[o["seq"]]
        assert (r.id, r.order_number, r.customer_id, r.total_amount, r.payment_method,
                r.notes, r.status) == (o["id"], o["order_number"], o["customer_id"],
                                       o["total_amount"], o["payment_method"], o["notes"],
                                       "pending")
    lines = sorted((r.id, r.order_id, r.material_id, r.quantity, r.price)
                   for r in result.items_added.collect())
    assert lines == [(x["id"], x["order_id"], x["material_id"], x["quantity"], x["price"])
                     for x in new_lines]
    customers = {r.phone: r for r in result.customers.collect()}
    assert len(customers) == len(cust)
    for phone, c in cust.items():
        r = customers[phone]
        assert (r.id, r.name, r.address) == (c["id"], c["name"], c["address"])
        if "lat" in c:
            assert (r.lat, r.lng) == (c["lat"], c["lng"])
    new_stock = {r.id: r.stock for r in result.materials.collect()}
    assert new_stock == stock
    assert all(v is None or v >= 0 or v == stock[k] for k, v in new_stock.items())


def _requests(spark, bodies, start=dt.datetime(2026, 1, 1, 10, 0, 0)):
    rows = [(i + 1, start + dt.timedelta(seconds=i), b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["order_requests"])


def _materials(spark, stocks):
    rows = [(mid, f"m{mid}", "Sand", Decimal("10.00"), "cft", s, None, None, a,
             dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for mid, s, a in stocks]
    return spark.createDataFrame(rows, SCHEMAS["materials"])


def _order(items, phone="5550000001", **extra):
    body = {"name": "Test Buyer", "phone": phone, "address": "1 Test Street", "items": items}
    body.update(extra)
    return body


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def _run(spark, bodies, stocks):
    return intake.place_orders(_requests(spark, bodies), _materials(spark, stocks),
                               _empty(spark, "customers"), _empty(spark, "shop_orders"),
                               _empty(spark, "order_items"))


def _item(mid, qty, price="100.00"):
    return {"id": mid, "name": f"m{mid}", "qty": qty, "unit": "cft", "price": price}


def test_rejected_order_takes_nothing(spark):
    # Stock 10; orders of 6, 6, 4 (price 300 keeps every cart above the minimum).
    result = _run(spark, [_order([_item(1, q, "300")]) for q in (6, 6, 4)], [(1, 10, 1)])
    got = sorted((r.seq, r.accepted) for r in result.outcomes.collect())
    assert got == [(1, True), (2, False), (3, True)]
    assert result.materials.collect()[0].stock == 0


def test_one_short_material_rejects_the_whole_order(spark):
    result = _run(spark, [_order([_item(1, 5, "200"), _item(2, 1, "200")]),
                          _order([_item(1, 5, "200")])], [(1, 5, 1), (2, 0, 1)])
    assert sorted((r.seq, r.accepted) for r in result.outcomes.collect()) == [(1, False), (2, True)]


def test_repeated_material_lines_add_up(spark):
    result = _run(spark, [_order([_item(1, 6, "200"), _item(1, 6, "200")])], [(1, 10, 1)])
    assert [r.reason for r in result.outcomes.collect()] == ["insufficient_stock"]
    assert result.materials.collect()[0].stock == 10


def test_hidden_material_is_allocated(spark):
    result = _run(spark, [_order([_item(1, 6, "200")])], [(1, 10, 0)])
    assert [r.accepted for r in result.outcomes.collect()] == [True]


def test_minimum_and_casts(spark):
    bodies = [
        _order([_item(1, 1, "999.99")]),           # below the minimum
        _order([_item(1, 1, "1000.00")]),          # exactly the minimum passes
        _order([]),                                # empty cart
        _order([_item(1, "3", 400)]),              # string quantity
        _order([_item(1, 2.9, 600)]),              # fractional JSON number truncates
        _order([_item(1, "2.9", 600)]),            # fractional string is malformed
        '{"name": "x", "phone": "1", "address": "a", "items": [',   # truncated JSON
        _order([_item(1, -1, 2000)]),              # negative quantity
    ]
    result = _run(spark, bodies, [(1, 1000, 1)])
    got = {r.seq: (r.accepted, r.reason) for r in result.outcomes.collect()}
    assert got == {1: (False, "below_minimum"), 2: (True, None), 3: (False, "below_minimum"),
                   4: (True, None), 5: (True, None), 6: (False, "malformed"),
                   7: (False, "malformed"), 8: (False, "malformed")}
    qty = {r.order_id: r.quantity for r in result.items_added.collect()}
    assert sorted(qty.values()) == [1, 2, 3]


def test_payment_method_and_customer_upsert(spark):
    bodies = [
        _order([_item(1, 1, 1500)], payment_method=" ONLINE ", email="first@example.com",
               lat=12.5, lng=80.25),
        _order([_item(1, 1, 1500)], payment_method="card", email="second@example.com",
               name="Renamed Buyer"),
    ]
    result = _run(spark, bodies, [(1, 100, 1)])
    orders = sorted(result.orders_added.collect(), key=lambda r: r.seq)
    assert [o.payment_method for o in orders] == ["online", "cod"]
    assert orders[0].order_number == "ORD20260101100000100"
    (cust,) = result.customers.collect()
    assert (cust.name, cust.email, cust.lat, cust.id) == ("Renamed Buyer", "first@example.com",
                                                          None, 1)


def test_allocation_decides_like_the_serial_model(spark, sf0001):
    from brickyard.operators import allocation
    outcomes, *_ = _serial(sf0001)
    checked = intake.checked_requests(read_log(spark, sf0001, "order_requests"))
    result = allocation.allocate_stock(read_table(spark, sf0001, "materials"),
                                       intake.candidate_lines(checked))
    got = {r.seq: r.accepted for r in result.decisions.collect()}
    want = {s: o[0] for s, o in outcomes.items()
            if o[1] in (None, "insufficient_stock")}
    assert got == want and result.rounds > 1


def test_daily_demand_adds_up_to_the_shortfall(spark, sf0001):
    from brickyard.plans import intake as plan
    daily = plan.material_demand_daily(spark, sf0001)
    per_material = {r.material_id: (r.requested, r.accepted_qty)
                    for r in plan.stock_shortfall(spark, sf0001).collect()}
    sums = {}
    for r in daily.collect():
        a, b = sums.get(r.material_id, (0, 0))
        sums[r.material_id] = (a + r.requested, b + r.granted)
        assert r.refused == r.requested - r.granted >= 0
    assert sums == per_material


def test_published_intake_version(spark, sf0001):
    import tempfile
    from brickyard.plans import intake as plan
    from brickyard.sources import publish as pub
    result = plan.run_intake(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plan.publish_intake(spark, result, root, 0)
    assert pub.published_versions(spark, root) == ["0"]
    written = pub.read_published(spark, root, 0, "customers")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, result.customers.collect()))
    outcomes = pub.read_published(spark, root, 0, "outcomes")
    assert outcomes.filter("accepted").count() == pub.read_published(
        spark, root, 0, "orders_added").count()


def test_values_that_round_over_their_column_are_refused_alone(spark):
    # Made-up requests: a latitude and a price that only fit before rounding, and a plain one.
    line = {"id": 1, "name": "m", "qty": 20, "unit": "bag", "price": 100}
    order = {"name": "A", "phone": "9876543210", "address": "x", "payment_method": "cod", "items": [line]}
    bodies = [order | {"lat": 99.999999999}, order | {"items": [line | {"price": "99999999.996"}]}, order,
              order | {"items": [line | {"price": 10 ** 14}]}]
    rows = [(i, dt.datetime(2026, 1, 1), json.dumps(b)) for i, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, body string")
    found = {r["seq"]: (r["reason"], r["total"]) for r in intake.checked_requests(requests).collect()}
    assert {seq: reason for seq, (reason, _) in found.items()} == {
        0: "constraint", 1: "constraint", 2: None, 3: "constraint"}
    assert found[3][1] == 20 * 10 ** 14


def test_prices_near_every_limit_stop_no_other_request(spark):
    # Made-up requests whose prices only fit a column before, or after, they are rounded.
    rng = random.Random(11)
    carts = [[(10 ** 19, 1)], [("100000000000000", 1)], [("1000.0049999", 1)], [("99999999.9949999", 0), (1000, 1)],
             [("99999999.995", 0), (1000, 1)], [("1e300", 2)], [(-10 ** 30, 2)], [("0.004999999999", 1), (1000, 1)]]
    for _ in range(150):
        limit = Decimal(rng.choice(["1000", "100000000", "10000000000000000000"]))
        step = Decimal(1).scaleb(-rng.randrange(13))
        carts.append([(str(limit + rng.choice([-1, 0, 1]) * step * rng.choice([1, 5])), rng.choice([0, 1, 1]))
                      for _ in range(rng.randrange(1, 3))])
    bodies = [_order([_item(1, qty, price) for price, qty in cart], phone=str(i)) for i, cart in enumerate(carts)]
    result = _run(spark, bodies, [(1, 10 ** 6, 1)])
    outcomes = {r.seq: (r.reason, r.total) for r in result.outcomes.collect()}
    lines = {r.id: [] for r in result.orders_added.collect()}
    for r in sorted(result.items_added.collect(), key=lambda r: r.id):
        lines[r.order_id].append(r.price)
    accepted = []
    cents = lambda x: x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    with localcontext() as context:
        context.prec = 400
        for i, cart in enumerate(carts):
            exact = [(Decimal(str(price)), qty) for price, qty in cart]
            total = sum(price * qty for price, qty in exact)
            reason = ("below_minimum" if total < 1000 else "constraint" if any(
                abs(cents(x)) >= 10 ** 8 for x in [total, *(price for price, _ in exact)]) else None)
            assert outcomes[i + 1] == (reason, cents(total) if abs(cents(total)) < 10 ** 18 else None), cart
            if reason is None:
                accepted.append([cents(price) for price, _ in exact])
    assert [lines[order] for order in sorted(lines)] == accepted


def test_fields_of_another_json_type_are_read_as_text(spark):
    # Made up for the test: no form sends these.
    odd_item = {**_item(1, 1, "2000"), "unit": True}
    bodies = [{**_order([_item(1, 1, "2000")]), "name": True}, {**_order([odd_item]), "address": ["a", 1]},
              {**_order([_item(1, True, "2000")])}, _order(["brick"]), {**_order([_item(1, 1, "2000")]), "name": None}]
    rows = decoded_view(decode_requests(_requests(spark, bodies))).orderBy("seq").collect()
    assert [r["malformed"] for r in rows] == [False, False, True, True, True]
    assert rows[0]["name"] == "true" and rows[1]["address"] == '["a",1]' and rows[1]["items"][0]["unit"] == "true"


def test_totals_and_daily_outcomes_of_a_few_requests(spark):
    bodies = [_order([_item(1, 2, "600.005")]), _order([_item(1, 1, "10")]), "{", _order([_item(9, 1, "5000")]),
              _order([_item(1, 1, "1500")])]
    requests = _requests(spark, bodies, start=dt.datetime(2026, 1, 1, 23, 59, 57))
    totals = {r["seq"]: (r["items_count"], r["total"], r["meets_minimum"])
              for r in intake.request_totals(intake.checked_requests(requests)).collect()}
    assert totals == {1: (1, Decimal("1200.01"), True), 2: (1, Decimal(10), False), 4: (1, Decimal(5000), True),
                      5: (1, Decimal(1500), True)}
    outcomes = intake.place_orders(requests, _materials(spark, [(1, 9, 1)]), _empty(spark, "customers"), 0, 0).outcomes
    daily = {(r["date"].day, r["outcome"]): (r["requests"], r["amount"]) for r in intake.outcomes_daily(outcomes).collect()}
    assert daily == {(1, "accepted"): (1, Decimal("1200.01")), (1, "below_minimum"): (1, Decimal(10)),
                     (1, "malformed"): (1, Decimal(0)), (2, "insufficient_stock"): (1, Decimal(5000)),
                     (2, "accepted"): (1, Decimal(1500))}
