import random
from decimal import Decimal

import pytest

from brickyard.operators.deliveries import delivery_rounds
from brickyard.sources.tables import SCHEMAS


def halved(orders, stops):
    """Rounds in their order, by the rule as it is stated; orders are (id, lat, lng)."""
    if len(orders) <= stops:
        return [orders] if orders else []
    spread = [max(o[i] for o in orders) - min(o[i] for o in orders) for i in (1, 2)]
    side = 1 if spread[0] >= spread[1] else 2
    orders = sorted(orders, key=lambda o: (o[side], o[0]))
    cut = -(-len(orders) // stops) // 2 * stops
    return halved(orders[:cut], stops) + halved(orders[cut:], stops)


@pytest.mark.parametrize("task_orders", [30, 100_000])
def test_rounds_equal_the_rule_however_parts_are_spread(spark, task_orders):
    rng = random.Random(8)
    places = [(i, Decimal(rng.randrange(12)) / 8, Decimal(rng.randrange(900)) / 512) for i in range(1, 204)]
    rows = [(i, f"O{i}", *[None] * 4, lat, lng, None, None, "confirmed", None, None, None) for i, lat, lng in places]
    rows += [(900, "O900", *[None] * 8, "confirmed", None, None, None), (901, "O901", *[None] * 8, "Confirmed", None, None, None)]
    rng.shuffle(rows)
    got = {r.order_id: (r.round, r.round_orders)
           for r in delivery_rounds(spark.createDataFrame(rows, SCHEMAS["shop_orders"]), 7, task_orders).collect()}
    want = {o[0]: (n, len(stops)) for n, stops in enumerate(halved(places, 7), 1) for o in stops}
    assert got == want | {900: (None, None)}


def test_no_confirmed_orders(spark):
    assert delivery_rounds(spark.createDataFrame([], SCHEMAS["shop_orders"])).collect() == []
