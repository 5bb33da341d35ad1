"""Materials bought together and sales with subtotals, against results worked out by hand."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from brickyard.operators.sales import bought_together, material_sales
from brickyard.sources.tables import SCHEMAS


def _items(spark, rows):
    """Lines of (order, material, quantity, price)."""
    return spark.createDataFrame([(i, order, material, "m", qty, "bag", price and Decimal(price))
                                  for i, (order, material, qty, price) in enumerate(rows)], SCHEMAS["order_items"])


@pytest.mark.parametrize("block", [3, 500])
def test_pairs_of_baskets_cut_into_blocks_equal_plain_counts(spark, block):
    rng = random.Random(2)
    rows = [(order, rng.choice([None, *range(12)]), 1, "1") for order in range(40) for _ in range(rng.randrange(1, 5))]
    rows += [(99, material, 1, "1") for material in range(25)] * 2      # one order of very many lines
    rng.shuffle(rows)
    baskets = {}
    for order, material, *_ in rows:
        if material is not None:
            baskets.setdefault(order, set()).add(material)
    alone = Counter(itertools.chain.from_iterable(baskets.values()))
    both = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    got = bought_together(_items(spark, rows), block).collect()
    assert {(r.material_a, r.material_b): r.orders_both for r in got} == both and len(got) == len(both)
    for r in got:
        assert (r.orders_a, r.orders_b) == (alone[r.material_a], alone[r.material_b])
        assert r.lift == pytest.approx(r.orders_both * len(baskets) / (r.orders_a * r.orders_b))


def test_sales_levels_agree_with_a_hand_made_table(spark):
    def order(i, status, month):
        at = month and dt.datetime(2025, month, 28)
        return (i, f"O{i}", *[None] * 6, None, None, status, None, at, None)

    def material(i, category):
        return (i, f"m{i}", category, Decimal(1), None, 0, None, None, 1, None, None)

    orders = spark.createDataFrame([order(1, "pending", 1), order(2, "Cancelled", 1), order(3, "cancelled", 1),
                                    order(4, "x", None), order(5, "delivered", 2)], SCHEMAS["shop_orders"])
    materials = spark.createDataFrame([material(1, "Sand"), material(2, "Sand"), material(3, None)], SCHEMAS["materials"])
    items = _items(spark, [(1, 1, 2, "5.50"), (1, 1, 1, "5.50"), (1, 2, 3, "5.50"), (2, 3, 4, None), (2, None, 1, "9.00"),
                           (3, 1, 9, "9.00"), (4, 1, 9, "9.00"), (5, 1, -1, "2.00"), (5, 77, 1, "1.00")])
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in material_sales(orders, items, materials).collect()}
    assert got == {
        ("material", jan, "Sand", 1): (3, Decimal("16.50"), 1, 1),
        ("material", jan, "Sand", 2): (3, Decimal("16.50"), 1, 1),
        ("material", jan, None, 3): (4, Decimal("0.00"), 1, 2),
        ("material", jan, None, None): (1, Decimal("9.00"), 1, 1),
        ("material", feb, "Sand", 1): (-1, Decimal("-2.00"), 1, 1),
        ("material", feb, None, 77): (1, Decimal("1.00"), 1, 1),
        ("category", jan, "Sand", None): (6, Decimal("33.00"), 1, 1),
        ("category", jan, None, None): (5, Decimal("9.00"), 1, 2),
        ("category", feb, "Sand", None): (-1, Decimal("-2.00"), 1, 2),
        ("category", feb, None, None): (1, Decimal("1.00"), 1, 1),
        ("month", jan, None, None): (11, Decimal("42.00"), 2, 1),
        ("month", feb, None, None): (0, Decimal("-1.00"), 1, 2),
        ("total", None, None, None): (11, Decimal("41.00"), 3, 1)}
    assert material_sales(orders.limit(0), items, materials).collect() == []
