"""Random small cases: the distributed allocation equals deciding one request at a time."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brickyard.operators import allocation

stocks = st.dictionaries(st.integers(1, 4), st.one_of(st.none(), st.integers(-2, 12)),
                         min_size=1, max_size=4)
requests = st.lists(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 8)), min_size=1,
                             max_size=3), min_size=1, max_size=12)


def serial(stock, reqs):
    left, out = dict(stock), {}
    for seq, lines in enumerate(reqs, start=1):
        need = {}
        for m, q in lines:
            need[m] = need.get(m, 0) + q
        ok = all(left.get(m) is not None and left[m] >= q for m, q in need.items())
        if ok:
            for m, q in need.items():
                left[m] -= q
        out[seq] = ok
    return out, left


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stock=stocks, reqs=requests)
def test_allocation_equals_one_at_a_time(spark, stock, reqs):
    materials = spark.createDataFrame([(m, s) for m, s in stock.items()], "id bigint, stock int")
    lines = spark.createDataFrame([(seq, m, q) for seq, ls in enumerate(reqs, start=1)
                                   for m, q in ls], "seq bigint, material_id bigint, qty bigint")
    want, left = serial(stock, reqs)
    result = allocation.allocate_stock(materials, lines.groupBy("seq", "material_id").sum("qty")
                                       .withColumnRenamed("sum(qty)", "qty"))
    assert {r.seq: r.accepted for r in result.decisions.collect()} == want
    new_stock = {r.id: r.stock for r in result.materials.collect()}
    assert new_stock == left
    for m, s in new_stock.items():
        assert s is None or stock[m] < 0 or s >= 0


def test_requests_that_wait_for_each_other(spark):
    # Each request shares a material with the one before, and the last comes much later.
    stock = {m: 1 for m in range(1, 12)}
    materials = spark.createDataFrame(list(stock.items()), "id bigint, stock int")
    seqs = [*range(1, 10), 10 ** 12]
    lines = spark.createDataFrame([(seq, m, 1) for i, seq in enumerate(seqs, start=1) for m in (i, i + 1)],
                                  "seq bigint, material_id bigint, qty bigint")
    result = allocation.allocate_stock(materials, lines)
    assert {r.seq: r.accepted for r in result.decisions.collect()} == {
        seq: i % 2 == 0 for i, seq in enumerate(seqs)}
    assert result.lines.count() == 20
