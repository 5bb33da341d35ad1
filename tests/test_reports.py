import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brickyard.operators import catalog, customers, order_views, revenue
from brickyard.sources.tables import SCHEMAS, with_defaults

T = dt.datetime(2025, 6, 1, 10, 0, 0)


def _orders(spark, rows):
    """rows: (id, customer_id, phone, total, status, created_at)"""
    full = [(i, f"ORD{i:017d}", c, "Buyer", p, "Addr", None, None, Decimal(t), "cod", s, None,
             ts, ts) for i, c, p, t, s, ts in rows]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def _customers(spark, rows):
    full = [(i, f"C{i}", p, "", "Addr", None, None, T) for i, p in rows]
    return spark.createDataFrame(full, SCHEMAS["customers"])


def test_summary_takes_newest_thirty_cancelled_included(spark):
    rows = [(i, 1, "5550000001", "1000", "pending", T + dt.timedelta(hours=i))
            for i in range(1, 32)]
    rows[-1] = (31, 1, "5550000001", "1000", "cancelled", T + dt.timedelta(hours=31))
    got = customers.customer_summary(_customers(spark, [(1, "5550000001"), (2, "x")]),
                                     _orders(spark, rows)).collect()
    by_id = {r.customer_id: r for r in got}
    assert (by_id[1].order_count, by_id[1].total, by_id[1].total_text,
            by_id[1].latest_status) == (30, 30000.0, "Rs 30,000", "cancelled")
    assert (by_id[2].order_count, by_id[2].total, by_id[2].latest_status) == (0, 0.0, "-")


def test_report_keeps_customers_with_only_cancelled_orders(spark):
    orders = _orders(spark, [(1, 1, "p", "2000", "cancelled", T), (2, 2, "q", "1000", "pending", T),
                             (3, 2, "q", "3000", None, T)])
    got = {r.id: (r.order_count, r.total_spent) for r in
           customers.customer_report(_customers(spark, [(1, "p"), (2, "q")]), orders).collect()}
    assert got == {1: (0, 0.0), 2: (1, 1000.0)}


def test_dashboard_with_no_orders(spark):
    empty = spark.createDataFrame([], SCHEMAS["shop_orders"])
    mats = spark.createDataFrame(
        [(1, "a", "c", Decimal(1), "bag", 49, None, None, 1, T, T),
         (2, "b", "c", Decimal(1), "bag", 50, None, None, 1, T, T),
         (3, "c", "c", Decimal(1), "bag", None, None, None, 1, T, T),
         (4, "d", "c", Decimal(1), "bag", 1, None, None, 0, T, T)], SCHEMAS["materials"])
    (row,) = revenue.dashboard(empty, _customers(spark, [(1, "p")]), mats, T).collect()
    assert (row.total_orders, row.revenue, row.total_customers, row.total_materials,
            row.pending_orders, row.low_stock, row.chart) == (0, 0.0, 1, 3, 0, 1, [])
    assert [r.id for r in catalog.low_stock(mats).collect()] == [1]


def test_rolling_and_midnight_cutoffs(spark):
    as_of = dt.datetime(2025, 1, 8, 12, 0, 0)
    orders = _orders(spark, [(1, 1, "p", "100", "pending", dt.datetime(2025, 1, 1, 9, 0, 0))])
    assert revenue.daily_revenue(orders, as_of).count() == 0
    assert revenue.daily_revenue(orders, as_of, midnight=True).count() == 1


def test_order_without_lines_gets_empty_items(spark):
    orders = _orders(spark, [(1, 1, "p", "100", "pending", T)])
    items = spark.createDataFrame([], SCHEMAS["order_items"])
    (row,) = order_views.order_board(orders, items).collect()
    assert row.items == [] and row.pos == 1


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(7, "Gravel", Decimal("5.00"), None)],
                               "id bigint, name string, price decimal(10,2), stock int")
    (row,) = with_defaults(df, "materials", F.lit(T).cast("timestamp_ntz")).collect()
    assert (row.unit, row.stock, row.active, row.created_at) == ("bag", None, 1, T)


def test_reorder_gaps_match_a_direct_computation(spark, sf0001):
    import duckdb
    from brickyard.plans.customers import customer_reorder_gaps
    rows = duckdb.connect().execute(
        f"SELECT customer_id, id, created_at FROM read_parquet('{sf0001}/shop_orders.parquet') "
        "WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected') "
        "AND customer_id IS NOT NULL AND created_at IS NOT NULL").fetchall()
    per = {}
    for c, i, t in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        per.setdefault(c, []).append(t)
    got = {r.customer_id: r for r in customer_reorder_gaps(spark, sf0001).collect()}
    assert set(got) == set(per)
    for c, times in per.items():
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(times, times[1:])]
        r = got[c]
        assert (r.orders, r.first_order_at, r.last_order_at) == (len(times), times[0], times[-1])
        if gaps:
            assert abs(r.mean_gap_days - sum(gaps) / len(gaps)) < 1e-6
            assert abs(r.longest_gap_days - max(gaps)) < 1e-6
        else:
            assert r.mean_gap_days is None and r.longest_gap_days is None


def test_reorder_gaps_with_a_dominant_customer(spark):
    from brickyard.operators.customers import customer_reorder_gaps
    rows = [(i, 1 if i % 3 else 2, "p", "100", "pending", T + dt.timedelta(days=i * (i % 4 + 1)))
            for i in range(1, 60)]
    out = {r.customer_id: r for r in customer_reorder_gaps(
        _orders(spark, rows), F.lit(T).cast("timestamp_ntz")).collect()}
    for cust in (1, 2):
        times = sorted(t for i, c, _, _, _, t in rows if c == cust)
        gaps = [(b - a).days for a, b in zip(times, times[1:])]
        assert out[cust].orders == len(times) and out[cust].longest_gap_days == max(gaps)
