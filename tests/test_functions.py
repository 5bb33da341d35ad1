import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brickyard.functions import labels
from brickyard.functions.items import packed_piece, unpack_items
from brickyard.functions.phones import dial_number
from brickyard.functions.text import (clean_key, indian_grouping, round_half_up_whole,
                                      rupee_text, timestamp_text, trim_ws)


def _one(spark, col, values, kind):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_rupee_text_groups_in_the_indian_way(spark):
    got = _one(spark, rupee_text, [Decimal("1234567.50"), Decimal("999.49"), Decimal("0"),
                                   Decimal("-2.5"), Decimal("-1234567.51"),
                                   Decimal("100000"), None], "decimal(20,2)")
    assert got == ["Rs 12,34,568", "Rs 999", "Rs 0", "Rs -2", "Rs -12,34,568", "Rs 1,00,000",
                   None]


def test_round_half_up_and_grouping(spark):
    assert _one(spark, round_half_up_whole, [Decimal("2.5"), Decimal("-2.5"), Decimal("2.49")],
                "decimal(10,2)") == [3, -2, 2]
    assert _one(spark, indian_grouping, [1, 12, 123, 1234, 12345, 123456789, -1000],
                "bigint") == ["1", "12", "123", "1,234", "12,345", "12,34,56,789", "-1,000"]


def test_dial_number_rules(spark):
    # Made-up phone spellings for the test.
    got = _one(spark, dial_number, ["55500 00001", "91-5550000001", " +1 555 000 0001 ",
                                    " 123 ", None, "+91 55500 00001", "05550000001"], "string")
    assert got == ["+915550000001", "+915550000001", "+1 555 000 0001", " 123 ", None,
                   "+915550000001", "05550000001"]


def test_trim_and_clean_key(spark):
    assert _one(spark, trim_ws, ["\t a b  ", "", None], "string") == ["a b", "", None]
    upper = lambda c: clean_key(c, "__", "upper")
    assert _one(spark, upper, [None, "", "  ", " ord1 "], "string") == ["__", "__", "", "ORD1"]


def test_timestamp_text(spark):
    text = lambda c: timestamp_text(c, "None")
    got = _one(spark, text, [dt.datetime(2024, 1, 2, 3, 4, 5),
                             dt.datetime(2024, 1, 2, 3, 4, 5, 120), None], "timestamp_ntz")
    assert got == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.000120", "None"]


def test_status_label(spark):
    assert _one(spark, labels.status_label, [None, "", "out_for_delivery", " Delivered "],
                "string") == ["pending", "pending", "out for delivery", " Delivered "]


def test_pack_unpack_laws(spark):
    rows = [("a|b", 1, "bag", Decimal("1.00")), ("a;;b", 2, "cft", Decimal("2.50")),
            ("plain", 3, None, Decimal("3.00")), ("fine", -4, "kg", Decimal("0.10"))]
    df = spark.createDataFrame(rows, "n string, q int, u string, p decimal(10,2)")
    pieces = [r[0] for r in df.select(packed_piece(F.col("n"), F.col("q"), F.col("u"),
                                                   F.col("p"))).collect()]
    assert pieces == ["a|b|1|bag|1.00", "a;;b|2|cft|2.50", None, "fine|-4|kg|0.10"]
    packed = ";;".join(p for p in pieces if p)
    out = spark.createDataFrame([(packed,), (None,)], "t string").select(
        unpack_items(F.col("t")).alias("i")).collect()
    assert [tuple(x) for x in out[0].i] == [("b", "2", "cft", "2.50"), ("fine", "-4", "kg", "0.10")]
    assert out[1].i == []


def test_blocked_running_sums_match_a_plain_window(spark):
    from pyspark.sql import Window

    from brickyard.operators.running import block_edges, carry_last, exclusive_running_sums
    rows = [(k % 3 if k % 5 else 0, k, k % 7, (k * 3) % 11 if k % 4 else None)
            for k in [*range(1, 400), 10 ** 15]]
    df = spark.createDataFrame(rows, "key int, seq bigint, v bigint, f int")
    w = Window.partitionBy("key").orderBy("seq")
    want = {r.seq: (r.s, r.c) for r in df.select(
        "seq", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("s"),
        F.last("f", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("c")).collect()}
    # One value far from all others must not gather them in one block.
    assert sum(edge < 400 for edge in block_edges(df, "seq", 7)) >= 7
    for blocks in (1, 7, 1000):
        edges = block_edges(df, "seq", blocks)
        sums = exclusive_running_sums(df, "key", "seq", {"s": "v"}, edges)
        filled = carry_last(df, "key", "seq", "f", "c", edges)
        got_s = {r.seq: r.s for r in sums.collect()}
        got_c = {r.seq: r.c for r in filled.collect()}
        assert {k: (got_s[k], got_c[k]) for k in got_s} == want
