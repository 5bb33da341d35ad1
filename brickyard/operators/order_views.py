"""Read-side order views: tracking, order board, flat lines, packed export, totals
reconciliation, labels and line amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions import labels
from brickyard.functions.items import PIECE_SEPARATOR, packed_piece, unpack_items
from brickyard.functions.text import clean_key, indian_grouping, round_half_up_whole
from brickyard.operators.nesting import attach_lines
from brickyard.operators.ranking import (newest_first, report_pos, top_n_per_key,
                                         with_position)

TRACKING_LIMIT = 10  # orders returned per tracking lookup
MISSING_KEY = "__"   # placeholder for an absent lookup key; matches no stored value


def track_orders(lookups: DataFrame, orders: DataFrame, items: DataFrame,
                 limit: int = TRACKING_LIMIT) -> DataFrame:
    """The ``limit`` newest orders matching each lookup's order number or phone.

    The OR match is split into two equi-joins.  The phone side is first cut to the newest
    ``limit`` orders per phone, so a phone shared by thousands of orders contributes at most
    ``limit`` candidates per lookup; the number side matches at most the orders carrying
    that number.  An order matching both keys counts once.
    """
    keys = lookups.select(
        "seq",
        clean_key(F.col("order_number"), MISSING_KEY, "upper").alias("_number"),
        clean_key(F.col("phone"), MISSING_KEY).alias("_phone"))
    cols = ["id", "order_number", "status", "total_amount", "created_at", "customer_phone"]
    base = orders.select(*cols)
    by_number = keys.join(base, keys["_number"] == base["order_number"])
    per_phone = top_n_per_key(base.filter(F.col("customer_phone").isNotNull()),
                              ["customer_phone"], newest_first(), limit).drop("rank")
    by_phone = keys.join(per_phone, keys["_phone"] == per_phone["customer_phone"])
    candidates = (by_number.select("seq", *cols).unionByName(by_phone.select("seq", *cols))
                  .dropDuplicates(["seq", "id"]))
    ranked = top_n_per_key(candidates, ["seq"], newest_first(), limit)
    shown = attach_lines(ranked, items)
    return shown.select("seq", F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("order_id"), "order_number", "status",
                        "total_amount", "created_at", "items")


ORDER_COLUMNS = ["id", "order_number", "customer_id", "customer_name", "customer_phone",
                 "delivery_address", "total_amount", "payment_method", "status", "notes",
                 "created_at", "updated_at"]


def order_board(orders: DataFrame, items: DataFrame, status: str = "") -> DataFrame:
    """All orders (or those of one exact status), newest first, each with its lines."""
    chosen = orders.select(*ORDER_COLUMNS)
    if status:
        chosen = chosen.filter(F.col("status") == F.lit(status))
    # Only the sort keys are sorted; the wide rows meet their position by id.
    places = with_position(chosen.select("id", "created_at"), newest_first()).select("id", report_pos())
    return attach_lines(chosen, items).join(places, "id").select("pos", *ORDER_COLUMNS, "items")


def order_lines_flat(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order joined to its lines; an order without lines keeps one row of NULLs."""
    lines = items.select(F.col("order_id").alias("_oid"), F.col("id").alias("line_id"),
                         "material_id", "material_name", "quantity", "unit", "price")
    joined = orders.select(F.col("id").alias("order_id"), "order_number", "customer_id",
                           "status", "created_at").join(
        lines, F.col("order_id") == F.col("_oid"), "left")
    return joined.select(
        "order_id", "order_number", "customer_id", "status", "created_at", "line_id",
        "material_id", "material_name", "quantity", "unit", "price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(21,2)")
        .alias("amount"))


def pack_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's lines as one 'name|qty|unit|price;;...' text in line id order; lines
    with a NULL field are skipped and an order without pieces gets NULL."""
    pieces = (items.select("order_id", "id", packed_piece(
        F.col("material_name"), F.col("quantity"), F.col("unit"), F.col("price")).alias("piece"))
        .filter(F.col("piece").isNotNull()))
    packed = pieces.groupBy("order_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("id", "piece"))), lambda x: x["piece"]),
        PIECE_SEPARATOR).alias("items_raw"))
    return orders.select("id").join(packed, F.col("id") == F.col("order_id"), "left").select(
        "id", "items_raw")


def unpack_order_items(packed: DataFrame) -> DataFrame:
    """Packed text back into line records, keeping only well-formed pieces."""
    return packed.select("id", unpack_items(F.col("items_raw")).alias("items"))


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the exact sum of their lines."""
    sums = items.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.coalesce("price", F.lit(0)))
        .alias("_sum"),
        F.count(F.lit(1)).alias("_lines"))
    joined = orders.select("id", "order_number", "total_amount").join(
        sums, F.col("id") == F.col("order_id"), "left")
    line_total = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(38,2)")
    out = joined.select(
        "id", "order_number", "total_amount", line_total.alias("line_total"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
        (F.col("total_amount") - line_total).cast("decimal(38,2)").alias("difference"))
    return out.filter(F.col("total_amount").isNull()
                      | (F.col("total_amount") != F.col("line_total")))


def order_labels(orders: DataFrame) -> DataFrame:
    return orders.select(
        "id", labels.status_label(F.col("status")).alias("status_label"),
        labels.payment_label(F.col("payment_method")).alias("payment_label"),
        labels.total_text(F.col("total_amount")).alias("total_text"),
        labels.date_label(F.col("created_at")).alias("date_label"))


def line_amounts(items: DataFrame) -> DataFrame:
    """Whole-rupee amount of each line: quantity x price exactly (NULL read as 0), halves
    rounded toward +infinity."""
    exact = (F.coalesce(F.col("quantity"), F.lit(0)).cast("decimal(10,0)")
             * F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")))
    amount = round_half_up_whole(exact)
    return items.select("id", amount.alias("amount"),
                        F.concat(F.lit("Rs "), indian_grouping(amount)).alias("amount_text"))
