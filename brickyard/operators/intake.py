"""Batch order intake: validate requests, allocate stock all-or-nothing in arrival order,
and derive the new customers, orders, order lines and materials.

Outcome of a request, first failing check wins:
  'malformed'          - the body does not decode (see ``sources.requests``);
  'below_minimum'      - exact cart total below the minimum order amount (empty cart too);
  'constraint'         - a value would not fit its column (text lengths, money and
                         coordinate ranges);
  'insufficient_stock' - the allocation rejects it (unknown materials included).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.text import trim_ws
from brickyard.operators.allocation import Allocation, allocate_stock, demand_lines
from brickyard.operators.catalog import largest_id
from brickyard.operators.ranking import with_position
from brickyard.session import materialize
from brickyard.sources.requests import decode_requests

MINIMUM_ORDER_AMOUNT = 1000
# Note appended to every new order when the verification call is requested.
VERIFICATION_NOTE = ("Auto call verification requested. "
                     "Customer should press 1 to confirm or 2 to cancel.")
ORDER_PREFIX = "ORD"
MONEY_LIMIT = 10 ** 8        # DECIMAL(10,2) holds |x| < 10^8
LAT_LIMIT, LNG_LIMIT = 100, 1000  # DECIMAL(10,8) and DECIMAL(11,8)
NAME_MAX, PHONE_MAX, EMAIL_MAX, UNIT_MAX = 100, 15, 100, 20


def exact_total(items: Column) -> Column:
    """Exact cart total: sum of price x qty over the lines, with 18 decimals; NULL from 10^19 on.

    Whole and fractional parts are added up apart, as no decimal holds the product of both."""
    def add(sums: Column, item: Column) -> Column:
        whole = F.floor(item["price"]).cast("decimal(21,0)")
        part = (item["price"] - whole).cast("decimal(19,18)")
        qty = item["qty"].cast("decimal(10,0)")
        return F.struct((sums["whole"] + whole * qty).cast("decimal(37,0)").alias("whole"),
                        (sums["part"] + part * qty).cast("decimal(36,18)").alias("part"))

    nothing = F.struct(F.lit(0).cast("decimal(37,0)").alias("whole"), F.lit(0).cast("decimal(36,18)").alias("part"))
    return F.aggregate(items, nothing, add, lambda sums: sums["whole"].try_cast("decimal(19,0)") + sums["part"])


def _too_long(col: Column, limit: int) -> Column:
    return F.coalesce(F.length(col) > limit, F.lit(False))


def _too_large(value: Column, scale: int, limit: int) -> Column:
    """Whether an exact value misses its column once it is rounded, as it is when written.  A value
    too large for an exact one is NULL."""
    return F.coalesce(F.abs(F.round(value, scale)) >= limit, F.lit(True))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests with ``total`` (exact) and ``reason`` for the checks that come before
    stock allocation (NULL for candidates)."""
    decoded = decode_requests(requests).withColumn("total", exact_total(F.col("items")))
    rough_total = F.aggregate("items", F.lit(0.0), lambda acc, i: acc + i["price_dbl"] * i["qty"])
    constraint = (
        _too_long(F.col("name"), NAME_MAX) | _too_long(F.col("email"), EMAIL_MAX)
        | _too_long(F.col("phone"), PHONE_MAX)
        | F.exists("items", lambda i: _too_long(i["name"], NAME_MAX)
                   | _too_long(i["unit"], UNIT_MAX) | _too_large(i["price"], 2, MONEY_LIMIT))
        | _too_large(F.col("total"), 2, MONEY_LIMIT)
        | (F.col("lat").isNotNull() & _too_large(F.col("lat_exact"), 8, LAT_LIMIT))
        | (F.col("lng").isNotNull() & _too_large(F.col("lng_exact"), 8, LNG_LIMIT)))
    return decoded.withColumn(
        "reason",
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.coalesce(F.col("total") < MINIMUM_ORDER_AMOUNT, rough_total < MINIMUM_ORDER_AMOUNT),
              F.lit("below_minimum"))
        .when(constraint, F.lit("constraint")))


@dataclass
class Intake:
    outcomes: DataFrame       # seq, received_at, accepted, reason, total
    allocation: Allocation
    accepted: DataFrame       # decoded accepted requests
    customers: DataFrame
    phone_ids: DataFrame      # (phone, customer_id) of every accepted phone
    order_base: DataFrame | int
    item_base: DataFrame | int
    second_counts: DataFrame | None
    materials: DataFrame

    @cached_property
    def orders_added(self) -> DataFrame:
        """Appended order headers (with seq), written once: the lines read them too."""
        return materialize(append_orders(self.order_base, self.accepted, self.phone_ids,
                                         self.second_counts), "intake-orders")

    @cached_property
    def items_added(self) -> DataFrame:
        return append_order_items(self.item_base, self.accepted, self.orders_added)

    def rejects(self) -> DataFrame:
        return self.outcomes.filter(~F.col("accepted")).select("seq", "received_at", "reason",
                                                               "total")


def candidate_lines(checked: DataFrame) -> DataFrame:
    return demand_lines(checked.filter(F.col("reason").isNull()))


def place_orders(requests: DataFrame, materials: DataFrame, customers: DataFrame,
                 orders: DataFrame | int, items: DataFrame | int,
                 second_counts: DataFrame | None = None,
                 customer_base: int | None = None) -> Intake:
    """Run intake over ``requests`` (one row per distinct seq).

    ``orders`` and ``items`` serve only for their largest ids; a caller that carries those
    between runs may pass the ids themselves.  ``second_counts`` (second, accepted) counts
    requests accepted by earlier runs per arrival second, for order numbers.  A caller that
    passes only the customers it may touch gives the largest customer id so far as
    ``customer_base``."""
    return place_checked(materialize(checked_requests(requests), "intake-checked"), materials, customers,
                         orders, items, second_counts, customer_base)


def place_checked(checked: DataFrame, materials: DataFrame, customers: DataFrame,
                  orders: DataFrame | int, items: DataFrame | int,
                  second_counts: DataFrame | None = None, customer_base: int | None = None) -> Intake:
    """``place_orders`` for requests that went through ``checked_requests`` and were written."""
    allocation = allocate_stock(materials, candidate_lines(checked))
    decided = checked.join(allocation.decisions, "seq", "left")
    reason = F.coalesce(F.col("reason"), F.when(~F.col("accepted"), F.lit("insufficient_stock")))
    full = decided.select(
        "*", F.coalesce(F.col("accepted"), F.lit(False)).alias("_ok"), reason.alias("_why"))
    outcomes = full.select(
        "seq", "received_at", F.col("_ok").alias("accepted"), F.col("_why").alias("reason"),
        F.round("total", 2).try_cast("decimal(20,2)").alias("total"))
    accepted = materialize(full.filter(F.col("_ok")).drop("accepted", "reason", "_ok", "_why"),
                           "intake-accepted")
    new_customers, phone_ids = customer_upsert(customers, accepted, customer_base)
    return Intake(outcomes, allocation, accepted, new_customers, phone_ids, orders, items,
                  second_counts, allocation.materials)


def _coordinate(col: str, kind: str) -> Column:
    return F.col(col).cast(kind)


def upsert_customers(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Customers after intake, keyed on the phone exactly as sent.  A known phone takes
    name, address and coordinates of its latest accepted request (even NULL); a new phone
    becomes one row with the next id (in order of first accepted request), email from that
    first request ('' when absent) and created_at its arrival time."""
    return customer_upsert(customers, accepted)[0]


def customer_upsert(customers: DataFrame, accepted: DataFrame,
                    customer_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(customers after intake, (phone, customer_id) of every accepted phone).  New ids start
    above ``customer_base`` (default: the largest id in ``customers``)."""
    per_phone = accepted.groupBy("phone").agg(
        F.max_by(F.struct(
            F.col("name"), F.col("address"),
            _coordinate("lat_exact", "decimal(10,8)").alias("lat"),
            _coordinate("lng_exact", "decimal(11,8)").alias("lng")), F.col("seq")).alias("last"),
        F.min_by(F.struct(F.coalesce("email", F.lit("")).alias("email"),
                          F.col("received_at")), F.col("seq")).alias("first"),
        F.min("seq").alias("first_seq"))
    known = customers.join(per_phone, "phone", "left")
    hit = F.col("first_seq").isNotNull()
    updated = known.select(
        "id", F.when(hit, F.col("last.name")).otherwise(F.col("name")).alias("name"), "phone",
        "email", F.when(hit, F.col("last.address")).otherwise(F.col("address")).alias("address"),
        F.when(hit, F.col("last.lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(hit, F.col("last.lng")).otherwise(F.col("lng")).alias("lng"),
        "created_at")
    fresh = per_phone.join(customers.select("phone"), "phone", "left_anti")
    numbered = with_position(fresh, [F.col("first_seq").asc()], name="_n")
    inserted = numbered.select(
        (F.lit(largest_id(customers) if customer_base is None else customer_base)
         + F.col("_n")).cast("bigint").alias("id"),
        F.col("last.name").alias("name"), "phone", F.col("first.email").alias("email"),
        F.col("last.address").alias("address"), F.col("last.lat").alias("lat"),
        F.col("last.lng").alias("lng"), F.col("first.received_at").alias("created_at"))
    known_ids = (customers.join(per_phone.select("phone"), "phone")
                 .groupBy("phone").agg(F.min("id").alias("customer_id")))
    phone_ids = known_ids.unionByName(inserted.select("phone", F.col("id").alias("customer_id")))
    return updated.unionByName(inserted), phone_ids


def payment_method(sent: Column) -> Column:
    """'online' when the sent value, trimmed and lower-cased, is 'online'; else 'cod'."""
    return F.when(F.lower(trim_ws(sent)) == "online", F.lit("online")).otherwise(F.lit("cod"))


def _id_base(table: DataFrame | int) -> int:
    return table if isinstance(table, int) else largest_id(table)


def append_orders(orders: DataFrame | int, accepted: DataFrame, phone_ids: DataFrame,
                  second_counts: DataFrame | None = None) -> DataFrame:
    """One pending order per accepted request.  Ids continue above the largest order id in
    seq order; the order number is 'ORD' + arrival second + (100 + earlier accepted requests
    in that second)."""
    second = F.date_format("received_at", "yyyyMMddHHmmss")
    in_second = Window.partitionBy("_second").orderBy("seq")
    numbered = with_position(accepted.withColumn("_second", second), [F.col("seq").asc()],
                             name="_n")
    shaped = numbered.withColumn("_k", F.row_number().over(in_second) - 1).join(
        phone_ids, "phone", "left")
    if second_counts is not None:
        earlier = second_counts.select(F.col("second").alias("_second"),
                                       F.col("accepted").alias("_earlier"))
        shaped = (shaped.join(earlier, "_second", "left")
                  .withColumn("_k", F.col("_k") + F.coalesce("_earlier", F.lit(0))))
    return shaped.select(
        "seq", (F.lit(_id_base(orders)) + F.col("_n")).cast("bigint").alias("id"),
        F.concat(F.lit(ORDER_PREFIX), F.col("_second"),
                 (F.col("_k") + 100).cast("string")).alias("order_number"),
        "customer_id", F.col("name").alias("customer_name"),
        F.col("phone").alias("customer_phone"), F.col("address").alias("delivery_address"),
        _coordinate("lat_exact", "decimal(10,8)").alias("lat"),
        _coordinate("lng_exact", "decimal(11,8)").alias("lng"),
        F.round("total", 2).cast("decimal(10,2)").alias("total_amount"),
        payment_method(F.col("payment_method")).alias("payment_method"),
        F.lit("pending").alias("status"),
        F.concat(F.coalesce("notes", F.lit("")), F.lit("\n" + VERIFICATION_NOTE)).alias("notes"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def append_order_items(items: DataFrame | int, accepted: DataFrame,
                       orders_added: DataFrame) -> DataFrame:
    """One line per cart item of each accepted request, ids in (seq, position) order."""
    lines = accepted.select("seq", F.posexplode("items").alias("_pos", "i"))
    numbered = with_position(lines, [F.col("seq").asc(), F.col("_pos").asc()], name="_n")
    heads = orders_added.select("seq", F.col("id").alias("order_id"))
    return numbered.join(heads, "seq").select(
        (F.lit(_id_base(items)) + F.col("_n")).cast("bigint").alias("id"), "order_id",
        F.col("i.id").alias("material_id"), F.col("i.name").alias("material_name"),
        F.col("i.qty").alias("quantity"), F.col("i.unit").alias("unit"),
        F.col("i.price").cast("decimal(10,2)").alias("price"))


def stock_shortfall(materials: DataFrame, allocation: Allocation) -> DataFrame:
    """Per material named by a candidate: requests, quantity asked, granted and refused, and
    stock before and after allocation."""
    per = allocation.lines.groupBy("material_id").agg(
        F.count_distinct("seq").alias("requests"),
        F.sum("qty").alias("requested"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("qty"))), F.lit(0)).alias("accepted_qty"))
    stock = materials.select(F.col("id").alias("material_id"), F.col("stock").alias("stock_before"))
    return per.join(stock, "material_id", "left").select(
        "material_id", F.col("requests").cast("bigint"), F.col("requested").cast("bigint"),
        F.col("accepted_qty").cast("bigint"),
        (F.col("requested") - F.col("accepted_qty")).cast("bigint").alias("refused_qty"),
        "stock_before",
        (F.col("stock_before") - F.col("accepted_qty")).cast("bigint").alias("stock_after"))


def outcomes_daily(outcomes: DataFrame) -> DataFrame:
    """Requests per (arrival date, outcome) with their order value."""
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason"))
    return (outcomes.groupBy(F.to_date("received_at").alias("date"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(30,2)").alias("amount")))


def request_totals(checked: DataFrame) -> DataFrame:
    ok = checked.filter(~F.col("malformed"))
    return ok.select("seq", F.size("items").alias("items_count"),
                     F.col("total").cast("decimal(38,6)").alias("total"),
                     (F.col("total") >= MINIMUM_ORDER_AMOUNT).alias("meets_minimum"))


def material_demand_daily(checked: DataFrame, allocation: Allocation) -> DataFrame:
    """Per material and arrival date: valid requests naming it, quantity asked, granted and
    refused - to watch which materials run short, and when."""
    arrivals = checked.select("seq", F.to_date("received_at").alias("date"))
    lines = allocation.lines.join(arrivals, "seq")
    return (lines.groupBy("material_id", "date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("qty").cast("bigint").alias("requested"),
                 F.coalesce(F.sum(F.when(F.col("accepted"), F.col("qty"))), F.lit(0))
                 .cast("bigint").alias("granted"))
            .withColumn("refused", (F.col("requested") - F.col("granted")).cast("bigint")))
