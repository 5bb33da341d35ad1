"""Customer reports: spend report, order-history summary and profiles, dialable phones and
phone-spelling duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.phones import dial_number, shared_dial
from brickyard.functions.text import billable, rupee_text, timestamp_text
from brickyard.operators.nesting import attach_lines
from brickyard.operators.ranking import (newest_first, report_pos, top_n_per_key,
                                         with_position)
from brickyard.session import materialize

HISTORY_LIMIT = 30  # orders shown on a customer's profile page


def customer_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with count and spend of billable orders (0 and 0.0 without any),
    newest customers first.  Orders are aggregated per customer before the join, so the
    join sees one row per customer on each side."""
    spend = (orders.filter(billable(F.col("status")) & F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.sum("total_amount").alias("_spent")))
    joined = customers.join(spend, customers["id"] == spend["customer_id"], "left")
    report = joined.select(
        "id", "name", "phone", "email", "address", "lat", "lng",
        F.col("created_at").alias("_created"),
        timestamp_text(F.col("created_at"), "None").alias("created_at"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("_spent").cast("double"), F.lit(0.0)).alias("total_spent"))
    positioned = with_position(report, newest_first("_created"))
    return positioned.select(report_pos(), "id", "name", "phone", "email", "address", "lat", "lng",
                             "created_at", "order_count", "total_spent")


def newest_orders_by_phone(orders: DataFrame, n: int = HISTORY_LIMIT) -> DataFrame:
    """The newest ``n`` orders per stored customer_phone, ranked 1..n."""
    return top_n_per_key(orders.filter(F.col("customer_phone").isNotNull()),
                         ["customer_phone"], newest_first(), n)


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: count, total and latest status over the newest 30 orders whose
    customer_phone equals the customer's phone exactly, any status included."""
    recent = newest_orders_by_phone(orders.select(
        "id", "customer_phone", "created_at", "total_amount", "status"))
    per_phone = recent.groupBy("customer_phone").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("_total"),
        F.max_by("status", F.col("rank") == 1).alias("_latest"))
    joined = customers.join(per_phone, customers["phone"] == per_phone["customer_phone"], "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        F.col("id").alias("customer_id"),
        F.coalesce("order_count", F.lit(0)).cast("int").alias("order_count"),
        total.cast("double").alias("total"),
        rupee_text(total).alias("total_text"),
        F.when(F.col("_latest").isNull() | (F.col("_latest") == ""), F.lit("-"))
        .otherwise(F.col("_latest")).alias("latest_status"))


def customer_profiles(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (customer, order) over the customer's newest 30 orders by phone, with the
    order's lines; a customer without orders keeps one row with NULL order fields."""
    recent = newest_orders_by_phone(orders.select(
        "id", "order_number", "status", "payment_method", "created_at", "total_amount",
        "customer_phone"))
    with_lines = attach_lines(recent, items)
    joined = customers.select(F.col("id").alias("customer_id"), "phone").join(
        with_lines, F.col("phone") == with_lines["customer_phone"], "left")
    has_order = F.col("id").isNotNull()
    return joined.select(
        "customer_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("order_id"),
        "order_number", "status", "payment_method", "created_at",
        F.when(has_order, F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)))
        .alias("total_amount"),
        F.when(has_order, F.col("items")).alias("items"))


def normalize_phones(customers: DataFrame) -> DataFrame:
    """Each customer's stored phone and its dialable form."""
    return customers.select("id", "phone", dial_number(F.col("phone")).alias("dial"))


def phone_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers whose dialable number is shared with another customer whose stored phone
    is spelled differently, with the group size and the smallest id as the one to keep."""
    dialed = customers.select("id", "phone", "name", dial_number(F.col("phone")).alias("dial"))
    groups = (dialed.groupBy("dial")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("keep_id"),
                   F.count_distinct("phone").alias("_spellings"))
              .filter(F.col("_spellings") > 1))
    return dialed.join(groups, "dial").select("dial", "id", "phone", "name", "group_size",
                                              "keep_id")


def seeking_side(seeks: Column) -> Column:
    """A second join key: 0 for rows that seek a match.  All others get many values, or their null
    keys would meet in one task."""
    return F.when(seeks, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(1024)).cast("int") + 1)


def sought_side() -> Column:
    """The 0 that seeking rows look for.  It is computed for each row: Spark takes a constant out of the
    join keys, and all rows without a key would meet in one task after all."""
    return F.pmod(F.xxhash64("id"), F.lit(1)).cast("int").alias("_side")


def merge_duplicates(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(persons, orders with the ids of persons).

    Customers whose dialable numbers are equal and contain a digit are one person, who keeps id,
    phone, email and created_at of the record with the smallest id, and takes name, address and
    coordinates of the newest.  Their other ids are ``merged_ids``.  An order goes to its customer's
    person; without a known customer, to the person whom its phone belongs to; else its customer_id
    stays.

    Records are combined before they meet, so of a number that very many share, only the ids come
    together, in the row that lists them."""
    first, last = ["phone", "email", "created_at"], ["name", "address", "lat", "lng"]
    keyed = customers.withColumn("_dial", shared_dial("phone"))
    newest = F.struct(F.col("created_at").isNotNull(), "created_at", "id")
    persons = materialize(
        keyed.groupBy("_dial", F.when(F.col("_dial").isNull(), F.col("id")).alias("_alone")).agg(
            F.min_by(F.struct("id", *first), "id").alias("_first"), F.max_by(F.struct(*last), newest).alias("_last"),
            F.array_sort(F.collect_list("id")).alias("_ids"))
        .select("_first.*", "_last.*", "_dial", F.slice("_ids", F.lit(2), F.size("_ids")).alias("merged_ids")), "persons")
    every_id = F.explode(F.concat(F.array("id"), "merged_ids"))
    by_id = persons.select(F.col("id").alias("_person"), every_id.alias("_customer"), sought_side())
    by_dial = persons.filter("_dial is not null").select(F.col("id").alias("_owner"), "_dial", sought_side())

    has_customer = F.col("customer_id").isNotNull()
    known = (orders.withColumn("_customer", F.col("customer_id")).withColumn("_side", seeking_side(has_customer))
             .join(by_id, ["_customer", "_side"], "left").drop("_customer", "_side"))
    unknown = known.withColumn("_dial", F.when(F.col("_person").isNull(), shared_dial("customer_phone")))
    routed = (unknown.withColumn("_side", seeking_side(F.col("_dial").isNotNull()))
              .join(by_dial, ["_dial", "_side"], "left"))
    person = F.coalesce("_person", "_owner", "customer_id").alias("customer_id")
    return (persons.select(*customers.columns, "merged_ids"),
            routed.select(*[person if c == "customer_id" else c for c in orders.columns]))


SECONDS_PER_DAY = 86_400.0


def customer_reorder_gaps(orders: DataFrame, as_of) -> DataFrame:
    """Per customer with billable orders: how often they reorder and how long since the last.

    Orders without customer_id or created_at are left out.  Consecutive orders are paired
    through a global position over (customer, created_at, id) - the previous order is the
    row at position - 1 when it belongs to the same customer - so a customer holding a large
    share of all orders is still spread over many tasks.
    """
    placed = orders.filter(billable(F.col("status")) & F.col("customer_id").isNotNull()
                           & F.col("created_at").isNotNull()).select(
        "customer_id", "id", "created_at")
    positioned = with_position(placed, [F.col("customer_id"), F.col("created_at"),
                                        F.col("id")], name="_pos")
    previous = positioned.select((F.col("_pos") + 1).alias("_pos"),
                                 F.col("customer_id").alias("_prev_customer"),
                                 F.col("created_at").alias("_prev_at"))
    paired = positioned.join(previous, "_pos", "left")
    seconds = lambda a, b: (F.unix_micros(F.col(a).cast("timestamp"))
                            - F.unix_micros(F.col(b).cast("timestamp"))) / 1e6
    gap = F.when(F.col("_prev_customer") == F.col("customer_id"),
                 seconds("created_at", "_prev_at") / SECONDS_PER_DAY)
    per_customer = paired.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.avg(gap).alias("mean_gap_days"),
        F.max(gap).alias("longest_gap_days"))
    since = ((F.unix_micros(as_of.cast("timestamp"))
              - F.unix_micros(F.col("last_order_at").cast("timestamp"))) / 1e6 / SECONDS_PER_DAY)
    return per_customer.select(
        "customer_id", F.col("orders").cast("bigint"), "first_order_at", "last_order_at",
        "mean_gap_days", "longest_gap_days", since.alias("days_since_last"))


def customer_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative billable spend per customer by months since the first order, beside that of
    all customers who started in the same month.

    Orders become one row per customer and month before any window, so that none holds more
    rows than there are months."""
    monthly = (orders.filter(billable(F.col("status")) & F.col("created_at").isNotNull())
               .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.sum(F.coalesce("total_amount", F.lit(0))).alias("spend")))
    own = Window.partitionBy("customer_id")
    placed = (monthly.withColumn("cohort_month", F.min("month").over(own))
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .withColumn("cumulative_spend", F.sum("spend").over(own.orderBy("month"))))
    cohort = Window.partitionBy("cohort_month")
    cohorts = (placed.groupBy("cohort_month", "months_since")
               .agg(F.sum("spend").alias("_spend"), F.count(F.lit(1)).alias("_customers"))
               .select("cohort_month", "months_since",
                       F.max(F.when(F.col("months_since") == 0, F.col("_customers"))).over(cohort)
                       .alias("cohort_customers"),
                       F.sum("_spend").over(cohort.orderBy("months_since"))
                       .alias("cohort_cumulative_spend")))
    money = [F.col(c).cast("decimal(20,2)").alias(c) for c in ("spend", "cumulative_spend")]
    return placed.join(cohorts, ["cohort_month", "months_since"]).select(
        "customer_id", "cohort_month", "months_since", *money, "cohort_customers",
        F.col("cohort_cumulative_spend").cast("decimal(20,2)").alias("cohort_cumulative_spend"))
