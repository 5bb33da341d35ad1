"""Erasure of the personal data of people who have not been active for long."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.phones import shared_dial
from brickyard.operators.customers import merge_duplicates, seeking_side, sought_side
from brickyard.session import materialize

#: What an order says about its customer.
PERSONAL = ("customer_id", "customer_name", "customer_phone", "delivery_address", "lat", "lng", "notes")


@dataclass
class Erasure:
    erased: DataFrame             # table_name, id, last_active
    tables: dict[str, DataFrame]  # the four tables without the erased data


def erase_inactive(customers: DataFrame, orders: DataFrame, edits: DataFrame, lookups: DataFrame,
                   cutoff: Column) -> Erasure:
    """Erase everyone whose last activity is before ``cutoff``, or has no time at all.

    Persons and their orders are those of ``merge_duplicates``; an order that goes to nobody stands
    for itself.  Profile edits belong to their customer's person, tracking lookups to the person
    whose number was typed.  Customers, edits and lookups are removed.  Orders stay for the sales
    figures, with all that is personal set to NULL.  A replayed log row counts once."""
    persons, routed = merge_duplicates(customers, orders)
    every_id = F.explode(F.concat(F.array("id"), "merged_ids"))
    of_customer = materialize(persons.select(F.col("id").alias("person"), every_id.alias("customer_id")), "erasure-ids")
    of_dial = persons.select(F.col("id").alias("person"), shared_dial("phone").alias("_dial")).filter("_dial is not null")
    known = persons.select(F.col("id").alias("person"), F.col("id").alias("customer_id"), sought_side())

    def of(table: str, key: str, at: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col(at).alias("_at"), "person")

    placed = (routed.withColumn("_side", seeking_side(F.col("customer_id").isNotNull()))
              .join(known, ["customer_id", "_side"], "left"))
    looked_up = lookups.withColumn("_dial", shared_dial("phone")).filter("_dial is not null").join(of_dial, "_dial")
    records = materialize(
        of("customers", "id", "created_at", customers.withColumn("customer_id", F.col("id")).join(of_customer, "customer_id"))
        .unionByName(of("shop_orders", "id", "created_at", placed))
        .unionByName(of("profile_edits", "seq", "ts", edits.join(of_customer, "customer_id")).distinct())
        .unionByName(of("order_lookups", "seq", "ts", looked_up).distinct()), "erasure-records")
    # Activity is added up before persons meet their records, so a busy one is no hot group.
    active = materialize(records.filter("person is not null").groupBy("person").agg(F.max("_at").alias("last_active")),
                         "erasure-activity")
    inactive = F.col("last_active").isNull() | (F.col("last_active") < cutoff)
    alone = records.filter("person is null").select("table_name", "id", F.col("_at").alias("last_active"))
    gone = materialize(records.join(active.filter(inactive), "person").select("table_name", "id", "last_active")
                       .unionByName(alone.filter(inactive)), "erasure-gone")

    def ids(table: str, key: str) -> DataFrame:
        return gone.filter(F.col("table_name") == table).select(F.col("id").alias(key), F.lit(True).alias("_gone"))

    marked = orders.join(ids("shop_orders", "id"), "id", "left")
    blanked = marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                              for c in orders.columns])
    blank = orders.filter(F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNull()).select(
        F.lit("shop_orders").alias("table_name"), "id")
    return Erasure(gone.join(blank, ["table_name", "id"], "left_anti"), {
        "customers": customers.join(ids("customers", "id"), "id", "left_anti").select(*customers.columns),
        "shop_orders": blanked,
        "profile_edits": edits.join(ids("profile_edits", "seq"), "seq", "left_anti").select(*edits.columns),
        "order_lookups": lookups.join(ids("order_lookups", "seq"), "seq", "left_anti").select(*lookups.columns)})
