"""Customer profile edits: validation, the new customers table and the orders that carry
the customer's contact details.

Edits are decided in ``seq`` order, first failing check wins:
  'id_required'     - customer_id NULL or 0;
  'required_fields' - name, phone or address empty after trimming (NULL reads as empty);
  'not_found'       - no customer has that id;
  'constraint'      - name or email over 100 characters, phone over 15;
  'phone_in_use'    - the phone is stored for another customer at the start, or was claimed
                      earlier in the run by an accepted edit of another customer.

A phone's claim is permanent within a run, so among the otherwise valid edits naming one
phone the earliest decides the claimant, and only that customer's edits of the phone pass.
That makes every decision a grouped aggregate - no edit-by-edit loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import trim_ws

NAME_MAX, EMAIL_MAX, PHONE_MAX = 100, 100, 15
FIELDS = ("name", "phone", "email", "address")


def decide_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """(seq, ts, customer_id, accepted, reason, name, phone, email, address) per edit, values
    trimmed with NULL read as empty."""
    cleaned = edits.select("seq", "ts", "customer_id",
                           *[F.coalesce(trim_ws(F.col(c)), F.lit("")).alias(c) for c in FIELDS])
    known = customers.select(F.col("id").alias("_cid"))
    with_known = cleaned.join(known, cleaned["customer_id"] == known["_cid"], "left")
    holders = customers.groupBy(F.col("phone").alias("_held")).agg(
        F.min("id").alias("_first_holder"), F.max("id").alias("_last_holder"))
    held = with_known.join(holders, with_known["phone"] == holders["_held"], "left")
    held_by_other = F.coalesce(
        (F.col("_first_holder") != F.col("customer_id"))
        | (F.col("_last_holder") != F.col("customer_id")), F.lit(False))
    early = (F.when(F.col("customer_id").isNull() | (F.col("customer_id") == 0),
                    F.lit("id_required"))
             .when((F.col("name") == "") | (F.col("phone") == "") | (F.col("address") == ""),
                   F.lit("required_fields"))
             .when(F.col("_cid").isNull(), F.lit("not_found"))
             .when((F.length("name") > NAME_MAX) | (F.length("email") > EMAIL_MAX)
                   | (F.length("phone") > PHONE_MAX), F.lit("constraint"))
             .when(held_by_other, F.lit("phone_in_use")))
    staged = held.withColumn("_early", early)
    claims = (staged.filter(F.col("_early").isNull())
              .groupBy(F.col("phone").alias("_claimed"))
              .agg(F.min_by("customer_id", "seq").alias("_claimant")))
    decided = staged.join(claims, staged["phone"] == claims["_claimed"], "left")
    reason = F.coalesce(F.col("_early"), F.when(F.col("_claimant") != F.col("customer_id"),
                                                F.lit("phone_in_use")))
    return decided.select("seq", "ts", "customer_id", reason.isNull().alias("accepted"),
                          reason.alias("reason"), *FIELDS)


def last_accepted(decisions: DataFrame) -> DataFrame:
    """Per edited customer, the values of its last accepted edit and that edit's ts."""
    return (decisions.filter(F.col("accepted"))
            .groupBy("customer_id")
            .agg(F.max_by(F.struct(*FIELDS, "ts"), "seq").alias("_last"))
            .select("customer_id", *[F.col(f"_last.{c}").alias(c) for c in FIELDS],
                    F.col("_last.ts").alias("ts")))


def apply_profile_edits(customers: DataFrame, decisions: DataFrame) -> DataFrame:
    latest = last_accepted(decisions).select(
        "customer_id", *[F.col(c).alias(f"_{c}") for c in FIELDS])
    joined = customers.join(latest, customers["id"] == latest["customer_id"], "left")
    hit = F.col("customer_id").isNotNull()
    return joined.select(
        "id", *[F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in FIELDS],
        *[c for c in customers.columns if c not in ("id",) + FIELDS])


def cascade_to_orders(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Orders of edited customers take the final name, phone and address and the ts of the
    last accepted edit; coordinates and everything else stay."""
    latest = last_accepted(decisions).select(
        F.col("customer_id").alias("_cid"), F.col("name").alias("_name"),
        F.col("phone").alias("_phone"), F.col("address").alias("_address"),
        F.col("ts").alias("_ts"))
    joined = orders.join(latest, orders["customer_id"] == latest["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    replaced = {"customer_name": "_name", "customer_phone": "_phone",
                "delivery_address": "_address", "updated_at": "_ts"}
    return joined.select(*[
        (F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced
         else F.col(c)) for c in orders.columns])
