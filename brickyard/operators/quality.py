"""Data-quality checks over the snapshot tables: declared NOT NULL and length rules,
duplicate unique keys, orphan foreign keys and malformed contact emails, plus one summary
report with a count per check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.sources.callbacks import CALLBACK_KINDS

# Declared NOT NULL columns per table.
NOT_NULL = {
    "materials": ["name", "price"],
    "customers": ["name", "phone"],
    "shop_orders": ["order_number"],
    "order_items": ["order_id", "quantity"],
    "staff_users": ["email"],
}
# Declared text limits (characters) per table and column.
MAX_LENGTH = {
    "materials": {"name": 100, "category": 50, "unit": 20},
    "customers": {"name": 100, "phone": 15, "email": 100},
    "shop_orders": {"customer_name": 100, "customer_phone": 15, "payment_method": 30,
                    "status": 20},
    "order_items": {"material_name": 100, "unit": 20},
    "staff_users": {"email": 120},
}
# Declared unique keys.
UNIQUE = {
    "materials": ["id"],
    "customers": ["id", "phone"],
    "shop_orders": ["id", "order_number"],
    "order_items": ["id"],
    "staff_users": ["id", "email"],
}
TABLES = list(NOT_NULL)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, column, rule) broken, with the value's length."""
    parts = []
    for table in TABLES:
        df = tables[table]
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                      F.lit("not_null").alias("rule"),
                                                      F.lit(None).cast("int").alias("length")))
                  for c in NOT_NULL[table]]
        checks += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                    F.lit("too_long").alias("rule"),
                                                    F.length(c).alias("length")))
                   for c, n in MAX_LENGTH[table].items()]
        broken = df.select(F.col("id"), F.explode(F.filter(F.array(*checks),
                                                           lambda x: x.isNotNull())).alias("v"))
        parts.append(broken.select(F.lit(table).alias("table_name"), "id",
                                   "v.column_name", "v.rule", "v.length"))
    return _union(parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of declared unique keys that occur in two or more rows, with the count."""
    parts = []
    for table, cols in UNIQUE.items():
        for c in cols:
            parts.append(tables[table].filter(F.col(c).isNotNull())
                         .groupBy(F.col(c).cast("string").alias("value")).count()
                         .filter(F.col("count") > 1)
                         .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                 "value", F.col("count").alias("occurrences")))
    return _union(parts)


def _orphans(child: DataFrame, child_name: str, key: str, row_id: str, parent: DataFrame,
             parent_key: str) -> DataFrame:
    keys = child.filter(F.col(key).isNotNull()).select(F.col(row_id).alias("row_id"),
                                                       F.col(key).alias("_k"))
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull())
    return keys.join(parents, "_k", "left_anti").select(
        F.lit(child_name).alias("child"), "row_id", F.col("_k").cast("string").alias("key_value"))


def find_orphans(tables: dict[str, DataFrame], logs: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key has no parent, snapshot foreign keys and change logs
    (log rows identified by seq, one per distinct seq)."""
    t, g = tables, logs
    ev = g["order_events"]
    mc = g["material_changes"]
    se = g["staff_events"]
    return _union([
        _orphans(t["shop_orders"], "shop_orders.customer_id", "customer_id", "id",
                 t["customers"], "id"),
        _orphans(t["order_items"], "order_items.order_id", "order_id", "id",
                 t["shop_orders"], "id"),
        _orphans(t["order_items"], "order_items.material_id", "material_id", "id",
                 t["materials"], "id"),
        _orphans(ev.filter(F.col("kind") == "status"), "order_events.order_id", "order_id",
                 "seq", t["shop_orders"], "id"),
        _orphans(ev.filter(F.col("kind").isin(*CALLBACK_KINDS)), "order_events.order_number",
                 "order_number", "seq", t["shop_orders"], "order_number"),
        _orphans(g["profile_edits"], "profile_edits.customer_id", "customer_id", "seq",
                 t["customers"], "id"),
        _orphans(mc.filter(F.col("action").isin("edit", "hide")), "material_changes.material_id",
                 "material_id", "seq", t["materials"], "id"),
        _orphans(se.filter(F.col("kind").isin("approve", "revoke", "delete")),
                 "staff_events.staff_id", "staff_id", "seq", t["staff_users"], "id"),
    ])


def bad_email(email) -> F.Column:
    """Non-empty email lacking '@' or '.' anywhere (NULL and empty are not flagged)."""
    return (email.isNotNull() & (email != "")
            & (~email.contains("@") | ~email.contains(".")))


def contact_email_check(customers: DataFrame, staff: DataFrame) -> DataFrame:
    return (customers.filter(bad_email(F.col("email")))
            .select(F.lit("customers").alias("source"), "id", "email")
            .unionByName(staff.filter(bad_email(F.col("email")))
                         .select(F.lit("staff_users").alias("source"), "id", "email")))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count, zero counts included.  Each table is
    scanned once for its NOT NULL, length and email checks (conditional counts)."""
    parts = []
    for table in TABLES:
        df = tables[table]
        checks = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL[table]]
        checks += [(c, "too_long", F.length(c) > n) for c, n in MAX_LENGTH[table].items()]
        if table in ("customers", "staff_users"):
            checks.append(("email", "bad_email", bad_email(F.col("email"))))
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                          for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (col, rule, _) in enumerate(checks)])).alias("r")).select("r.*")
        parts.append(stacked)
        for c in UNIQUE[table]:
            counted = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
                       .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))),
                                       F.lit(0)).cast("bigint").alias("violations")))
            parts.append(counted.select(F.lit(table).alias("table_name"),
                                        F.lit(c).alias("column_name"),
                                        F.lit("duplicate").alias("rule"), "violations"))
    fks = [("shop_orders", "customer_id", "customers", "id"),
           ("order_items", "order_id", "shop_orders", "id"),
           ("order_items", "material_id", "materials", "id")]
    for child, key, parent, pkey in fks:
        orphan = _orphans(tables[child], f"{child}.{key}", key, "id", tables[parent], pkey)
        parts.append(orphan.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit(key).alias("column_name"),
            F.lit("orphan").alias("rule"), "violations"))
    return _union(parts)
