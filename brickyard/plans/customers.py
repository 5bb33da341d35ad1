"""Customer reports over customers and shop_orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators import customers as ops
from brickyard.operators.erasure import erase_inactive
from brickyard.session import materialize
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_report(read_table(spark, data_dir, "customers"),
                               read_table(spark, data_dir, "shop_orders"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_summary(read_table(spark, data_dir, "customers"),
                                read_table(spark, data_dir, "shop_orders"))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_profiles(read_table(spark, data_dir, "customers"),
                                 read_table(spark, data_dir, "shop_orders"),
                                 read_table(spark, data_dir, "order_items"))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_phones(read_table(spark, data_dir, "customers"))


def phone_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.phone_duplicate_customers(read_table(spark, data_dir, "customers"))


def customer_reorder_gaps(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = dt.datetime(2025, 12, 30, 12, 0, 0)) -> DataFrame:
    """Reorder rhythm per customer: orders, first and last order, mean and longest gap in
    days between consecutive billable orders, and days since the last one at ``as_of``."""
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return ops.customer_reorder_gaps(read_table(spark, data_dir, "shop_orders"), stamp)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend by months since the first order, to compare customer cohorts."""
    return ops.customer_lifetime_value(read_table(spark, data_dir, "customers"),
                                       read_table(spark, data_dir, "shop_orders"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers recorded under spellings of one phone, publish them with the orders that now
    carry their ids, and return each person with the number of orders."""
    persons, orders = ops.merge_duplicates(read_table(spark, data_dir, "customers"),
                                           read_table(spark, data_dir, "shop_orders"))
    written = publish_tables(spark, "merge", {"customers": persons, "shop_orders": orders})
    placed = (written["shop_orders"].filter("customer_id is not null").groupBy(F.col("customer_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return persons.join(placed, "id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def erase_inactive_customers(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 12, 31),
                             months: int = 12) -> DataFrame:
    """Erase the personal data of people inactive for ``months``, publish the four tables that held it
    together, and return each record removed or blanked."""
    cutoff = F.add_months(F.lit(as_of.date()), -months).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(as_of.hour), F.lit(as_of.minute), F.lit(as_of.second))
    found = erase_inactive(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"),
                           read_log(spark, data_dir, "profile_edits"), read_log(spark, data_dir, "order_lookups"), cutoff)
    erased = materialize(found.erased, "erased")
    publish_tables(spark, "erasure", found.tables)
    return erased
