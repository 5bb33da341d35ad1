"""Revenue figures: daily revenue over a look-back window and the one-row admin dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import billable

LOW_STOCK_THRESHOLD = 50
LOOK_BACK_DAYS = 7


def revenue_cutoff(as_of: dt.datetime, days: int = LOOK_BACK_DAYS,
                   midnight: bool = False) -> dt.datetime:
    """``as_of`` minus ``days``; with ``midnight`` the start of that date."""
    cut = as_of - dt.timedelta(days=days)
    if midnight:
        cut = dt.datetime(cut.year, cut.month, cut.day)
    return cut


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per calendar date of created_at over the given billable orders: revenue (NULL amounts
    skipped, 0 when all are NULL) and order count."""
    return (orders.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)")
                 .alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def daily_revenue(orders: DataFrame, as_of: dt.datetime, days: int = LOOK_BACK_DAYS,
                  midnight: bool = False) -> DataFrame:
    """Billable orders created at or after the cutoff (no upper bound), per date.  The
    cutoff is a literal, so the scan prunes row groups by created_at statistics."""
    cutoff = _ts_literal(revenue_cutoff(as_of, days, midnight))
    recent = orders.filter(billable(F.col("status")) & (F.col("created_at") >= cutoff))
    return daily_totals(recent.select("created_at", "total_amount"))


def dashboard(orders: DataFrame, customers: DataFrame, materials: DataFrame,
              as_of: dt.datetime) -> DataFrame:
    """One row of admin figures.  Each table is scanned once with conditional aggregates;
    the three one-row results are joined on a constant key."""
    is_billable = billable(F.col("status"))
    order_figures = orders.agg(
        F.count_if(is_billable).alias("total_orders"),
        F.coalesce(F.sum(F.when(is_billable, F.col("total_amount"))), F.lit(0))
        .cast("double").alias("revenue"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"))
    chart_rows = daily_revenue(orders, as_of, LOOK_BACK_DAYS, False)
    chart = chart_rows.agg(F.sort_array(F.collect_list(F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("orders").alias("orders")))).alias("chart"))
    customer_figures = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    material_figures = materials.agg(
        F.count_if(F.col("active") == 1).alias("total_materials"),
        F.count_if((F.col("active") == 1) & (F.col("stock") < LOW_STOCK_THRESHOLD))
        .alias("low_stock"))
    one = F.lit(1).alias("_one")
    row = (order_figures.select("*", one)
           .join(chart.select("*", one), "_one")
           .join(customer_figures.select("*", one), "_one")
           .join(material_figures.select("*", one), "_one"))
    return row.select(
        F.col("total_orders").cast("bigint"), "revenue",
        F.col("total_customers").cast("bigint"), F.col("total_materials").cast("bigint"),
        F.col("pending_orders").cast("bigint"), F.col("low_stock").cast("bigint"), "chart")
