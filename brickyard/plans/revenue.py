"""Revenue jobs over shop_orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import revenue
from brickyard.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 12, 30, 12, 0, 0)


def daily_revenue(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = 7, midnight: bool = False) -> DataFrame:
    return revenue.daily_revenue(read_table(spark, data_dir, "shop_orders"), as_of, days,
                                 midnight)


def admin_dashboard(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return revenue.dashboard(read_table(spark, data_dir, "shop_orders"),
                             read_table(spark, data_dir, "customers"),
                             read_table(spark, data_dir, "materials"), as_of)
