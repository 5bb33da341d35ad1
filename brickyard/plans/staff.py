"""Staff jobs over staff_users and staff_events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import staff as ops
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table


def maintain_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staff log, publish the new staff table and return it."""
    changed = ops.maintain_staff(read_table(spark, data_dir, "staff_users"),
                                 read_log(spark, data_dir, "staff_events"))
    return publish_tables(spark, "staff", {"staff_users": changed})["staff_users"]


def staff_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.staff_queue(read_table(spark, data_dir, "staff_users"))
