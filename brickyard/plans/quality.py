"""Data-quality jobs over the snapshot tables and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators import quality as ops
from brickyard.session import new_run_dir
from brickyard.sources.tables import read_log, read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in ops.TABLES}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.constraint_violations(_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_keys(_tables(spark, data_dir))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = {t: read_log(spark, data_dir, t)
            for t in ("order_events", "profile_edits", "material_changes", "staff_events")}
    return ops.find_orphans(_tables(spark, data_dir), logs)


def contact_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.contact_email_check(read_table(spark, data_dir, "customers"),
                                   read_table(spark, data_dir, "staff_users"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report, write it as a table and return what was written."""
    path = new_run_dir(spark, "data-quality")
    ops.data_quality_report(_tables(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
