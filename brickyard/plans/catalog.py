"""Catalog jobs over the materials table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from brickyard.operators import catalog
from brickyard.sources.publish import publish_tables
from brickyard.sources.tables import read_log, read_table

DEFAULT_SEARCH = "Sand"  # the storefront's sample search


def browse_catalog(spark: SparkSession, data_dir: str, category: str = "",
                   search: str = DEFAULT_SEARCH) -> DataFrame:
    return catalog.browse_catalog(read_table(spark, data_dir, "materials"), category, search)


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_categories(read_table(spark, data_dir, "materials"))


def inventory_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.inventory_listing(read_table(spark, data_dir, "materials"))


def low_stock_report(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return catalog.low_stock(read_table(spark, data_dir, "materials"), threshold)


def maintain_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log, publish the new materials table and return it."""
    changed = catalog.maintain_catalog(read_table(spark, data_dir, "materials"),
                                       read_log(spark, data_dir, "material_changes"))
    return publish_tables(spark, "catalog", {"materials": changed})["materials"]


def seed_catalog(spark: SparkSession, data_dir: str, seed: DataFrame, patches: DataFrame | None,
                 run_time: Column, force: bool = False) -> DataFrame:
    """Add missing starter materials, refresh pictures, publish the new table and return it."""
    seeded = catalog.seed_catalog(read_table(spark, data_dir, "materials"), seed, patches, run_time, force)
    return publish_tables(spark, "catalog-seed", {"materials": seeded})["materials"]
