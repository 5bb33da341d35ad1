"""Catalog upkeep kept current from the material change stream.

Each batch reads only the materials its changes name (the starting snapshot overlaid by
earlier batches' changes), continues ids above the largest so far (carried between
batches), and publishes only the rows it edited, hid or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.catalog import largest_id, maintain_catalog
from brickyard.sources.tables import SCHEMAS
from brickyard.streaming.common import StateTables, changes, overlay, run_snapshot_stream


def catalog_step(materials: DataFrame, root: str):
    def step(batch: DataFrame, state: StateTables | None, batch_id: int) -> StateTables:
        spark = batch.sparkSession
        base = largest_id(materials) if state is None else int(state["ids"].first()[0])
        named = (batch.select(F.col("material_id").alias("id"))
                 .filter(F.col("id").isNotNull()).distinct())
        touched = overlay(materials, changes(spark, root, "materials", batch_id), named)
        result = maintain_catalog(touched, batch, id_base=base)
        changed = result.exceptAll(touched)
        top = changed.agg(F.max("id")).first()[0]
        ids = spark.createDataFrame([(max(base, int(top or 0)),)], "material_id bigint")
        return {"materials": changed, "ids": ids}
    return step


def run_catalog_stream(spark: SparkSession, source: str, root: str, materials: DataFrame,
                       files_per_batch: int = 1):
    return run_snapshot_stream(spark, source, SCHEMAS["material_changes"], root, ["ids"],
                               catalog_step(materials, root), files_per_batch, changing=("materials",))


def current_materials(spark: SparkSession, root: str, materials: DataFrame) -> DataFrame:
    """The starting materials overlaid by every published batch's changed rows."""
    return overlay(materials, changes(spark, root, "materials"))
