"""JSON export of orders with their nested lines, and the schema upgrade of older order
files that lack the payment method column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.text import timestamp_text
from brickyard.sources.tables import table_schema

ORDER_FIELDS = ["id", "order_number", "customer_id", "customer_name", "customer_phone",
                "delivery_address", "lat", "lng", "total_amount", "payment_method", "status",
                "notes", "created_at", "updated_at"]
DEFAULT_PAYMENT_METHOD = "cod"


def order_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(id, json): one JSON object per order with every column (NULL as null), times as
    text, and ``items`` - its lines {id, material_id, name, qty, unit, price} in id order."""
    lines = items.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("id"), F.col("material_id"), F.col("material_name").alias("name"),
        F.col("quantity").alias("qty"), F.col("unit"), F.col("price")))).alias("items"))
    empty = F.array().cast("array<struct<id:bigint,material_id:bigint,name:string,qty:int,"
                           "unit:string,price:decimal(10,2)>>")
    joined = orders.join(lines, orders["id"] == lines["order_id"], "left")
    doc = F.struct(*[timestamp_text(F.col(c)).alias(c) if c in ("created_at", "updated_at")
                     else F.col(c) for c in ORDER_FIELDS],
                   F.coalesce(F.col("items"), empty).alias("items"))
    return joined.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def export_orders_json(orders: DataFrame, items: DataFrame, path: str) -> None:
    """Write one JSON document per line into ``path``, a folder that must not exist yet.

    The files are compressed: the column names, repeated in every document, are most of the text."""
    order_documents(orders, items).select(F.col("json").alias("value")).write.text(path, compression="gzip")


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """(id, json) of an export folder."""
    docs = spark.read.text(path)
    return docs.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                       F.col("value").alias("json"))


def upgrade_orders(frame: DataFrame) -> DataFrame:
    """Bring one orders input to the current schema: a missing payment method column reads
    'cod'; present values (NULL included) stay; every column takes its current type."""
    current = {f.name: f.dataType for f in table_schema("shop_orders").fields}
    if "payment_method" not in frame.columns:
        frame = frame.withColumn("payment_method", F.lit(DEFAULT_PAYMENT_METHOD))
    return frame.select(*[F.col(c).cast(t).alias(c) for c, t in current.items()])


def upgrade_order_files(spark: SparkSession, paths: list[str], out_path: str) -> DataFrame:
    """Read order files written under older and current schemas, upgrade each, and write
    one table in the current schema to ``out_path``, a folder that must not exist yet."""
    frames = [upgrade_orders(spark.read.parquet(p)) for p in paths]
    table = frames[0]
    for f in frames[1:]:
        table = table.unionByName(f)
    table.write.parquet(out_path)
    return spark.read.parquet(out_path)
