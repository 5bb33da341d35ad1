"""Copying snapshot tables between the operational SQL database and Parquet.

Reads are split into parallel ranges of the ``id`` column (bounds taken from the table's own
min and max id, so every partition gets a similar id span); writes go back in batches over
the DataFrame's partitions.  The JDBC driver jar and URL come from the deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.sources.tables import table_schema

SNAPSHOTS = ("materials", "customers", "shop_orders", "order_items", "staff_users")


def read_jdbc_table(spark: SparkSession, url: str, table: str, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel id ranges, typed as the declared schema."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    df = spark.read.jdbc(url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=partitions, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in table_schema(table).fields])


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` with one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def copy_snapshots_in(spark: SparkSession, url: str, out_dir: str, partitions: int,
                      properties: dict | None = None) -> None:
    """Copy every snapshot table into ``out_dir``, which must not hold them yet."""
    for table in SNAPSHOTS:
        read_jdbc_table(spark, url, table, partitions, properties).write.parquet(f"{out_dir}/{table}.parquet")
