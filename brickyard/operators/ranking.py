"""Ordering operators that stay distributed.

``with_position`` numbers rows in a total order without funnelling the table through one
task: rows are range-partitioned on the sort key, sorted inside each partition, and each
partition's offset comes from a per-partition row count (one row per partition, so its size
is bounded by the partition count, not the data).

``top_n_per_key`` keeps the newest N rows per key with a ranking window.  Spark plans the
``row_number() <= n`` filter as a partial group limit before the shuffle, so even a key that
holds a third of the table ships at most N rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.session import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based bigint position column in the total order ``order``.

    ``order`` must end in a unique key so the order is total and a recomputed partition
    produces the same numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Row counts and rows must come from the same partitioning, whose bounds Spark samples from
    # the input, so the tagged rows are written once to the shared folder and both read them.
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)), "positions")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row") + 1)
            .drop("_part", "_row", "_offset"))


def report_pos() -> Column:
    """The position as the int that reports show."""
    return F.col("pos").cast("int").alias("pos")


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` in ``order`` and number them 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def newest_first(created_at: str = "created_at", key: str = "id") -> list[Column]:
    """Newest first: creation time descending with NULL first, then id descending."""
    return [F.col(created_at).desc_nulls_first(), F.col(key).desc()]
