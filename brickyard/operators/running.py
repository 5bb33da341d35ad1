"""Running sums per key that survive a hot key.

A plain ``sum().over(partitionBy(key).orderBy(seq))`` sends every row of a key to one task;
when one material carries a third of all lines that task holds a third of the data.  Here
the ``seq`` axis is cut into blocks of about equal row counts: block totals are aggregated
(map-side combined), a prefix over block totals gives each block's offset (one row per key and
block), and the window inside a block only spans that block.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_edges(df: DataFrame, order: str, blocks: int | None = None) -> list[float]:
    """Edges that cut ``order`` into ``blocks`` of about equal row counts, wherever its values
    lie.  The default is at least 256 blocks, and four per shuffle partition, so a hot key is
    cut finer on a larger cluster."""
    count = blocks or max(256, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    inner = df.approxQuantile(order, [i / count for i in range(1, max(2, count))], 0.25 / count)
    return [-math.inf, *sorted({0.0, *inner}), math.inf]


def _in_blocks(df: DataFrame, order: str, edges: list[float]) -> DataFrame:
    return Bucketizer(splits=edges, inputCol=order, outputCol="_block",
                      handleInvalid="keep").transform(df)


def exclusive_running_sums(df: DataFrame, key: str, order: str, values: dict[str, str],
                           edges: list[float] | None = None) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over earlier rows of the same
    ``key`` in ``order`` (strictly before; ``order`` must be unique within a key).
    ``edges`` are the ``block_edges`` of ``order`` when the caller already knows them."""
    with_block = _in_blocks(df, order, edges or block_edges(df, order))
    totals = with_block.groupBy(key, "_block").agg(
        *[F.sum(v).alias(f"_bt_{out}") for out, v in values.items()])
    before_block = Window.partitionBy(key).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_block", *[
        F.coalesce(F.sum(f"_bt_{out}").over(before_block), F.lit(0)).alias(f"_off_{out}")
        for out in values])
    inside = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = with_block.join(offsets, [key, "_block"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{out}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(out)
          for out, v in values.items()])


def carry_last(df: DataFrame, key: str, order: str, value: str, out: str,
               edges: list[float] | None = None) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the same ``key`` at or before each row in
    ``order`` (a forward fill), computed block-wise like the running sums above."""
    with_block = _in_blocks(df, order, edges or block_edges(df, order))
    last_in_block = with_block.groupBy(key, "_block").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_bl"))
    before_block = Window.partitionBy(key).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = last_in_block.select(key, "_block",
                                   F.last("_bl", ignorenulls=True).over(before_block)
                                   .alias("_carry"))
    inside = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    return (with_block.join(carried, [key, "_block"])
            .select(*df.columns, F.coalesce(F.last(value, ignorenulls=True).over(inside),
                                            F.col("_carry")).alias(out)))
