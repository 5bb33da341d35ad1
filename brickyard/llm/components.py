"""Connected components of a link table.

Links are rewired in alternating passes: every vertex hands its larger neighbours to its
smallest neighbour, then everything it still points at.  The passes shrink each component to
a star around its smallest vertex in a logarithmic number of rounds, whatever its shape.
Each pass is a grouped minimum, which combines before the shuffle, and a join.  The minima are
written first, because Spark splits the links of a crowded vertex only in a join that aggregates
neither side.  No neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import discard, materialize_at


def _hand_to_smallest(links: DataFrame) -> tuple[DataFrame, str]:
    """The links after the pass and the folder of the minima they are read with."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_least"))
    smallest, path = materialize_at(smallest.select("high", F.least("high", "_least").alias("_least")), "smallest")
    return (both.filter("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("_least").alias("low")).distinct()), path


def _collapse(links: DataFrame) -> tuple[DataFrame, str]:
    """The links after the pass and the folder of the minima they are read with."""
    smallest, path = materialize_at(links.groupBy("high").agg(F.min("low").alias("_least")), "smallest")
    moved = (links.join(smallest, "high")
             .select(F.col("low").alias("high"), F.col("_least").alias("low")))
    return (moved.unionByName(smallest.withColumnRenamed("_least", "low"))
            .filter("high != low").distinct()), path


def _mark(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(id, component_id)`` for every linked vertex but the smallest of its
    component; ``component_id`` is that smallest vertex.

    Vertices absent from the result are their own component.  Repeated links, links in both
    directions and links of a vertex with itself change nothing; links with a null end are
    ignored.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"),
                         (F.col(a) != F.col(b)).alias("_apart"))
    current, path = materialize_at(pairs.filter("_apart").drop("_apart").distinct(), "links")
    mark = _mark(current)
    while mark[0]:
        handed, least_path = _hand_to_smallest(current)
        handed, handed_path = materialize_at(handed, "links")
        shrunk, next_path = _collapse(handed)
        shrunk, shrunk_path = materialize_at(shrunk, "links")
        before, mark = mark, _mark(shrunk)
        for done in (path, least_path, handed_path, next_path):
            discard(spark, done)
        current, path = shrunk, shrunk_path
        if mark == before:
            break
    return current.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
