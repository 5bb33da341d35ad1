"""Delivery rounds: places are halved again and again until each part fits one lorry.

A part of many orders is split by Spark, which numbers them along the longer side of the part.  One
that fits a task is split to the end there.  Parts are named by the number of their first round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.ranking import with_position
from brickyard.session import materialize

TASK_ORDERS = 100_000  # orders of a part that one task splits


def _split_orders(part: pd.DataFrame, stops: int) -> pd.DataFrame:
    """Rounds of one part, by halving it until no piece has more than ``stops`` orders."""
    ids, sides = part["id"].to_numpy(), part[["lat", "lng"]].to_numpy()
    rounds, sizes = np.empty(len(part), np.int64), np.empty(len(part), np.int32)
    waiting = [(np.arange(len(part)), int(part["first"].iloc[0]))]
    while waiting:
        rows, first = waiting.pop()
        if len(rows) <= stops:
            rounds[rows], sizes[rows] = first, len(rows)
            continue
        spread = np.ptp(sides[rows], axis=0)
        rows = rows[np.lexsort((ids[rows], sides[rows, 0 if spread[0] >= spread[1] else 1]))]
        half = -(-len(rows) // stops) // 2
        waiting += [(rows[:half * stops], first), (rows[half * stops:], first + half)]
    return pd.DataFrame({"order_id": ids, "round": rounds, "round_orders": sizes})


def delivery_rounds(orders: DataFrame, stops: int = 20, task_orders: int = TASK_ORDERS) -> DataFrame:
    """(order_id, round, round_orders) of every confirmed order; both are NULL without coordinates.

    A part of more than ``stops`` orders is sorted along its longer side, by id where equal, and cut
    behind half the rounds it needs, rounded down.  So every round but the last is full."""
    confirmed = orders.filter(F.col("status") == "confirmed")
    # Whole numbers of the column's last decimal compare exactly.
    placed = confirmed.filter("lat is not null and lng is not null").select(
        "id", *[(F.col(c) * 10 ** 8).cast("bigint").alias(c) for c in ("lat", "lng")],
        F.lit(1).cast("bigint").alias("first"))
    parts = materialize(placed, "delivery-parts")
    small = parts.limit(0)
    while True:
        # One row per part of more than ``task_orders`` orders, so there are few, however many orders.
        sizes = parts.groupBy("first").agg(
            F.count(F.lit(1)).alias("_n"), (F.max("lat") - F.min("lat") >= F.max("lng") - F.min("lng")).alias("_by_lat"))
        large = materialize(sizes.filter(F.col("_n") > task_orders), "delivery-large")
        done = parts.join(F.broadcast(large), "first", "left_anti")
        small = small.unionByName(done)
        if large.isEmpty():
            break
        along = parts.join(F.broadcast(large), "first").withColumn(
            "_side", F.when(F.col("_by_lat"), F.col("lat")).otherwise(F.col("lng")))
        numbered = with_position(along, [F.col("first"), F.col("_side"), F.col("id")], name="_pos")
        starts = numbered.groupBy("first").agg(F.min("_pos").alias("_start"))
        half = F.floor(F.ceil(F.col("_n") / stops) / 2)
        behind = F.col("_pos") - F.col("_start") >= half * stops
        parts = materialize(numbered.join(F.broadcast(starts), "first").select(
            "id", "lat", "lng", (F.col("first") + F.when(behind, half).otherwise(0)).alias("first")), "delivery-parts")
    rounds = small.groupBy("first").applyInPandas(
        lambda part: _split_orders(part, stops), "order_id bigint, round bigint, round_orders int")
    unplaced = confirmed.filter("lat is null or lng is null").select(F.col("id").alias("order_id"))
    return rounds.unionByName(unplaced, allowMissingColumns=True)
