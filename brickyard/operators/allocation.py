"""Exact all-or-nothing stock allocation in arrival order.

Requests are decided one at a time in ``seq`` order: a request is accepted when every
material it names exists with known stock and the stock left after all earlier *accepted*
requests covers the request's total quantity of that material.  A rejected request takes
nothing, so later requests may still fit - which is why a plain running sum (counting
demand of rejected requests too) is wrong.

A material whose whole demand fits its stock refuses nobody, so only the lines of the others, the
scarce ones, take part in the search; the rest follow their request.

The serial process is computed in rounds over the lines still open.  Every open line carries
``free``, the stock that earlier accepted requests leave it.  A request is rejected when it
asks for more than ``free`` of any material, and accepted when all its lines fit even if every
open request before it is accepted.  What a round accepts is taken from the ``free`` of later
lines in the next one; decided lines are then left behind.  The earliest open request has no
open one before it, so each round decides at least that request, and the result equals the
serial one exactly.  Requests that each wait for the one before cost a round per link.

Each round is written to the shared folder, which cuts lineage and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.running import block_edges, exclusive_running_sums
from brickyard.session import materialize, materialize_at


@dataclass
class Allocation:
    decisions: DataFrame  # seq, accepted
    lines: DataFrame      # seq, material_id, qty, accepted  (one row per request and material)
    materials: DataFrame  # the materials table with stock reduced by accepted demand
    rounds: int


def demand_lines(requests: DataFrame) -> DataFrame:
    """(seq, material_id, qty): each request's total quantity per material; lines naming
    the same material add up."""
    lines = requests.select("seq", F.explode("items").alias("i")).select(
        "seq", F.col("i.id").alias("material_id"), F.col("i.qty").cast("bigint").alias("qty"))
    return lines.groupBy("seq", "material_id").agg(F.sum("qty").alias("qty"))


def _next_round(lines: DataFrame, edges: list[float]) -> DataFrame:
    """The open lines of ``lines``, with what the last round accepted taken from their ``free``
    and ``accepted`` set where that decides their request."""
    sums = exclusive_running_sums(
        lines.withColumn("_new", F.when(F.col("accepted"), F.col("qty")).otherwise(F.lit(0))),
        key="material_id", order="seq", values={"_taken": "_new", "_before": "qty"}, edges=edges)
    still_open = sums.filter(F.col("accepted").isNull()).select(
        "seq", "material_id", "qty", (F.col("free") - F.col("_taken")).alias("free"),
        (F.col("_before") - F.col("_taken")).alias("_waiting"))
    request = Window.partitionBy("seq")
    fits = F.bool_and(F.col("_waiting") + F.col("qty") <= F.col("free")).over(request)
    fails = F.bool_or(F.col("qty") > F.col("free")).over(request)
    return still_open.select("seq", "material_id", "qty", "free",
                             F.when(fits, F.lit(True)).when(fails, F.lit(False)).alias("accepted"))


def allocate_stock(materials: DataFrame, lines: DataFrame) -> Allocation:
    """Decide every request in ``lines`` (seq, material_id, qty) against ``materials``.

    Requests naming an unknown material or one with NULL stock are rejected up front.
    """
    demand = lines.groupBy("material_id").agg(F.sum("qty").alias("_asked"))
    # Written first, so that the lines of a material in high demand can be split over tasks.
    stock = materialize(
        materials.select(F.col("id").alias("material_id"), F.col("stock").cast("bigint").alias("free"))
        .join(demand, "material_id")
        .select("material_id", "free", (F.col("_asked") > F.col("free")).alias("scarce")), "allocation-stock")
    request = Window.partitionBy("seq")
    first, path = materialize_at(
        lines.join(stock, "material_id", "left").select(
            "seq", "material_id", "qty", "free", "scarce",
            F.when(F.bool_or(F.col("free").isNull()).over(request), F.lit(False))
            .when(~F.bool_or("scarce").over(request), F.lit(True)).alias("accepted")),
        "allocation")
    open_lines = first.filter(F.col("accepted").isNull())
    state = open_lines.filter("scarce").drop("scarce")
    paths, undecided = [path], F.count_if(F.col("accepted").isNull())
    edges = block_edges(state, "seq")
    left = state.agg(undecided).first()[0]
    while left:
        # Rejected lines take nothing; those accepted earlier are already taken from ``free``.
        going_on = state.filter(F.coalesce("accepted", F.lit(True)))
        state, path = materialize_at(_next_round(going_on, edges), "allocation")
        paths.append(path)
        before, left = left, state.agg(undecided).first()[0]
        if left == before:
            raise RuntimeError(f"stock allocation is stuck with {left} undecided lines")
    # Every scarce line is decided in one round only, and no later one writes it again.
    decided = (lines.sparkSession.read.parquet(*paths).filter(F.col("accepted").isNotNull())
               .select("seq", "material_id", "qty", "accepted"))
    decisions = decided.groupBy("seq").agg(F.bool_and("accepted").alias("accepted"))
    followers = open_lines.filter("not scarce").select("seq", "material_id", "qty")
    decided = decided.unionByName(followers.join(decisions, "seq"))
    taken = (decided.filter(F.col("accepted"))
             .groupBy("material_id").agg(F.sum("qty").alias("_taken")))
    new_materials = (materials.join(taken, materials["id"] == taken["material_id"], "left")
                     .withColumn("stock", F.when(F.col("_taken").isNull(), F.col("stock"))
                                 .otherwise((F.col("stock") - F.col("_taken")).cast("int")))
                     .select(*materials.columns))
    return Allocation(decisions, decided, new_materials, len(paths) - 1)


def low_stock_crossings(materials: DataFrame, lines: DataFrame, threshold: int) -> DataFrame:
    """(material_id, name, seq, stock_before, stock_after) of the accepted line that takes a listed
    material's stock below ``threshold``.  ``materials`` hold the stock before all ``lines``."""
    taken = exclusive_running_sums(lines.filter("accepted"), key="material_id", order="seq", values={"_taken": "qty"})
    listed = materials.filter("active = 1").select(F.col("id").alias("material_id"), "name", "stock")
    before = F.col("stock") - F.col("_taken")
    return (taken.join(listed, "material_id").select(
        "material_id", "name", "seq", before.cast("int").alias("stock_before"),
        (before - F.col("qty")).cast("int").alias("stock_after"))
        .filter((F.col("stock_before") >= threshold) & (F.col("stock_after") < threshold)))
