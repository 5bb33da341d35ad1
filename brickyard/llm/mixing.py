"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words and each of its documents the same fractional number of
copies.  Rounding keeps the words of a source together: two documents with a fraction left
exchange words at random, without changing their sum or either's expectation, until one of
them is taken or left whole.  Documents of about one size meet first, so a source ends within
about one small document of its target.

A source is dealt over blocks that are rounded side by side; each leaves at most one
fractional document.  These are rounded again by groups of blocks, up a tree whose depth is
the logarithm of the number of blocks.  What the last document, taken or left whole, puts a
source off its target goes back to the blocks, where whole smaller documents change to make up
for it.  Blocks, order and random draws depend on the data
alone, so that a rerun takes the same documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.frames import WORD, unused
from brickyard.operators.ranking import with_position
from brickyard.session import materialize

FAN_IN = 64


def round_fractions(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray, last: bool) -> np.ndarray:
    """Move words between documents until each has 0 or all of its ``sizes``.

    ``parts`` are the words each one starts with; their sum stays.  One document may keep a
    fraction, unless this is the ``last`` group, where it is rounded by chance as well.
    """
    parts, sizes = parts.astype(float).tolist(), sizes.tolist()
    held = None
    for i, chance in enumerate(draws.tolist()):
        if not 0 < parts[i] < sizes[i]:
            continue
        if held is None:
            held = i
            continue
        up = min(sizes[held] - parts[held], parts[i])
        down = min(parts[held], sizes[i] - parts[i])
        move = up if chance * (up + down) < down else -down
        parts[held] += move
        parts[i] -= move
        # Whatever reached an end has it exactly; at least one of the two did.
        for j in (held, i):
            if parts[j] < 1e-6 or parts[j] > sizes[j] - 1e-6:
                parts[j] = 0.0 if parts[j] * 2 < sizes[j] else float(sizes[j])
        held = next((j for j in (held, i) if 0 < parts[j] < sizes[j]), None)
    if last and held is not None:
        parts[held] = float(sizes[held]) if draws[held] * sizes[held] < parts[held] else 0.0
    return np.array(parts)


def make_up(items: DataFrame, targets: DataFrame, blocks: Column) -> DataFrame:
    """``items``, all whole, with documents changed so that every source meets its target.

    Only documents no larger than the difference change.  Blocks take it up in turn, each as
    much as its documents can, so at most one block per source is left with a remainder.
    """
    of = targets.select(F.col("source").alias("of"), "target", "documents")
    items = items.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", _group("block", blocks))
    taken = F.sum(F.col("whole") * F.col("size") + F.col("part"))
    off = items.groupBy("of").agg((taken - F.first("target")).alias("off"))
    items = materialize(items.drop("of").join(off, F.col("source").eqNullSafe(F.col("of")))
                        .select("id", "source", "size", "whole", "part", "block", "off"), "off-target")
    fits = (F.col("size") <= F.abs("off")) & ((F.col("part") > 0) == (F.col("off") > 0))
    room = items.groupBy("source", "block", "off").agg(F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("room"))
    before = F.sum("room").over(Window.partitionBy("source").orderBy("block")) - F.col("room")
    due = F.signum("off") * F.greatest(F.lit(0.0), F.least(F.col("room"), F.abs("off") - before))
    dues = room.select(F.col("source").alias("of"), F.col("block").alias("at"), due.alias("due"))
    items = items.join(dues, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")

    def change(group: pa.Table) -> pa.Table:
        ids, sizes = group.column("id").fill_null(-1).to_numpy(), group.column("size").to_numpy()
        parts, over = group.column("part").to_numpy().copy(), group.column("due")[0].as_py()
        most = abs(group.column("off")[0].as_py())
        for i in np.lexsort((ids, -sizes)).tolist() if over else ():
            step = -sizes[i] if parts[i] > 0 else sizes[i]
            if sizes[i] <= most and abs(over + step) < abs(over):
                parts[i], over = parts[i] + step, over + step
        group = group.set_column(group.schema.get_field_index("part"), "part", pa.array(parts))
        return group.select(["id", "source", "size", "whole", "part"])

    return items.groupBy("source", "block").applyInArrow(
        change, "id bigint, source string, size bigint, whole int, part double")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target, documents`` from rows ``(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn.  They share ``share``
    times all words by weight; a target stops at ``most`` times its source's size, and what
    is over is shared anew among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])[((F.col("place") - 1) % len(weights)).cast("int")]
    placed = materialize(placed.withColumn("weight", turn), "sources")
    limit = F.col("source_size") * most
    total = (placed.agg(F.sum("source_size")).first()[0] or 0) * share
    unit, full = 0.0, -1
    while True:
        over = F.col("weight") * unit > limit
        row = placed.agg(F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
                         F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if row[2] == full or not row[1]:
            break
        unit, full = (total - row[0]) / row[1], row[2]
    return placed.select("source", "source_size", "documents",
                         F.least(limit.cast("double"), F.col("weight") * unit).alias("target"))


def _group(name: str, count: Column) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(name)), count)


def copies_to_take(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   block_rows: int = 4096, seed: int = 11) -> DataFrame:
    """How often to take each document: ``id, source, size, source_size, target, copies``.

    ``size`` counts the words of the text, 0 for a null one.  No document is taken more than
    ``ceil(most)`` times.  Rows that share id and source, null ones too, are decided as one
    and each gets that answer.  Documents without words are not taken.  An empty table gives
    no rows.
    """
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"),
                            F.col(source_col).cast("string").alias("source"),
                            F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)),
                                       F.lit(0)).cast("bigint").alias("size"))
    rows = materialize(rows, "sizes")
    targets = materialize(source_targets(rows, weights, share, most), "targets")
    items = rows.groupBy("id", "source").agg(F.sum("size").alias("size"))
    exact = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    blocks = F.ceil(F.col("documents") / block_rows)
    items = (items.join(targets.withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of")))
             .withColumn("whole", F.floor(exact).cast("int"))
             .withColumn("part", (exact - F.floor(exact)) * F.col("size"))
             .withColumn("block", _group("block", blocks).cast("bigint"))
             .select("id", "source", "size", "whole", "part", "block"))
    columns = "id bigint, source string, size bigint, whole int, part double, block bigint"

    def rounded(last: bool, level: int):
        def apply(group: pa.Table) -> pa.Table:
            ids, sizes = group.column("id").fill_null(-1).to_numpy(), group.column("size").to_numpy()
            order = np.lexsort((ids, -sizes))
            group, sizes = group.take(pa.array(order)), sizes[order]
            name = (group.column("source")[0].as_py() or "").encode()
            draws = np.random.default_rng([seed, level, group.column("block")[0].as_py(), *name])
            parts = round_fractions(sizes, group.column("part").to_numpy(), draws.random(len(sizes)), last)
            return group.set_column(group.schema.get_field_index("part"), "part", pa.array(parts))
        return apply

    most_blocks = math.ceil((targets.agg(F.max("documents")).first()[0] or 0) / block_rows)
    done, level = None, 0
    while True:
        last = most_blocks <= 1
        items = materialize(items.groupBy("source", "block").applyInArrow(rounded(last, level), columns),
                            "rounded")
        whole = (F.col("part") <= 0) | (F.col("part") >= F.col("size"))
        settled = items.filter(whole)
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        items = items.filter(~whole).withColumn("block", F.floor(F.col("block") / FAN_IN))
        most_blocks, level = math.ceil(most_blocks / FAN_IN), level + 1
    done = materialize(make_up(done, targets, blocks), "made-up")
    taken = (F.col("whole") + (F.col("part") > 0).cast("int")) * (F.col("size") > 0).cast("int")
    done = done.select(F.col("id").alias("id_"), F.col("source").alias("source_"), taken.alias("copies"))
    out = rows.join(done, rows["id"].eqNullSafe(done["id_"]) & rows["source"].eqNullSafe(done["source_"]))
    out = out.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return out.select("id", "source", "size", "source_size", "target", "copies")


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``documents`` with every row repeated as often as ``copies_to_take`` says."""
    plan = copies_to_take(documents, weights, share, most, id_col, text_col, source_col)
    own, source, copies = (unused(documents, x) for x in ("_own_id", "_own_source", "_copies"))
    plan = materialize(plan.filter("copies > 0").select(
        F.col("id").alias(own), F.col("source").alias(source), F.col("copies").alias(copies)).distinct(), "mix")
    # The plan has a row per document, so it is merged and never broadcast, at any size.
    taken = documents.join(plan.hint("merge"), F.col(id_col).cast("bigint").eqNullSafe(F.col(own))
                           & F.col(source_col).cast("string").eqNullSafe(F.col(source)))
    again = unused(documents, "_again")
    return (taken.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
