"""Merkle manifest of a dataset: one root for all rows, and a proof for each of them.

Every tree is cut into aligned blocks of ``WIDTH`` neighbouring nodes.  A block keeps each of its
levels as one string of hex digests laid end to end.  Fixed-width substrings of a level are hashed
to give the next one, and the substrings that flank a node are its part of the proof.  The roots of
the blocks are the nodes of the next layer, and the roots of all trees are the nodes of one last
tree, so no block, and no task, ever holds more than ``WIDTH`` nodes of a tree.

Proofs go down again from layer to layer: a block hands its own to at most ``WIDTH`` nodes, so a
tree that holds most of all rows is no hot key.  Each layer is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.session import materialize

WIDTH = 256  # nodes of a block
HEX = 64     # characters of a digest
_EMPTY_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of strings laid end to end, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its path lead to."""
    return F.aggregate(path, leaf, lambda node, flank: digest(flank["before"], node, flank["after"]))


def proof_text(path: Column) -> Column:
    """The siblings of a path, from the leaf to the root, as one string."""
    return F.array_join(F.transform(path, lambda flank: F.concat(flank["before"], flank["after"])), "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's position in its ``tree`` from 0, and ``size``, the tree's row count.

    Rows are numbered where range partitioning puts them, and each partition counts its rows of
    every tree, so a tree is spread over as many tasks as its rows fill."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    tagged = materialize(ranged.select("*", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_row")), "manifest-leaves")
    runs = tagged.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(tree).alias("size"))
    return (tagged.join(runs, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))


def _level_above(level: Column) -> Column:
    """A level's parents: every two digests, or a last one alone, become their hash."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(2 * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(level.substr(at, F.lit(2 * HEX)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, block, size, members, levels, root)`` from ``(tree, place, size, digest, row)``.  A tree
    of one block ends at its root; a block of a larger tree climbs as many levels as a full one."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("block"), "size").agg(
        members.alias("members"))
    height = F.when(F.col("size") > WIDTH, WIDTH.bit_length() - 1).when(
        F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    leaves = F.array(F.array_join("members.digest", ""))
    levels = F.aggregate(F.array_repeat(F.lit(0), height), leaves, lambda found, _: F.concat(
        found, F.array(_level_above(F.element_at(found, -1)))))
    return grouped.withColumn("levels", levels).withColumn("root", F.element_at("levels", -1))


def _flanks(index: Column) -> Column:
    """What flanks a block's member, and then each node above it, among the children of one parent."""
    def beside(level: Column, up: Column) -> Column:
        node = F.call_function("shiftright", index, up)
        odd = node % 2 == 1
        return F.struct(F.when(odd, level.substr((node - 1) * HEX + 1, F.lit(HEX))).otherwise("").alias("before"),
                        F.when(odd, "").otherwise(level.substr((node + 1) * HEX + 1, F.lit(HEX))).alias("after"))
    below_root = F.slice("levels", F.lit(1), F.size("levels") - 1)
    return F.transform(below_root, beside)


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The layers of blocks of every tree, from the leaves up."""
    layers = []
    while True:
        layers.append(materialize(_blocks(nodes), "manifest-blocks"))
        larger = layers[-1].filter(F.col("size") > WIDTH)
        if larger.isEmpty():
            return layers
        nodes = larger.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"),
                              F.col("root").alias("digest"), F.struct("block").alias("row"))


def _descend(layers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``(tree, row, path, roots)`` of every leaf: its siblings up to the last root, and the roots of
    all trees on the way.  ``above`` has ``(tree, path, roots)`` of each tree's own root."""
    handed = None
    for layer in reversed(layers):
        ended = layer.filter(F.col("size") <= WIDTH)
        if above is None:
            ended = ended.withColumn("path", F.array().cast(_EMPTY_PATH)).withColumn("roots", F.array("root"))
        else:
            ended = ended.join(above, "tree").withColumn("roots", F.concat(F.array("root"), "roots"))
        if handed is not None:
            ended = ended.unionByName(layer.join(handed, ["tree", "block"]).select(ended.columns))
        each = F.transform("members", lambda m, i: F.struct(
            m["row"].alias("row"), F.concat(_flanks(i), "path").alias("path")))
        leaves = ended.select("tree", "roots", F.inline(each))
        handed = leaves.select("tree", "row.*", "path", "roots") if layer is not layers[0] else leaves
    return handed


def merkle_proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``rows`` with ``path``, ``subroot`` and ``root``.

    The digests in column ``leaf`` are the leaves.  Each value of ``group`` has a tree of its own,
    whose leaves ascend by the columns ``order``; while a level has several nodes, every two in a row,
    and a last one alone, become their hash.  What remains is the ``subroot``.  The subroots, by
    ``group`` with null first, are the leaves of the tree of ``root``.  ``path`` lists, level by level up
    to ``root``, the digests before and after a node among the children of its parent, each maybe
    empty.

    Repeated rows are leaves of their own.  Nulls in ``order`` come first, and rows equal in it are
    ordered by ``leaf``.  An empty table gives no rows.  All columns must be sortable; the added
    names replace columns that have them already.
    """
    # A prefix keeps null before every text, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = [F.col(name).alias(f"_{i}") for i, name in enumerate([*order, leaf])]
    keyed = rows.select(tree.alias("tree"), *keys, F.struct(*rows.columns).alias("row"))
    placed = _placed(keyed, [f"_{i}" for i in range(len(keys))])
    layers = _grow(placed.select("tree", "place", "size", F.col(f"_{len(order)}").alias("digest"), "row"))
    subroots = None
    for layer in layers:
        ended = layer.filter(F.col("size") <= WIDTH).select("tree", "root")
        subroots = ended if subroots is None else subroots.unionByName(ended)
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_0"), F.col("root").alias("digest"),
                            F.struct(F.col("tree").alias("of")).alias("row"))
    last = _descend(_grow(_placed(named, ["_0"]).drop("_0")))
    proofs = _descend(layers, last.select(F.col("row.of").alias("tree"), "path", "roots"))
    kept = [c for c in rows.columns if c.lower() not in ("path", "subroot", "root")]
    return proofs.select(*[F.col("row")[c].alias(c) for c in kept], "path", F.col("roots")[0].alias("subroot"),
                         F.col("roots")[1].alias("root"))
