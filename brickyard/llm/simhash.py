"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where more than half of the hashes of a text's word shingles
have it.  Documents are linked where their fingerprints differ in few bits; documents with
one fingerprint are one vertex, so copies cost nothing more.

Two fingerprints that differ in at most ``r`` bits agree on at least one of ``r + 1`` blocks
of bits, so they meet in the shard of that block.  A shard that holds more fingerprints than
one tree should is dealt again by blocks of the bits left over, which keeps every link and
ends by itself as the bits run out.  Each shard's fingerprints go into a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search for everything within ``r``
of a fingerprint at distance ``d`` from a node only follows the edges from ``d - r`` to
``d + r``.  A shard passes on links that connect what it connects, at most one per member,
and never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.components import linked_components
from brickyard.llm.frames import in_small_batches, unused
from brickyard.session import materialize

ALL_BITS = (1 << 64) - 1
_STEP = 1 << 16


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z count as a-z and words are separated by ASCII white space.  A text of fewer words than
    a shingle has its whole word sequence as the only shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(words_per_shingle, len(words))
    starts, ends = starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _STEP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + _STEP], ends[at:at + _STEP], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, words_per_shingle: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as the signed bigint of its bits."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x.as_py(), words_per_shingle) for x in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"),
                                   "fingerprint": pa.array(np.array(found, np.uint64).view(np.int64))})

    texts = in_small_batches(documents).select(F.col(id_col).cast("bigint").alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(hash_texts, "id bigint, fingerprint bigint")


def tree_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``members`` that connect everything within ``radius`` bits.

    Members enter a BK-tree one after another; each is linked to those before it that the
    search finds and that no earlier link has joined to it yet.
    """
    group = list(range(len(members)))

    def head(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links, tree = [], (0, {})
    for i in range(1, len(members)):
        own, open_nodes = members[i], [tree]
        while open_nodes:
            at, children = open_nodes.pop()
            distance = (members[at] ^ own).bit_count()
            if distance <= radius and head(at) != head(i):
                links.append((at, i))
                group[head(i)] = head(at)
            open_nodes += [node for edge, node in children.items() if abs(edge - distance) <= radius]
        at, children = tree
        while (distance := (members[at] ^ own).bit_count()) in children:
            at, children = children[distance]
        children[distance] = (i, {})
    return links


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _blocks(bits: int, count: int) -> list[int]:
    """The set bits of ``bits`` in ``count`` runs of about equal length."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for i in places[len(places) * k // count:len(places) * (k + 1) // count])
            for k in range(count)]


def fingerprint_links(points: DataFrame, radius: int, tree_size: int = 512) -> DataFrame:
    """``(a, b)``: links that connect the ids of all fingerprints within ``radius`` bits.

    ``points`` has one row ``(id, fingerprint)`` per distinct fingerprint.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for shard in batch.column("shard").to_pylist():
                ids = [m["id"] for m in shard]
                for i, j in tree_links([m["fingerprint"] & ALL_BITS for m in shard], radius):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    free = {ALL_BITS}
    crowded = points.select("id", "fingerprint", F.lit(0).cast("bigint").alias("shard"),
                            F.lit(_signed(ALL_BITS)).cast("bigint").alias("free"))
    links = None
    while free:
        parts = {bits: [x for x in _blocks(bits, radius + 1) if x] for bits in free}
        choices = F.create_map(*[F.lit(x).cast("bigint") if isinstance(x, int) else
                                 F.array(*[F.lit(_signed(y)).cast("bigint") for y in x])
                                 for bits, found in parts.items() for x in (_signed(bits), found)])
        dealt = (crowded.withColumn("block", F.explode(choices[F.col("free")]))
                 .withColumn("shard", F.xxhash64("shard", "block",
                                                 F.col("fingerprint").bitwiseAND(F.col("block"))))
                 .withColumn("free", F.col("free").bitwiseXOR(F.col("block"))).drop("block"))
        sizes = materialize(dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"),
                            "shard-sizes")
        dealt = materialize(dealt.join(sizes, "shard"), "shards")
        shards = (dealt.filter(F.col("members") <= tree_size).groupBy("shard")
                  .agg(F.collect_list(F.struct("id", "fingerprint")).alias("shard_"))
                  .select(F.col("shard_").alias("shard")))
        found = shards.mapInArrow(search, "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
        crowded = dealt.filter(F.col("members") > tree_size).drop("members")
        free = {r["free"] & ALL_BITS for r in crowded.select("free").distinct().collect()} - {0}
    return links


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest id that a chain of links reaches, where a link joins two
    documents whose fingerprints differ in at most ``max_bits`` bits.  A null or blank text
    has fingerprint 0 and is linked like any other.  Repeated rows are returned as often as
    they come.  A row without an id keeps its fingerprint and has no component.  An empty
    table gives no rows.
    """
    hashed = materialize(fingerprints(documents, words_per_shingle, id_col, text_col), "fingerprints")
    points = hashed.groupBy("fingerprint").agg(F.min("id").alias("id")).filter("id is not null")
    groups = linked_components(fingerprint_links(points, max_bits))
    # Written first, so that Spark can split the rows of a fingerprint that very many texts share.
    known = materialize(points.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")), "groups")
    return (hashed.join(known, "fingerprint", "left")
            .select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def keep_one_of_each(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller id.

    Rows that repeat a kept id stay, as do rows without an id, which nothing can tell apart.
    """
    found = near_duplicates(documents, words_per_shingle, max_bits, id_col, text_col)
    mark = unused(documents, "_dropped")
    dropped = materialize(found.filter("component_id < id").select(F.col("id").alias(mark)).distinct(),
                          "dropped")
    return documents.join(dropped, F.col(id_col).cast("bigint") == F.col(mark), "left_anti")
