"""Near-duplicate embeddings by cross-polytope hashing.

Every vector is turned by pseudo-random rotations (three rounds of random signs and a fast
Hadamard transform) and hashed to the nearest axis of the turned space, sign included; a
bucket is a pair of such axes.  Next to its own bucket each vector also enters the buckets it
missed by the least, so that a few tables find nearly every similar pair.

Pairs are checked by exact cosine inside the buckets, as matrix products, and never leave
them: a bucket returns link counts per vector, and links that connect what it connects.  A
pair that shares several buckets counts only in the first.  Equal vectors enter once.  A
crowded bucket is cut into blocks, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.components import linked_components
from brickyard.llm.frames import usable_vector, whole_groups
from brickyard.session import materialize

AXES = 2


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, whose length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        rows, half = rows.reshape(-1, size), half * 2
    return rows / np.sqrt(size)


def bucket_keys(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Keys of the own bucket and of the ``probes`` nearest misses, by vector and table."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = min(3, size)
    keys = np.empty((len(vectors), tables, probes + 1), np.int64)
    for table in range(tables):
        axes, short = [], []
        for axis in range(AXES):
            signs = np.random.default_rng([seed, table, axis]).choice([-1.0, 1.0], (3, size))
            turned = padded
            for flip in signs:
                turned = _hadamard(turned * flip)
            length = np.abs(turned)
            order = np.argsort(-length, axis=1, kind="stable")[:, :near]
            best = np.take_along_axis(length, order, 1)
            axes.append(order * 2 + (np.take_along_axis(turned, order, 1) > 0))
            short.append(best[:, :1] - best)
        # Every pair of the nearest axes, by how much the vector misses it together.
        missed = (short[0][:, :, None] + short[1][:, None, :]).reshape(len(vectors), -1)
        pairs = (axes[0][:, :, None] * 2 * size + axes[1][:, None, :]).reshape(len(vectors), -1)
        pick = np.argsort(missed, axis=1, kind="stable")[:, :probes + 1]
        keys[:, table] = np.take_along_axis(pairs, pick, 1) * tables + table
    # Vectors of another length have buckets of their own.
    keys = keys * (1 << 16) + vectors.shape[1] % (1 << 16)
    return keys.reshape(len(vectors), -1)


def _connect(n: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Stars that connect the same positions as the pairs ``a, b``."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if np.array_equal(new, least):
            return [(int(x), i) for i, x in enumerate(least) if x != i]
        least = new


def _bucket_links(unit: np.ndarray, keys: np.ndarray, min_cosine: float, id: np.ndarray,
                  key: np.ndarray, own: np.ndarray, first: np.ndarray, second: np.ndarray,
                  copies: np.ndarray) -> np.ndarray:
    """Rows ``a, b, n`` of one bucket: ``a`` has ``n`` links here if ``a = b``, else the two
    are connected."""
    counts, ends = np.zeros(len(id), np.int64), []
    lower = None
    for start in range(0, len(id), 128):
        a, b = np.nonzero(unit[start:start + 128] @ unit.T >= min_cosine - 1e-9)
        a += start
        once = a < b
        if first[0] != second[0]:
            once &= own[a] != own[b]
        a, b = a[once], b[once]
        exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
        a, b = a[exact], b[exact]
        if not len(a):
            continue
        # Of all buckets that a pair shares, the one with the smallest key counts it.
        lower = np.where(keys < key[0], keys, -1) if lower is None else lower
        fresh = np.ones(len(a), bool)
        for column in lower.T:
            fresh &= ~((column[a, None] == lower[b]) & (column[a, None] >= 0)).any(1)
        a, b = a[fresh], b[fresh]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        ends.append((a, b))
    if not ends:
        return np.zeros((0, 3), np.int64)
    links = _connect(len(id), *(np.concatenate(x) for x in zip(*ends, strict=True)))
    seen = np.flatnonzero(counts)
    return np.concatenate([np.stack([id[seen], id[seen], counts[seen]], 1),
                           np.array([(id[i], id[j], 0) for i, j in links], np.int64).reshape(-1, 3)])


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding", tables: int = 5, probes: int = 2,
                    block_rows: int = 1024, seed: int = 29) -> DataFrame:
    """One row ``(id, n_links, component_id, kept)`` per row of ``vectors``.

    ``n_links`` counts the other vectors found at a cosine of ``min_cosine`` or more, exact in
    double precision; ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the vector that has it.  Vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing, nor do rows without an id; vectors of different
    lengths never link.  Repeated ids count once per row.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"))
    element = vectors.schema[vector_col].dataType.elementType.simpleString()
    usable = rows.filter(F.col("id").isNotNull() & usable_vector(F.col("v")))
    # -0.0 and 0.0 are different bytes to a group key but the same component.
    usable = usable.withColumn("v", F.transform("v", lambda x: x + F.lit(0).cast(element)))
    points = materialize(usable.groupBy("v").agg(F.min("id").alias("id"),
                                                 F.count(F.lit(1)).alias("copies")), "vectors")

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("size").to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                flat = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                keys = bucket_keys(flat.reshape(-1, size), tables, probes, seed)
                yield pa.record_batch({"id": part.column("id"),
                                       "keys": pa.array(list(keys), pa.list_(pa.int64()))})

    keyed = points.select("id", "v", F.size("v").alias("size")).mapInArrow(
        to_keys, "id bigint, keys array<bigint>")
    entries = keyed.select("id", "keys", F.explode(F.array_distinct("keys")).alias("key"))
    crowds = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    bucket = ["key", "first", "second"]
    entries = (entries.join(crowds, "key")
               .withColumn("blocks", F.ceil(F.col("members") / block_rows).cast("int"))
               .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "keys", "key", "own", F.least("own", "other").alias("first"),
                       F.greatest("own", "other").alias("second"))
               .join(points.select("id", "v", "copies"), "id")
               .repartition(*bucket).sortWithinPartitions(*bucket))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in whole_groups(batches, bucket):
            found = [np.zeros((0, 3), np.int64)]
            columns = {name: rows.column(name).to_numpy() for name in
                       ("id", "key", "own", "first", "second", "copies")}
            keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            vectors = rows.column("v").combine_chunks()
            for start, end in groups:
                flat = vectors[start:end].flatten().to_numpy(zero_copy_only=False)
                unit = flat.astype(np.float64).reshape(end - start, -1)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                found.append(_bucket_links(unit, keys[start:end], min_cosine,
                                           **{k: x[start:end] for k, x in columns.items()}))
            yield pa.record_batch(dict(zip("abn", map(pa.array, np.concatenate(found).T), strict=True)))

    found = materialize(entries.mapInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    totals = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    groups = linked_components(found)
    known = (points.join(totals, "id", "left").join(groups, "id", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    classes = (usable.join(known, "v").groupBy("id")
               .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.select("id").join(classes, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))
