"""Approximate nearest neighbours by largest inner product.

Random Gaussian directions (a 2-stable distribution) cut the space into buckets: a vector's
bucket is the tuple of its projections, each shifted and divided by a fixed width.  Inner
product search becomes distance search by giving every vector one more component that lifts
it to a common length.  A query visits the occupied buckets of each table in the order of
their estimated chance to hold a neighbour of the wished similarity, until the chances add up
to ``success``; whatever the tables yield is merged and ranked by the exact inner product.

Buckets are packed into cells of at most ``cell_rows`` vectors, a crowded bucket filling
several, and queries travel to the cells that hold their buckets in blocks of as many.  The
only data held by every task is the count of vectors per bucket: for vectors of n components
there are at most ``(2 * sqrt(n + 1) / width + 2) ** directions`` buckets per table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.frames import usable_vector

_ERF = np.vectorize(math.erf, otypes=[float])


def _matrix(column) -> np.ndarray:
    """The vectors of an Arrow list column, which must have one length, as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


class _Tables:
    """Bucket functions of every hash table for vectors of one length."""

    def __init__(self, size: int, longest: float, tables: int, directions: int, width: float,
                 seed: int):
        rng = np.random.default_rng([seed, size])
        directions_ = rng.normal(size=(tables, size + 1, directions))
        self.directions = directions_ / np.linalg.norm(directions_, axis=1, keepdims=True)
        # Projections of unit vectors on unit directions spread as 1 / sqrt(size + 1).
        self.width = width / math.sqrt(size + 1)
        self.shift = rng.uniform(0, self.width, (tables, directions))
        self.longest, self.spread = longest, 1 / math.sqrt(size + 1)

    def project_rows(self, vectors: np.ndarray, table: int) -> np.ndarray:
        scaled = vectors / self.longest
        lift = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))
        return np.hstack([scaled, lift]) @ self.directions[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return np.floor((self.project_rows(vectors, table) + self.shift[table])
                        / self.width).astype(np.int64)

    def chances(self, queries: np.ndarray, table: int, buckets: np.ndarray,
                similarity: float) -> np.ndarray:
        """Chance of each bucket to hold a neighbour of ``similarity`` of each query."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = similarity * (unit @ self.directions[table][:-1])
        scale = self.spread * math.sqrt(2 * max(1e-6, 1 - similarity ** 2))
        chance = np.ones((len(queries), len(buckets)))
        for k in range(buckets.shape[1]):
            steps, which = np.unique(buckets[:, k], return_inverse=True)
            low = steps * self.width - self.shift[table, k]
            inside = (_ERF((low + self.width - at[:, k:k + 1]) / scale)
                      - _ERF((low - at[:, k:k + 1]) / scale)) / 2
            chance *= inside[:, which.ravel()]
        return chance


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                             vector_col: str = "embedding", tables: int = 2, directions: int = 3,
                             width: float = 1.0, similarity: float = 0.4, success: float = 0.75,
                             cell_rows: int = 8192, seed: int = 17) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller id, all
    other vectors where there are no more than ``k``.  ``score`` is the inner product of the
    stored vectors in double precision.  Rows without an id, and vectors that are null, empty,
    all zero or hold a null or non-finite component, are neither queries nor results; vectors
    of different lengths never meet.  Of rows that repeat an id the best counts.  An empty
    table gives no rows.

    ``similarity`` is the cosine of the neighbours that the search is tuned to and
    ``success`` the chance per table to visit the bucket of one; ``tables`` tables together
    find about ``1 - (1 - success) ** tables`` of them.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("q"))
    rows = rows.filter(F.col("id").isNotNull() & usable_vector(F.col("v")))
    rows = rows.withColumn("size", F.size("v"))
    squared = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    totals = rows.groupBy("size").agg(F.sqrt(F.max(squared)).alias("longest"),
                                      F.count_if("q").alias("queries")).collect()
    shapes = {r["size"]: _Tables(r["size"], r["longest"], tables, directions, width, seed)
              for r in totals}
    blocks = {r["size"]: max(1, math.ceil(r["queries"] / cell_rows)) for r in totals}

    def to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = _matrix(part.column("v"))
                for table in range(tables):
                    yield pa.record_batch({
                        "size": part.column("size"), "t": pa.array(np.full(len(found), table, np.int32)),
                        "b": pa.array(list(shapes[size].buckets(found, table)), pa.list_(pa.int64())),
                        "id": part.column("id"), "v": part.column("v")})

    element = vectors.schema[vector_col].dataType.elementType.simpleString()
    placed = rows.select("id", "v", "size").mapInArrow(
        to_buckets, f"size int, t int, b array<bigint>, id bigint, v array<{element}>")
    # Bounded by the number of buckets, see above.
    counts = placed.groupBy("size", "t", "b").count().collect()

    # Fill cells with whole buckets, in bucket order; a crowded bucket is dealt over several.
    layout: dict[tuple, list] = {}
    homes: dict[tuple, tuple[int, int]] = {}
    cell, room, size = 0, cell_rows, None
    for r in sorted(counts, key=lambda r: (r["size"], r["t"], r["b"])):
        parts = math.ceil(r["count"] / cell_rows)
        if r["count"] > room or r["size"] != size:  # a cell is one matrix
            cell, room, size = cell + 1, cell_rows, r["size"]
        homes[(r["size"], r["t"], *r["b"])] = (cell, parts)
        layout.setdefault((r["size"], r["t"]), []).append((r["b"], cell, parts, r["count"]))
        cell, room = cell + parts - 1, room - r["count"] if parts == 1 else 0
    plans = {key: (np.array([b for b, *_ in found]), np.array([c for _, c, *_ in found]),
                   np.array([p for *_, p, _ in found]), np.array([n for *_, n in found]))
             for key, found in layout.items()}
    numbers = {key: i for i, key in enumerate(homes)}
    shared = spark.sparkContext.broadcast((shapes, homes, numbers, plans, blocks))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, homes, numbers, _, blocks = shared.value
        for batch in batches:
            keys = list(zip(batch.column("size").to_pylist(), batch.column("t").to_pylist(),
                            batch.column("b").to_pylist(), strict=True))
            found = [homes[(s, t, *b)] for s, t, b in keys]
            ids = batch.column("id").to_numpy()
            cells = np.array([c for c, _ in found]) + ids % np.array([p for _, p in found])
            bucket = np.array([numbers[(s, t, *b)] for s, t, b in keys], np.int32)
            copies = np.array([blocks[s] for s, _, _ in keys])
            take = np.repeat(np.arange(len(ids)), copies)
            block = np.concatenate([np.arange(n) for n in copies])
            yield pa.record_batch({
                "cell": pa.array(cells[take].astype(np.int64)), "block": pa.array(block.astype(np.int64)),
                "bucket": pa.array(bucket[take]), "id": pa.array(ids[take]),
                "v": batch.column("v").take(pa.array(take))})

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, _, numbers, plans, blocks = shared.value
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for (size, table), (buckets, cells, parts, held) in plans.items():
                part = batch.filter(pa.array(sizes == size))
                if not part.num_rows:
                    continue
                first = numbers[(size, table, *buckets[0].tolist())]
                chance = shapes[size].chances(_matrix(part.column("v")), table, buckets, similarity)
                order = np.argsort(-chance, axis=1, kind="stable")
                sure = np.cumsum(np.take_along_axis(chance, order, 1), 1)
                # k others and the query itself must be among the visited, where there are as many.
                enough = (sure >= success) & (np.cumsum(held[order], 1) > k)
                last = np.where(enough.any(1), enough.argmax(1), len(buckets) - 1)
                out: dict[str, list] = {"cell": [], "row": [], "visits": []}
                for row, (visits, n) in enumerate(zip(order, last, strict=True)):
                    by_cell: dict[int, list[int]] = {}
                    for i in visits[:n + 1].tolist():
                        for c in range(cells[i], cells[i] + parts[i]):
                            by_cell.setdefault(int(c), []).append(first + i)
                    for c, found in by_cell.items():
                        out["cell"].append(c)
                        out["row"].append(row)
                        out["visits"].append(found)
                row = pa.array(out["row"], pa.int64())
                ids = part.column("id").take(row)
                yield pa.record_batch({
                    "cell": pa.array(out["cell"], pa.int64()),
                    "block": pa.array(ids.to_numpy() % blocks[size]), "id": ids,
                    "visits": pa.array(out["visits"], pa.list_(pa.int32())),
                    "v": part.column("v").take(row)})

    def rank_cell(key, members: pa.Table, visitors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if members.num_rows and visitors.num_rows:
            points, ids = _matrix(members.column("v")), members.column("id").to_numpy()
            bucket = members.column("bucket").to_numpy()
            for start in range(0, visitors.num_rows, 512):
                part = visitors.slice(start, 512)
                asked, own = _matrix(part.column("v")), part.column("id").to_numpy()
                score = asked @ points.T
                for i, visits in enumerate(part.column("visits").to_pylist()):
                    here = np.isin(bucket, visits) & (ids != own[i])
                    near, close = np.flatnonzero(here), score[i, here]
                    if len(near) > k:  # with what rounding may have put just behind
                        edge = np.partition(close, len(near) - k)[len(near) - k]
                        near = near[close >= edge - 1e-9 * (1 + abs(edge))]
                    exact = np.einsum("ij,j->i", points[near], asked[i])
                    best = np.lexsort((ids[near], -exact))[:k]
                    out["query_id"].append(np.full(len(best), own[i]))
                    out["vec_id"].append(ids[near][best])
                    out["score"].append(exact[best])
        return pa.table({name: pa.array(np.concatenate(x) if x else [], kind) for (name, x), kind in
                         zip(out.items(), (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    members = placed.mapInArrow(
        to_cells, f"cell bigint, block bigint, bucket int, id bigint, v array<{element}>")
    visitors = rows.filter("q").select("id", "v", "size").mapInArrow(
        to_visits, f"cell bigint, block bigint, id bigint, visits array<int>, v array<{element}>")
    found = (members.groupBy("cell", "block").cogroup(visitors.groupBy("cell", "block"))
             .applyInArrow(rank_cell, "query_id bigint, vec_id bigint, score double"))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
