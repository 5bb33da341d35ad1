"""Small DataFrame helpers shared by the text and vector operators."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names match in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python in batches of 500.

    Whole texts are long; the default of 10,000 rows holds hundreds of megabytes in a worker.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df


def usable_vector(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not empty, every component present
    and finite, and at least one of them not zero."""
    infinity = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0),
                      F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]
                 ) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Batches sorted by the columns ``by``, cut anew so that no group spans two of them.

    Yields each piece with the bounds of its groups.  Holds one batch and one group at a time.
    """
    def bounds(table: pa.Table) -> np.ndarray:
        columns = [table.column(name).to_numpy() for name in by]
        changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        return np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        edges = bounds(table)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), list(itertools.pairwise(edges[:-1].tolist()))
        held = table.slice(edges[-2])
    if held is not None:
        yield held, [(0, held.num_rows)]
