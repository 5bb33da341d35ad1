"""The micro-batch runner shared by the streams, and the tables that batches change row by row.

A batch publishes only the rows it changed.  The current table is the starting snapshot overlaid by
each id's latest change.  Every ``FOLD_EVERY`` batches the changes so far are folded into one row per
id, so that a batch never reads more change sets than that, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import materialize_at
from brickyard.sources import publish as pub

StateTables = dict[str, DataFrame]
Step = Callable[[DataFrame, StateTables | None, int], StateTables]

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def previous_version(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest published version older than ``batch_id``."""
    return next((int(v) for v in pub.newest_versions(spark, root) if int(v) < batch_id), None)


def latest_version(spark: SparkSession, root: str) -> int | None:
    return next((int(v) for v in pub.newest_versions(spark, root)), None)


FOLD_EVERY = 16
_FOLDED = "_folded"


def changes(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``table`` that batches older than ``before`` changed, each with its batch as ``_v``.  Of
    changes that were folded, only an id's latest is left."""
    paths = []
    for version in pub.newest_versions(spark, root):
        if before is not None and int(version) >= before:
            continue
        folded = pub.holds_table(spark, root, version, table + _FOLDED)
        paths.append(f"{pub.version_path(spark, root, version)}/{table}{_FOLDED if folded else ''}")
        if folded:
            break
    if not paths:
        return None
    return spark.read.parquet(*paths).withColumn(
        "_v", F.regexp_extract(F.input_file_name(), r"/v=(\d+)(?:-retry\d+)?/", 1).cast("bigint"))


def _latest(stacked: DataFrame, columns: list[str]) -> DataFrame:
    rest = [c for c in columns if c != "id"]
    latest = stacked.groupBy("id").agg(F.max_by(F.struct(*rest), "_v").alias("_c"))
    return latest.select(*[F.col("id") if c == "id" else F.col(f"_c.{c}").alias(c) for c in columns])


def overlay(base: DataFrame, changed: DataFrame | None, ids: DataFrame | None = None) -> DataFrame:
    """``base`` overlaid by each id's latest change, new ids included; with ``ids``, only those."""
    def named(rows: DataFrame) -> DataFrame:
        return rows if ids is None else rows.join(ids, ids.columns, "left_semi")

    if changed is None:
        return named(base).select(*base.columns)
    stacked = (named(base).select(*base.columns, F.lit(-1).cast("bigint").alias("_v"))
               .unionByName(named(changed).select(*base.columns, "_v")))
    return _latest(stacked, base.columns)


def _fold(spark: SparkSession, root: str, table: str, changed: DataFrame, batch_id: int) -> DataFrame:
    """One row per id from all changes up to and with this batch's."""
    newest = changed.withColumn("_v", F.lit(batch_id).cast("bigint"))
    earlier = changes(spark, root, table, before=batch_id)
    return _latest(newest if earlier is None else newest.unionByName(earlier), changed.columns)


def read_state(spark: SparkSession, root: str, version: int, names: list[str]) -> StateTables:
    return {n: pub.read_published(spark, root, version, n) for n in names}


def run_snapshot_stream(spark: SparkSession, source: str, schema: str, root: str,
                        state_names: list[str], step: Step, files_per_batch: int = 1,
                        available_now: bool = True, changing: tuple[str, ...] = ()):
    """Run ``step`` over the log files in ``source`` until they are consumed.

    ``step(batch, state, batch_id)`` gets the batch (one row per new seq), the previous
    published tables (None before the first batch) and the batch id, and returns the tables
    to publish; those named in ``state_names`` are handed to the next batch.  Tables named in
    ``changing`` hold changed rows by ``id`` and are folded from time to time.

    A batch is written once and read back in the caller's session: each use of the batch itself would
    look up the stream's state again, and the stream's own session plans without adaptive execution.
    A batch of nothing but replays changes nothing, so it publishes no version.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source)
              .dropDuplicates(["seq"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = spark.read.schema(schema).parquet(materialize_at(batch, "stream-batch")[1])
        folding = batch_id % FOLD_EVERY == FOLD_EVERY - 1
        if not folding and rows.isEmpty():
            return
        prev = previous_version(spark, root, batch_id)
        state = read_state(spark, root, prev, state_names) if prev is not None else None
        tables = step(rows, state, batch_id)
        if folding:
            tables |= {name + _FOLDED: _fold(spark, root, name, tables[name], batch_id) for name in changing}
        pub.publish(spark, tables, root, batch_id)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query
