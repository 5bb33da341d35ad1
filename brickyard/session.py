"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for TIMESTAMP_NTZ arithmetic, adaptive
# execution for partition coalescing and skew splitting, and JSON objects with a repeated
# key read (last value wins) instead of rejected.  Shuffles start from many partitions, which Spark
# then merges up to the advisory size, and files are read in pieces, so that a task gets no more rows as
# tables grow; hashed and sorted rows take up to 50 times their stored size in memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "brickyard", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and published tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  A session that names none
    uses one below its warehouse, which every executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/brickyard/{job}/{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Cuts the lineage of iterative jobs in one pass (a reliable ``checkpoint()`` of an
    unpersisted plan computes it twice) and survives executor loss: the rows live in the
    shared folder, not in executor memory.
    """
    return materialize_at(df, label)[0]


_STAGES_WRITTEN: set[str] = set()


def materialize_at(df, label: str):
    """``materialize`` that also returns the folder written, for a caller that discards it
    once a later stage replaces it."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"stage/{label}")
    df.write.parquet(path)
    _STAGES_WRITTEN.add(path)
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a stage folder that ``materialize_at`` wrote in this run and nothing reads any more;
    any other path is refused."""
    if path not in _STAGES_WRITTEN:
        raise ValueError(f"not a stage folder of this run: {path}")
    _STAGES_WRITTEN.remove(path)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
