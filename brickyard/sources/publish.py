"""Publishing several tables as one version.

Plain Parquet folders have no multi-table transactions, so a job writes each table of a
version below ``<root>/<version>/`` and only then writes the ``_PUBLISHED`` marker.  Readers
take the newest version that has the marker; a version whose writer died half-way is never
read.  A batch that is retried leaves a version that was completed as it is, and writes one
that was not into a folder of its own, ``v=<version>-retry<n>``.  Nothing is ever overwritten.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import new_run_dir
from brickyard.sources.tables import DEFAULTS, write_table

MARKER = "_PUBLISHED"
WRITERS = 4  # tables of a version that are written at a time


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _find(spark: SparkSession, root: str, version: str | int) -> tuple[str, bool]:
    """The folder of a completed version and True, else the first free folder for it and False."""
    first = path = f"{root.rstrip('/')}/v={version}"
    for retry in itertools.count(1):
        fs, folder = _fs(spark, path)
        if not fs.exists(folder):
            return path, False
        if fs.exists(_fs(spark, f"{path}/{MARKER}")[1]):
            return path, True
        path = f"{first}-retry{retry}"


def version_path(spark: SparkSession, root: str, version: str | int) -> str:
    return _find(spark, root, version)[0]


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str,
            version: str | int) -> str:
    """Write every table of one version, several at a time, then mark the version complete.

    The shop's tables are written under their declared schema, columns that are missing with their
    default; all others are written as they are."""
    base, complete = _find(spark, root, version)
    if complete:
        return base

    def write(name: str) -> None:
        if name in DEFAULTS:
            write_table(tables[name], f"{base}/{name}", name, F.localtimestamp(), mode="error")
        else:
            tables[name].write.parquet(f"{base}/{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))
    fs, marker = _fs(spark, f"{base}/{MARKER}")
    fs.create(marker, False).close()
    return base


def publish_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish ``tables`` together as a new version of ``job``, and return them as written."""
    base = publish(spark, tables, new_run_dir(spark, job), 0)
    return {name: spark.read.parquet(f"{base}/{name}") for name in tables}


def is_published(spark: SparkSession, root: str, version: str | int) -> bool:
    return _find(spark, root, version)[1]


def newest_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Versions below ``root`` that carry the completion marker, newest first.  Markers are looked for
    one by one, so a reader that stops early asks for few, however many versions there are."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return
    names = [status.getPath().getName() for status in fs.listStatus(jroot) if status.isDirectory()]
    for version in sorted((n[2:] for n in names if n.startswith("v=") and "-" not in n), key=lambda v: (len(v), v), reverse=True):
        if is_published(spark, root, version):
            yield version


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """All versions below ``root`` that carry the completion marker, oldest first."""
    return [*newest_versions(spark, root)][::-1]


def holds_table(spark: SparkSession, root: str, version: str | int, table: str) -> bool:
    fs, path = _fs(spark, f"{version_path(spark, root, version)}/{table}")
    return bool(fs.exists(path))


def read_published(spark: SparkSession, root: str, version: str | int, table: str) -> DataFrame:
    return spark.read.parquet(f"{version_path(spark, root, version)}/{table}")
