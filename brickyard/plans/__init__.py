"""End-to-end jobs.  Each takes ``(spark, data_dir)`` - a folder holding one Parquet file per
table - and returns one DataFrame.  Where a job's result can be stated in plain SQL, a
``<job>.sql`` file beside its module gives that statement over the same tables, used by the
tests as an independent check."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL statement stored beside the plans for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
