"""Declared schemas of the shop's tables and logs, and typed readers.

Every table is read under its declared schema, never inferred, so a file with a drifted
type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from brickyard.session import apply_job_conf

SCHEMAS = {
    "materials": (
        "id BIGINT, name STRING, category STRING, price DECIMAL(10,2), unit STRING, stock INT, "
        "image_url STRING, description STRING, active INT, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "customers": (
        "id BIGINT, name STRING, phone STRING, email STRING, address STRING, lat DECIMAL(10,8), "
        "lng DECIMAL(11,8), created_at TIMESTAMP_NTZ"
    ),
    "shop_orders": (
        "id BIGINT, order_number STRING, customer_id BIGINT, customer_name STRING, "
        "customer_phone STRING, delivery_address STRING, lat DECIMAL(10,8), lng DECIMAL(11,8), "
        "total_amount DECIMAL(10,2), payment_method STRING, status STRING, notes STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "order_items": (
        "id BIGINT, order_id BIGINT, material_id BIGINT, material_name STRING, quantity INT, "
        "unit STRING, price DECIMAL(10,2)"
    ),
    "staff_users": (
        "id BIGINT, email STRING, approved INT, requested_at TIMESTAMP_NTZ, "
        "approved_at TIMESTAMP_NTZ, last_login TIMESTAMP_NTZ"
    ),
    "order_requests": "seq BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "order_events": (
        "seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, order_number STRING, order_id BIGINT, "
        "form_body STRING, query_string STRING, status STRING"
    ),
    "order_lookups": "seq BIGINT, ts TIMESTAMP_NTZ, order_number STRING, phone STRING",
    "profile_edits": (
        "seq BIGINT, ts TIMESTAMP_NTZ, customer_id BIGINT, name STRING, phone STRING, "
        "email STRING, address STRING"
    ),
    "material_changes": (
        "seq BIGINT, ts TIMESTAMP_NTZ, action STRING, material_id BIGINT, name STRING, "
        "category STRING, price DECIMAL(10,2), unit STRING, stock INT, image_url STRING, "
        "description STRING, active INT"
    ),
    "staff_events": "seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, email STRING, staff_id BIGINT",
}

# Logs arrive in ``seq`` order; a replayed delivery repeats the whole row with the same seq.
LOGS = frozenset({"order_requests", "order_events", "order_lookups", "profile_edits",
                  "material_changes", "staff_events"})


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one snapshot table or log from ``data_dir`` under its declared schema.

    Jobs start here, so the runtime settings they rely on are applied to the session as well.
    """
    apply_job_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_seq(log: DataFrame) -> DataFrame:
    """Collapse replayed deliveries: rows equal in ``seq`` are copies, so keep one per seq."""
    return log.dropDuplicates(["seq"])


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A log with replays collapsed to one row per seq."""
    return distinct_seq(read_table(spark, data_dir, name))


def table_schema(name: str) -> StructType:
    """The declared schema of ``name`` as a StructType."""
    return _parse_datatype_string(SCHEMAS[name])


# Column defaults of the snapshot tables, used when a writer omits a column.  "now" columns
# take the caller's run time.
DEFAULTS = {
    "materials": {"unit": "'bag'", "stock": "0", "active": "1", "created_at": None,
                  "updated_at": None},
    "customers": {"created_at": None},
    "shop_orders": {"payment_method": "'cod'", "status": "'pending'", "created_at": None,
                    "updated_at": None},
    "order_items": {},
    "staff_users": {"approved": "0", "requested_at": None},
}


def with_defaults(df: DataFrame, name: str, now: Column) -> DataFrame:
    """Shape ``df`` as table ``name``: omitted columns take their default (``now`` for the
    time columns, NULL where none is declared); a present column keeps its values, NULL
    included.  Columns are cast to the declared types."""
    out = []
    for field in table_schema(name).fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS[name].get(field.name, "NULL")
        value = now if default is None else F.expr(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def write_table(df: DataFrame, path: str, name: str, now: Column, partition_by: list[str] | None = None,
                mode: str = "append") -> None:
    """Persist rows of table ``name`` under ``path`` with omitted columns defaulted."""
    writer = with_defaults(df, name, now).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
