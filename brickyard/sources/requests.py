"""Decoding of raw order request bodies (JSON text) into typed nested records.

Bodies are parsed into Spark's VARIANT type with ``try_parse_json`` and read field by field
with ``try_variant_get``, so every request is typed under one declared record shape and a
malformed body is flagged on its row instead of failing the job.  The rules follow what the
shop's order form accepts:

* the body must be a JSON object with ``name``, ``phone``, ``address`` and ``items`` present
  and not null (null counts as absent), and ``items`` must be an array;
* every item needs ``id``, ``name``, ``qty``, ``unit`` and ``price``, none null;
* ``id`` and ``qty`` are integral: a JSON number truncates toward zero, a string must be an
  optionally signed integer literal (white space around it allowed); ``qty`` >= 0;
* ``price`` is a finite JSON number or a numeric string, read as its decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import WHITE_SPACE, trim_ws

ITEM_TYPE = "array<struct<id:bigint,name:string,qty:int,unit:string,price:decimal(20,6)>>"
# Wider than the view and the columns, so that a price is rounded only once, where it is written.
PRICE_TYPE = "decimal(38,18)"
_RAW_ITEMS = "array<struct<id:variant,name:string,qty:variant,unit:string,price:variant>>"
_INT_LITERAL = f"^{WHITE_SPACE}*[+-]?[0-9]+{WHITE_SPACE}*$"
_NUM_LITERAL = (f"^{WHITE_SPACE}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
                f"{WHITE_SPACE}*$")
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _text(v: Column, name: str) -> Column:
    """A field as text: a string as sent, any other value as its JSON; NULL when absent or null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def _typed(x: Column) -> Column:
    """A value with what decides how it is read, each worked out once: whether it is a JSON number,
    and its text when it is a string."""
    kind = F.schema_of_variant(x)
    return F.struct(x.alias("value"), (kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")).alias("number"),
                    F.when(kind == "STRING", F.try_variant_get(x, "$", "string")).alias("text"))


def _read(x: Column, literal: str, kind: str) -> Column:
    """A typed value as ``kind``, from a JSON number or a string that matches ``literal``."""
    return (F.when(x["number"], F.try_variant_get(x["value"], "$", kind))
            .when(x["text"].rlike(literal), trim_ws(x["text"]).try_cast(kind)))


def _item(i: Column) -> Column:
    price = _read(i["price"], _NUM_LITERAL, "double")
    return F.struct(_read(i["id"], _INT_LITERAL, "bigint").alias("id"), i["name"].alias("name"),
                    _read(i["qty"], _INT_LITERAL, "bigint").try_cast("int").alias("qty"),
                    i["unit"].alias("unit"), _read(i["price"], _NUM_LITERAL, PRICE_TYPE).alias("price"),
                    (F.abs(price) < F.lit(float("inf"))).alias("finite"), price.alias("price_dbl"))


def _item_ok(i: Column) -> Column:
    """A typed item is well formed when every field decoded and qty is not negative."""
    return F.coalesce(i["id"].isNotNull() & i["name"].isNotNull() & i["qty"].isNotNull()
                      & (i["qty"] >= 0) & i["unit"].isNotNull() & i["finite"],
                      F.lit(False))


def decode_requests(requests: DataFrame) -> DataFrame:
    """Typed view of each request (one row per input row).

    Columns: seq, received_at, malformed, name, phone, address, email, notes,
    payment_method, lat, lng (doubles), lat_exact, lng_exact (decimals as sent), and items
    (id, name, qty, unit, price as ``PRICE_TYPE`` or NULL beyond it, price_dbl).  Fields are NULL when
    malformed.
    """
    v = F.try_parse_json(F.col("body"))
    parsed = requests.select("seq", "received_at", v.alias("_v"))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    raw_items = F.transform(F.try_variant_get(v, "$.items", _RAW_ITEMS), lambda i: F.struct(
        i["name"].alias("name"), i["unit"].alias("unit"), *[_typed(i[k]).alias(k) for k in ("id", "qty", "price")]))
    typed = parsed.select(
        "seq", "received_at", is_object.alias("_obj"),
        _text(v, "name").alias("name"),
        _text(v, "phone").alias("phone"),
        _text(v, "address").alias("address"),
        _text(v, "email").alias("email"),
        _text(v, "notes").alias("notes"),
        _text(v, "payment_method").alias("payment_method"),
        F.try_variant_get(v, "$.lat", "double").alias("lat"),
        F.try_variant_get(v, "$.lng", "double").alias("lng"),
        F.try_variant_get(v, "$.lat", "decimal(38,18)").alias("lat_exact"),
        F.try_variant_get(v, "$.lng", "decimal(38,18)").alias("lng_exact"),
        F.transform(raw_items, _item).alias("_items"))
    malformed = ~(F.col("_obj") & F.col("name").isNotNull() & F.col("phone").isNotNull()
                  & F.col("address").isNotNull() & F.col("_items").isNotNull()
                  & F.forall("_items", _item_ok))
    flagged = typed.withColumn("_bad", F.coalesce(malformed, F.lit(True)))
    malformed = F.col("_bad")
    keep = ["name", "phone", "address", "email", "notes", "payment_method", "lat", "lng",
            "lat_exact", "lng_exact"]
    items = F.transform("_items", lambda i: F.struct(
        i["id"].alias("id"), i["name"].alias("name"), i["qty"].alias("qty"),
        i["unit"].alias("unit"), i["price"].alias("price"), i["price_dbl"].alias("price_dbl")))
    return flagged.select(
        "seq", "received_at", malformed.alias("malformed"),
        *[F.when(~malformed, F.col(c)).alias(c) for c in keep],
        F.when(~malformed, items).alias("items"))


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The public decoded record: strings as sent, lat/lng as doubles, typed items."""
    return decoded.select(
        "seq", "malformed", "name", "phone", "address", "email", "notes", "payment_method",
        "lat", "lng",
        F.transform("items", lambda i: F.struct(
            i["id"].alias("id"), i["name"].alias("name"), i["qty"].alias("qty"),
            i["unit"].alias("unit"), i["price"].try_cast("decimal(20,6)").alias("price"))).cast(ITEM_TYPE).alias("items"))
