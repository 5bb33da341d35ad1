"""Telephony callbacks: the pressed digit or call status carried in a form-encoded body,
with the URL query string as fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import trim_ws

CALLBACK_KINDS = ("keypress", "call_status")
FIELD_OF_KIND = {"keypress": "Digits", "call_status": "CallStatus"}


def _decode(part: Column) -> Column:
    """URL-decode one key or value ('+' reads as a space); text that does not decode stays."""
    return F.coalesce(F.try_url_decode(part), part)


def form_field(encoded: Column, key: Column) -> Column:
    """Value of ``key`` in '&'-separated key=value text, NULL when absent.  A pair without '='
    has an empty value, the first of repeated keys wins, NULL text has no pairs."""
    pairs = F.transform(F.split(encoded, "&", -1), lambda p: F.struct(
        _decode(F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p))
        .alias("k"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.lit(1 << 30)))
        .otherwise(F.lit("")).alias("v")))
    hits = F.filter(pairs, lambda x: x["k"] == key)
    return F.try_element_at(F.transform(hits, lambda x: _decode(x["v"])), F.lit(1))


def callback_value(kind: Column, form_body: Column, query_string: Column) -> Column:
    """Digits (keypress) or CallStatus (call_status): from the form body when present and
    non-empty, else from the query string when present, else empty.  A keypress value is
    trimmed; an empty call status reads 'unknown'."""
    key = F.lit(None).cast("string")
    for of_kind, field in FIELD_OF_KIND.items():
        key = F.when(kind == of_kind, F.lit(field)).otherwise(key)
    filled = F.filter(F.array(form_field(form_body, key), form_field(query_string, key)), lambda v: v != "")
    sent = F.try_element_at(filled, F.lit(1))
    return (F.when(kind == "keypress", trim_ws(F.coalesce(sent, F.lit(""))))
            .when(kind == "call_status", F.coalesce(sent, F.lit("unknown"))))


def callback_action(kind: Column, value: Column) -> Column:
    return (F.when(kind == "call_status", F.lit("note"))
            .when(value == "1", F.lit("confirm"))
            .when(value == "2", F.lit("cancel"))
            .otherwise(F.lit("none")))


def parse_callbacks(events: DataFrame) -> DataFrame:
    """One row per keypress or call-status event: seq, kind, order_number, value, action
    (plus ts for downstream jobs).

    The value is exploded from an array of one, so that it is decoded once however often a job uses
    it: Spark copies a plain expression into every filter and column that names it."""
    calls = events.filter(F.col("kind").isin(*CALLBACK_KINDS))
    value = callback_value(F.col("kind"), F.col("form_body"), F.col("query_string"))
    with_value = calls.select("seq", "ts", "kind", "order_number", F.explode(F.array(value)).alias("value"))
    return with_value.withColumn("action", callback_action(F.col("kind"), F.col("value")))
