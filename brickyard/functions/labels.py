"""Customer-facing labels of an order, as the tracking page shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import rupee_text


def status_label(status: Column) -> Column:
    """Status with '_' shown as a space; NULL or empty reads 'pending'."""
    shown = F.when(status.isNull() | (status == ""), F.lit("pending")).otherwise(status)
    return F.translate(shown, "_", " ")


def payment_label(payment_method: Column) -> Column:
    return F.when(payment_method == "online", F.lit("Online Payment")).otherwise(
        F.lit("Cash on Delivery"))


def total_text(total_amount: Column) -> Column:
    return rupee_text(F.coalesce(total_amount, F.lit(0)))


def date_label(ts: Column) -> Column:
    """Day-first local date and time, e.g. '5/1/2024, 2:30:00 pm'."""
    return F.concat(F.date_format(ts, "d/M/yyyy, h:mm:ss "), F.lower(F.date_format(ts, "a")))
