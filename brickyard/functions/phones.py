"""Dialable phone numbers under the shop's Indian numbering rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import trim_ws


def dial_number(phone: Column) -> Column:
    """Dialable form of a stored phone.  With ``digits`` the decimal digits in order, the
    first rule that fits wins:

    * 12 digits starting with 91 -> '+' + digits
    * exactly 10 digits          -> '+91' + digits
    * starts with '+' once trimmed -> the trimmed phone
    * anything else              -> the phone unchanged
    """
    digits = F.regexp_replace(phone, r"\P{Nd}", "")
    trimmed = trim_ws(phone)
    return (
        F.when((F.length(digits) == 12) & digits.startswith("91"), F.concat(F.lit("+"), digits))
        .when(F.length(digits) == 10, F.concat(F.lit("+91"), digits))
        .when(trimmed.startswith("+"), trimmed)
        .otherwise(phone)
    )


def shared_dial(phone: str) -> Column:
    """The dialable form of column ``phone`` by which people are told apart; NULL without a digit."""
    dial = dial_number(F.col(phone))
    return F.when(dial.rlike(r"\p{Nd}"), dial)
