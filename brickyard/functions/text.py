"""Text, money and time expressions used across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the shop's forms strip it: ASCII space and controls \t \n \v \f \r, the
# information separators \x1c-\x1f, and the Unicode space characters.  Spark's trim() only
# removes the plain space, so trimming goes through this class instead.
WHITE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029"
    "\\u202F\\u205F\\u3000]"
)
_EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# Statuses that do not count toward revenue, compared exactly (case-sensitive, untrimmed).
NON_BILLABLE_STATUSES = ("cancelled", "rejected")


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space (NULL stays NULL)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_key(col: Column, placeholder: str | None = None, case: str | None = None) -> Column:
    """Normalize a lookup key: NULL or empty becomes ``placeholder`` (if given), then trim,
    then optionally fold case (``"upper"`` for order numbers, ``"lower"`` for login emails)."""
    out = col
    if placeholder is not None:
        out = F.when(col.isNull() | (col == ""), F.lit(placeholder)).otherwise(col)
    out = trim_ws(out)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return out


def billable(status: Column) -> Column:
    """True for orders that count toward revenue: status known and not cancelled/rejected."""
    return status.isNotNull() & ~status.isin(*NON_BILLABLE_STATUSES)


def indian_grouping(whole: Column) -> Column:
    """Integer as text with Indian digit grouping: last three digits, then pairs.

    1234567 -> '12,34,567'; negatives keep a leading '-'.
    """
    digits = F.abs(whole.cast("decimal(38,0)")).cast("string")
    n = F.length(digits)
    head = F.substring(digits, F.lit(1), n - 3)
    tail = F.substring(digits, -3, 3)
    grouped_head = F.regexp_replace(head, r"(\d)(?=(\d{2})+$)", "$1,")
    body = F.when(n <= 3, digits).otherwise(F.concat(grouped_head, F.lit(","), tail))
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(whole.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body))


def round_half_up_whole(amount: Column) -> Column:
    """Round to a whole number with halves toward positive infinity (2.5 -> 3, -2.5 -> -2)."""
    return F.floor(amount.cast("decimal(38,6)") + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")


def rupee_text(amount: Column) -> Column:
    """'Rs ' + the amount rounded half toward +inf, with Indian grouping ('Rs 12,34,568')."""
    return F.concat(F.lit("Rs "), indian_grouping(round_half_up_whole(amount)))


def timestamp_text(ts: Column, null_text: str | None = None) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss', adding '.ffffff' only when microseconds are
    non-zero.  NULL becomes ``null_text`` (or stays NULL)."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    text = F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    if null_text is None:
        return text
    return F.coalesce(text, F.lit(null_text))
