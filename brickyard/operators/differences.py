"""Record-by-record difference of two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """``(key, change, changed_columns)`` of every record that is not the same in both.

    ``change`` is 'added', 'removed' or 'changed'; for the last, ``changed_columns`` names the columns
    whose values differ, in alphabetical order, null equalling null.  ``key`` is unique in each state."""
    values = sorted(c for c in before.columns if c != key)
    old = before.select(F.col(key), F.struct(*values).alias("_old"))
    new = after.select(F.col(key), F.struct(*values).alias("_new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.size(differing) > 0, F.lit("changed")))
    return (old.join(new, key, "full").withColumn("change", change).filter(F.col("change").isNotNull())
            .select(key, "change", F.when(F.col("change") == "changed", differing)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))
