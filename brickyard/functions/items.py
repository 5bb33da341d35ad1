"""Packed item text: the flat 'name|qty|unit|price;;...' form of an order's lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_SEPARATOR = ";;"
FIELD_SEPARATOR = "|"


def packed_piece(name: Column, qty: Column, unit: Column, price: Column) -> Column:
    """One line as 'name|qty|unit|price' (price with two decimals); NULL if any field is NULL."""
    return F.concat(name, F.lit(FIELD_SEPARATOR), qty.cast("bigint").cast("string"),
                    F.lit(FIELD_SEPARATOR), unit, F.lit(FIELD_SEPARATOR),
                    price.cast("decimal(38,2)").cast("string"))


def unpack_items(items_raw: Column) -> Column:
    """Read packed text back into array<struct<name, qty, unit, price>> of strings.

    Pieces split on ';;', fields on '|'; only pieces with exactly four fields are kept.
    NULL text gives an empty array."""
    pieces = F.split(items_raw, ";;", -1)
    fields = F.transform(pieces, lambda p: F.split(p, r"\|", -1))
    well_formed = F.filter(fields, lambda f: F.size(f) == 4)
    records = F.transform(well_formed, lambda f: F.struct(
        f[0].alias("name"), f[1].alias("qty"), f[2].alias("unit"), f[3].alias("price")))
    empty = F.array().cast("array<struct<name:string,qty:string,unit:string,price:string>>")
    return F.when(items_raw.isNull(), empty).otherwise(records)
