"""Catalog jobs: storefront listing, categories, inventory, low stock, and table upkeep
(change-log maintenance and start-up seeding)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.ranking import report_pos, with_position
from brickyard.session import materialize

MATERIAL_COLUMNS = ["id", "name", "category", "price", "unit", "stock", "image_url",
                    "description", "active", "created_at", "updated_at"]

# Declared text limits of the materials table (characters).
NAME_MAX, CATEGORY_MAX, UNIT_MAX = 100, 50, 20


def largest_id(df: DataFrame, col: str = "id") -> int:
    """The largest id in a table (0 when empty): one scalar, read before new ids are given."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def like_pattern(search: str) -> str:
    """'%' + search + '%' for a case-sensitive LIKE that keeps the user's '%' and '_'
    wildcards.  A backslash escapes only '%', '_' or another backslash; before any other
    character (or at the end) it is dropped, as the shop's database reads it."""
    out, i = [], 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            nxt = search[i + 1] if i + 1 < len(search) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
            elif nxt:
                out.append(nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def catalog_order() -> list[Column]:
    return [F.col("category").asc_nulls_last(), F.col("name").asc(), F.col("id").asc()]


def browse_catalog(materials: DataFrame, category: str = "", search: str = "") -> DataFrame:
    """Storefront listing: listed materials, optionally one exact category and a name search,
    numbered by category (NULL last), name and id."""
    kept = materials.filter(F.col("active") == 1)
    if category:
        kept = kept.filter(F.col("category") == F.lit(category))
    if search:
        kept = kept.filter(F.col("name").like(like_pattern(search)))
    cols = ["id", "name", "category", "price", "unit", "stock", "image_url", "description"]
    return with_position(kept.select(*cols), catalog_order()).select(report_pos(), *cols)


def list_categories(materials: DataFrame) -> DataFrame:
    """Distinct categories of listed materials, NULL kept as one value, numbered ascending
    by code point with NULL last."""
    cats = materials.filter(F.col("active") == 1).select("category").distinct()
    return with_position(cats, [F.col("category").asc_nulls_last()]).select(report_pos(), "category")


def inventory_listing(materials: DataFrame) -> DataFrame:
    """Every material, listed rows first, then by category (NULL last), name and id."""
    order = [F.col("active").desc_nulls_first(), F.col("category").asc_nulls_last(),
             F.col("name").asc(), F.col("id").asc()]
    return with_position(materials.select(*MATERIAL_COLUMNS), order).select(
        report_pos(), *MATERIAL_COLUMNS)


def low_stock(materials: DataFrame, threshold: int = 50) -> DataFrame:
    """Listed materials with known stock strictly below ``threshold``, whatever the unit."""
    return (materials.filter((F.col("active") == 1) & F.col("stock").isNotNull()
                             & (F.col("stock") < threshold))
            .select("id", "name", "category", "unit", "stock"))


def _valid_listing(changes: DataFrame) -> Column:
    return (F.col("name").isNotNull() & F.col("price").isNotNull()
            & (F.length("name") <= NAME_MAX)
            & (F.coalesce(F.length("category"), F.lit(0)) <= CATEGORY_MAX)
            & (F.coalesce(F.length("unit"), F.lit(0)) <= UNIT_MAX))


def _grown_catalog(materials: DataFrame, changes: DataFrame, id_base: int | None = None) -> DataFrame:
    """The materials and those that ``changes`` add, whose ``_born`` is the seq of their change."""
    base = materials.select(*MATERIAL_COLUMNS)
    adds = changes.filter((F.col("action") == "add") & _valid_listing(changes))
    numbered = with_position(adds, [F.col("seq").asc()], name="_n")
    added = numbered.select(
        (F.lit(largest_id(materials) if id_base is None else id_base)
         + F.col("_n")).cast("bigint").alias("id"),
        "name", "category", "price", "unit", "stock",
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.lit(1).alias("active"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.col("seq").alias("_born"))
    return base.withColumn("_born", F.lit(None).cast("bigint")).unionByName(added)


def _effective_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The edits and hides that reach a material which exists when they are applied."""
    targeted = changes.filter(
        ((F.col("action") == "edit") & _valid_listing(changes)) | (F.col("action") == "hide"))
    born = rows.select(F.col("id").alias("material_id"), "_born")
    return (targeted.join(born, "material_id")
            .filter(F.col("_born").isNull() | (F.col("_born") < F.col("seq"))))


def price_changes(materials: DataFrame, changes: DataFrame) -> DataFrame:
    """(material_id, seq, ts, price) of every add and edit that takes effect, new materials with the
    ids they are given."""
    rows = materialize(_grown_catalog(materials, changes), "grown-catalog")
    added = rows.filter("_born is not null").select(
        F.col("id").alias("material_id"), F.col("_born").alias("seq"), F.col("created_at").alias("ts"), "price")
    edits = _effective_changes(rows, changes).filter("action = 'edit'")
    return added.unionByName(edits.select("material_id", "seq", "ts", "price"))


def maintain_catalog(materials: DataFrame, changes: DataFrame,
                     id_base: int | None = None) -> DataFrame:
    """Apply a change log (one row per distinct ``seq``) to the materials snapshot.

    The result equals applying the changes one at a time in ``seq`` order: valid adds get
    ids above the largest so far in seq order; an edit or hide only reaches a material that
    exists when it is applied (in the snapshot, or added by an earlier change); the last
    edit sets the listing fields, the last edit-or-hide sets ``active`` and ``updated_at``.
    ``id_base`` is the largest id so far, for a caller that passes only the rows the
    changes name.
    """
    rows = _grown_catalog(materials, changes, id_base)
    applied = _effective_changes(rows, changes)
    is_edit = F.col("action") == "edit"
    listing = F.struct(
        F.col("name"), F.col("category"), F.col("price"), F.col("unit"), F.col("stock"),
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        F.coalesce("description", F.lit("")).alias("description"))
    folded = applied.groupBy("material_id").agg(
        F.max_by(F.when(is_edit, listing), F.when(is_edit, F.col("seq"))).alias("_edit"),
        F.max_by(F.when(is_edit, F.coalesce("active", F.lit(1))).otherwise(F.lit(0)),
                 F.col("seq")).alias("_active"),
        F.max_by(F.col("ts"), F.col("seq")).alias("_ts"))
    out = rows.join(folded, rows["id"] == folded["material_id"], "left")
    edited = F.col("_edit").isNotNull()

    def pick(field: str) -> Column:
        return F.when(edited, F.col(f"_edit.{field}")).otherwise(F.col(field)).alias(field)

    return out.select(
        "id", pick("name"), pick("category"), pick("price"), pick("unit"), pick("stock"),
        pick("image_url"), pick("description"),
        F.when(F.col("material_id").isNotNull(), F.col("_active")).otherwise(
            F.col("active")).alias("active"),
        "created_at",
        F.when(F.col("material_id").isNotNull(), F.col("_ts")).otherwise(
            F.col("updated_at")).alias("updated_at"))


def seed_catalog(materials: DataFrame, seed: DataFrame, patches: DataFrame | None,
                 run_time: Column, force: bool = False) -> DataFrame:
    """Idempotent start-up seeding.

    ``seed`` has (pos, name, category, price, unit, stock, image_url, description) with
    ``pos`` the list order.  A seed row is inserted when no material (hidden ones included)
    has its lower-cased name; of seed rows sharing a name the first counts.  ``patches`` has
    (name, new_image, old_image, description): a material with that lower-cased name gets
    the new image and description when ``force``, or when its image is NULL, empty or the
    known old image.  ``updated_at`` is never touched by a patch.
    """
    base = materials.select(*MATERIAL_COLUMNS)
    firsts = (seed.withColumn("_key", F.lower("name"))
              .withColumn("_first", F.min("pos").over(Window.partitionBy("_key")))
              .filter(F.col("pos") == F.col("_first")))
    present = base.select(F.lower("name").alias("_key")).distinct()
    missing = firsts.join(present, "_key", "left_anti")
    numbered = with_position(missing, [F.col("pos").asc()], name="_n")
    inserted = numbered.select(
        (F.lit(largest_id(base)) + F.col("_n")).cast("bigint").alias("id"), "name", "category",
        F.col("price").cast("decimal(10,2)").alias("price"), "unit",
        F.col("stock").cast("int").alias("stock"), "image_url", "description",
        F.lit(1).alias("active"), run_time.alias("created_at"), run_time.alias("updated_at"))
    rows = base.unionByName(inserted)
    if patches is None:
        return rows
    fix = patches.select(F.lower("name").alias("_key"), "new_image", "old_image",
                         F.col("description").alias("_desc"))
    joined = rows.join(fix, F.lower(rows["name"]) == fix["_key"], "left")
    hit = F.col("_key").isNotNull() & (
        F.lit(force) | F.col("image_url").isNull() | (F.col("image_url") == "")
        | (F.col("image_url") == F.col("old_image")))
    return joined.select(
        "id", "name", "category", "price", "unit", "stock",
        F.when(hit, F.col("new_image")).otherwise(F.col("image_url")).alias("image_url"),
        F.when(hit, F.col("_desc")).otherwise(F.col("description")).alias("description"),
        "active", "created_at", "updated_at")
