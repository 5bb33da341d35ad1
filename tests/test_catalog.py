import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from brickyard.operators import catalog
from brickyard.sources.tables import SCHEMAS, read_log, read_table

COLS = ["id", "name", "category", "price", "unit", "stock", "image_url", "description",
        "active", "created_at", "updated_at"]


def _rows(path, cols):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')")
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def serial(materials, changes):
    table = {m["id"]: dict(m) for m in materials}
    next_id = max(table, default=0)
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        valid = (c["name"] is not None and c["price"] is not None and len(c["name"]) <= 100
                 and len(c["category"] or "") <= 50 and len(c["unit"] or "") <= 20)
        if c["action"] == "add" and valid:
            next_id += 1
            table[next_id] = {"id": next_id, "name": c["name"], "category": c["category"],
                              "price": c["price"], "unit": c["unit"], "stock": c["stock"],
                              "image_url": c["image_url"] or "",
                              "description": c["description"] or "", "active": 1,
                              "created_at": c["ts"], "updated_at": c["ts"]}
        elif c["action"] == "edit" and valid and c["material_id"] in table:
            table[c["material_id"]].update(
                name=c["name"], category=c["category"], price=c["price"], unit=c["unit"],
                stock=c["stock"], image_url=c["image_url"] or "",
                description=c["description"] or "",
                active=1 if c["active"] is None else c["active"], updated_at=c["ts"])
        elif c["action"] == "hide" and c["material_id"] in table:
            table[c["material_id"]].update(active=0, updated_at=c["ts"])
    return table


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_maintain_catalog_matches_serial_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = serial(_rows(f"{data_dir}/materials.parquet", COLS),
                  _rows(f"{data_dir}/material_changes.parquet",
                        ["seq", "ts", "action", "material_id"] + COLS[1:9]))
    got = catalog.maintain_catalog(read_table(spark, data_dir, "materials"),
                                   read_log(spark, data_dir, "material_changes"))
    assert {r.id: tuple(r) for r in got.collect()} == {
        k: tuple(v[c] for c in COLS) for k, v in want.items()}


def _materials(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(i, n, "Sand", Decimal("10.00"), "cft", 5, img, "d", a, t, t)
            for i, n, img, a in rows]
    return spark.createDataFrame(full, SCHEMAS["materials"])


def _seed(spark, names):
    rows = [(i + 1, n, "Sand", Decimal("20.00"), "cft", 100, "seed.png", "seeded")
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "pos int, name string, category string, "
                                       "price decimal(10,2), unit string, stock int, "
                                       "image_url string, description string")


def test_seed_inserts_missing_names_once_and_is_idempotent(spark):
    # Invented starter rows; 'GRAVEL' is hidden and still counts as present.
    materials = _materials(spark, [(1, "GRAVEL", None, 0), (2, "Loader", "old.png", 1),
                                   (3, "Tipper", "mine.png", 1)])
    seed = _seed(spark, ["Gravel", "Brick", "brick", "Slab"])
    patches = spark.createDataFrame(
        [("loader", "new.png", "old.png", "fresh"), ("tipper", "new2.png", "old2.png", "x")],
        "name string, new_image string, old_image string, description string")
    run = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    once = catalog.seed_catalog(materials, seed, patches, run)
    rows = {r.id: r for r in once.collect()}
    assert sorted((r.id, r.name) for r in rows.values()) == [
        (1, "GRAVEL"), (2, "Loader"), (3, "Tipper"), (4, "Brick"), (5, "Slab")]
    assert (rows[2].image_url, rows[2].description) == ("new.png", "fresh")
    assert rows[3].image_url == "mine.png"
    assert rows[2].updated_at == dt.datetime(2024, 1, 1)
    twice = catalog.seed_catalog(once, seed, patches, run)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in rows.values())
    forced = {r.id: r.image_url for r in
              catalog.seed_catalog(materials, seed, patches, run, force=True).collect()}
    assert forced[3] == "new2.png"


def test_like_pattern_keeps_wildcards():
    assert catalog.like_pattern("M_S") == "%M_S%"
    assert catalog.like_pattern(r"a\b") == "%ab%"
    assert catalog.like_pattern(r"50\%") == r"%50\%%"


def test_browse_search_is_case_sensitive(spark):
    materials = _materials(spark, [(1, "M-Sand", None, 1), (2, "P-Sand", None, 1),
                                   (3, "sand bag", None, 1), (4, "M Sand", None, 0)])
    names = lambda s: [r.name for r in catalog.browse_catalog(materials, "", s).collect()]
    assert names("sand") == ["sand bag"]
    assert names("M_S") == ["M-Sand"]
    assert sorted(names("Sand")) == ["M-Sand", "P-Sand"]
