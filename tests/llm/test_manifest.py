"""Merkle proofs against a plain version that holds every tree whole."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from brickyard.llm import manifest
from brickyard.llm.manifest import fold, merkle_proofs, proof_text, record_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """(root, siblings of every node in order, as one string)."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            paths[i] += "".join(nodes[n] for n in (at // 2 * 2, at // 2 * 2 + 1) if n != at and n < len(nodes))
            places[i] = at // 2
        nodes = [h(*nodes[n:n + 2]) for n in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    """{(group, key): (subroot, root, proof)} of (group, key, leaf) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1]))
    trees = [(name, list(of)) for name, of in groupby(rows, key=lambda r: r[0])]
    built = [plain_tree([leaf for _, _, leaf in of]) for _, of in trees]
    root, above = plain_tree([subroot for subroot, _ in built])
    return {(name, key): (subroot, root, path + up)
            for (name, of), (subroot, paths), up in zip(trees, built, above, strict=True)
            for (_, key, _), path in zip(of, paths, strict=True)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 2, "b": 3}, {"a": 70, "b": 16, "ü": 5, "Z": 64, None: 17}])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "WIDTH", 4)
    rows = [(lang, key * 3, h(str(lang), str(key))) for lang, n in sizes.items() for key in range(n)]
    got = merkle_proofs(spark.createDataFrame(rows[::-1], "lang string, id bigint, leaf string"), "lang", ["id"], "leaf")
    got = got.withColumn("proof", proof_text(F.col("path"))).withColumn("folded", fold(F.col("leaf"), F.col("path")))
    got = got.withColumn("wrong", fold(F.lit("0" * 64), F.col("path"))).collect()
    assert {(r.lang, r.id): (r.subroot, r.root, r.proof) for r in got} == plain_proofs(rows)
    assert len(got) == len(rows) and all(r.folded == r.root != r.wrong for r in got)


def test_record_digest_tells_null_from_text(spark):
    rows = [(1, "é", None), (None, "", "-"), (None, None, "a" * 300_000)]
    got = [r.d for r in spark.createDataFrame(rows, "a bigint, b string, c string").select(
        record_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).collect()]
    assert got == [h("1:1", "2:é", "-"), h("-", "0:", "1:-"), h("-", "-", "300000:", "a" * 300_000)]


def test_repeated_rows_null_keys_taken_names_and_empty_tables(spark):
    schema = "tree string, id bigint, leaf string, Root string"
    rows = [("a", 1, h("x"), "replaced"), ("a", 1, h("x"), None), ("a", None, h("y"), None)]
    got = merkle_proofs(spark.createDataFrame(rows, schema), "tree", ["id"], "leaf")
    assert got.columns == ["tree", "id", "leaf", "path", "subroot", "root"]
    assert {r.root for r in got.collect()} == {h(h(h("y"), h("x")), h(h("x")))} and got.count() == 3
    assert merkle_proofs(spark.createDataFrame([], schema), "tree", ["id"], "leaf").collect() == []
