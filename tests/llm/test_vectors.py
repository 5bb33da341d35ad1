import numpy as np
from pyspark.sql import functions as F

from brickyard.llm.nearest_vectors import nearest_by_inner_product
from brickyard.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def made_vectors(count=300, size=16):
    """Random directions, near copies of some, equal ones, and vectors that cannot be compared."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(count, size))
    rows[40:60] = rows[7] + rng.normal(size=(20, size)) * 0.02
    rows[60:63] = rows[5]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [1.0, 2.0]]
    return [(i, [float(x) for x in np.float32(r)], "x") for i, r in enumerate(rows)] + \
           [(count + i, v, None) for i, v in enumerate(odd)]


def test_nearest_vectors_reach_brute_force(spark):
    made = made_vectors()
    found = nearest_by_inner_product(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 10 == 0, 20).collect()
    points = np.array([v for _, v, _ in made[:300]])
    hits = 0
    for q in range(0, 300, 10):
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        scores = points @ points[q]
        assert np.allclose([r["score"] for r in mine], [scores[r["vec_id"]] for r in mine])
        keys = [(-r["score"], r["vec_id"]) for r in mine]
        assert keys == sorted(keys)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 20 * 30
    assert not [r for r in found if 300 <= r["vec_id"] < 305]


def test_few_vectors_are_all_found(spark):
    rows = [(i, [1.0, float(i)], "x") for i in range(6)] + [(0, [1.0, 0.0], "x")]
    found = nearest_by_inner_product(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 20).collect()
    assert [(r["vec_id"], r["rank"]) for r in sorted(found, key=lambda r: r["rank"])] == \
        [(i, i) for i in range(1, 6)]
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_by_inner_product(empty, F.lit(True), 20).count() == 0
    assert similar_vectors(empty).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    made = made_vectors()
    found = {r["id"]: r for r in similar_vectors(spark.createDataFrame(made, SCHEMA), block_rows=8).collect()}
    points = np.array([v for _, v, _ in made[:300]])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert len(found) == len(made)
    for i in range(300):
        assert found[i]["n_links"] == links[i].sum() - 1
    assert {found[i]["component_id"] for i in range(40, 60)} == {7}
    assert {found[i]["component_id"] for i in range(60, 63)} == {5}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(300, 306))
