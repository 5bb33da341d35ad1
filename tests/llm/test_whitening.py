"""Whitening against numpy over the distinct vectors."""

import math

import numpy as np

from brickyard.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, .5, .25] + 4).astype(np.float32)
    vectors[200:] = vectors[7]                                # A third of all rows are copies of one.
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [], 0), (902, [1.0] * 5 + [math.nan], 0), (903, [1.0] * 5 + [None], 0),
             (904, [math.inf] * 6, 0), (905, [1.0] * 7, 0), (None, vectors[3].tolist(), 0)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()

    steps = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = {(r.id, r.component): r for r in got}
    assert len(got) == len(found) == 4 * 301 and {r.n for r in got} == {n}
    for k in range(4):
        want = (steps - sums / n) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        have = np.array([found[i, k + 1].whitened for i in range(300)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert math.isclose(found[0, k + 1].explained, values[-1 - k] / values.sum(), rel_tol=1e-9)
    assert [int(found[i, 1].deviation) for i in range(300)] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert max(r.identity_error for r in got) < 1e-9
    assert found[None, 2].whitened == found[3, 2].whitened


def test_values_whose_squares_pass_64_bits_stay_exact(spark):
    far = 2.0 ** 22
    rows = [(0, [far, 0.0], 0), (1, [-far, 0.0], 0), (2, [far, 1.0], 0), (3, [-far, 1.0], 0)]
    got = {(r.id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(abs(got[0, 1].whitened) - 1) < 1e-12 and abs(abs(got[0, 2].whitened) - 1) < 1e-12
    assert int(got[0, 1].deviation) == (4 * 2 ** 30) ** 2 + (2 * 256) ** 2


def test_tables_without_two_different_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_flat_dimensions_leave_fewer_components(spark):
    rows = [(i, [float(i), 1.0, 2.0], 0) for i in range(5)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
