import numpy as np
import pytest

from shelfwise.llm.near_vectors import RecallError, near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute_force(rows: list[tuple], limit: float) -> dict[int, tuple[int, int, bool]]:
    component, linked = {row[0]: row[0] for row in rows}, {row[0]: 0 for row in rows}
    units = {}
    for i, vector, label, _ in rows:
        if vector is not None and label is not None and None not in vector:
            x = np.array(vector, np.float32).astype(float)
            if np.isfinite(x).all() and x.any():
                units[i] = label, x / np.linalg.norm(x)
    for i, (label, x) in units.items():
        for k, (other, y) in units.items():
            if i != k and label == other and len(x) == len(y) and x @ y >= limit:
                linked[i] += 1
                low, high = sorted((component[i], component[k]))
                component = {j: low if c == high else c for j, c in component.items()}
    return {i: (linked[i], component[i], component[i] == i) for i in component}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random, rows = np.random.default_rng(3), []
    for group in range(60):
        center = random.normal(size=32)
        for _ in range([1, 1, 2, 3, 40][group % 5]):
            rows.append((len(rows) * 7 % 10_007, (center + random.normal(size=32) * 0.15).tolist(), group % 3, "x"))
    rows += [(20_000 + i, rows[5][1], rows[5][2], "x") for i in range(30)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [nan] * 32, [inf] * 32, [1.0, None], [1.0, 1.0], [2.0, 2.0]]
    rows += [(30_000 + i, vector, 1, None) for i, vector in enumerate(odd)] + [(40_000, rows[0][1], None, None)]
    found = {r.vec_id: tuple(r)[1:] for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    assert found == brute_force(rows, 0.93)


def test_an_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_groups_are_joined_by_links_across(spark):
    # Cosines of 0.99 inside each group, and of 0.94 from one to the other.
    random = np.random.default_rng(8)
    first, side = np.linalg.qr(random.normal(size=(64, 2)))[0].T
    centers = [first, 0.95 * first + (1 - 0.95**2) ** 0.5 * side]
    rows = [(i, (centers[i % 2] + random.normal(size=64) * 0.0125).tolist(), 1, None) for i in range(1200)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA), 0.93, audited=0).collect()
    units = np.array([row[1] for row in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    assert {r.component_id for r in found} == {0}
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_pairs_in_a_crowd_are_found(spark):
    # All vectors lie near one direction, so that their signatures begin alike.
    random = np.random.default_rng(9)
    vectors = random.normal(size=(6000, 64)) + 1.5 * np.ones(64)
    vectors[3000:] = vectors[:3000] + random.normal(size=(3000, 64)) * 0.1
    rows = [(i, vector.tolist(), 1, None) for i, vector in enumerate(vectors)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA), 0.98, audited=0).collect()
    assert np.mean([r.component_id == r.vec_id % 3000 and r.n_links == 1 for r in found]) > 0.98


def test_missing_links_are_an_error(spark):
    rows = [(i, [1.0, i / 1000], 1, None) for i in range(20)]
    with pytest.raises(RecallError):
        near_vector_groups(spark.createDataFrame(rows, SCHEMA), max_rounds=0)
