"""Similar vectors against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from quantfold.llm import vectors as v


def expected(rows: list[tuple[int, list | None]], at_least: float) -> dict[int, tuple[int, int, bool]]:
    usable = {i: np.array(x, float) for i, x in rows if x and all(c is not None and np.isfinite(c) for c in x) and any(x)}
    near = {i: {j for j, y in usable.items() if j != i and len(x) == len(y)
                and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= at_least} for i, x in usable.items()}
    low = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            m = min([low[i], *(low[j] for j in others)])
            changed |= m < low[i]
            low[i] = m
    return {i: (len(near.get(i, ())), low[i], low[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block", [4096, 40])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(v, "BLOCK", block)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(260, 16))
    points[100:160] = points[3] + 0.2 * rng.normal(size=(60, 16))
    points[160:180] = points[7]
    points[180:190] = 3 * points[8]
    rows = [(int(i * 17 % 1009), [float(np.float32(c)) for c in p]) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None, *[1.0] * 15]), (2004, [float("nan")] * 16),
             (2005, [float("inf")] * 16), (2006, [1.0, 2.0]), (2007, [2.0, 4.0]), (2008, [1e38] * 16), (2009, [1.0] * 16)]
    frame = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<float>, n long")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in v.similar_vectors(frame).collect()}
    assert got == expected(rows, 0.95)


def test_tree_join_finds_all_pairs():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    a = v.unit(list(centres[rng.integers(0, 12, 500)] + 0.3 * rng.normal(size=(500, 8))))
    b = v.unit(list(centres[rng.integers(0, 12, 300)] + 0.3 * rng.normal(size=(300, 8))))
    left, right = v.CoverTree(a, v.cover_path(a)), v.CoverTree(b, v.cover_path(b))
    for at_least in (0.5, 0.9, 0.99):
        assert (v.linked_pairs(left, right, at_least) == (a @ b.T >= at_least)).all()


def test_points_of_a_node_lie_side_by_side_within_its_radius():
    rng = np.random.default_rng(5)
    points = v.unit(rng.normal(size=(6, 8))[rng.integers(0, 6, 300)] + 0.2 * rng.normal(size=(300, 8)))
    tree = v.CoverTree(points, v.cover_path(points))
    assert (tree.points == points[tree.order]).all()
    for centres, radii, node in zip(tree.centres, tree.radii, tree.node):
        assert (np.diff(node) >= 0).all() and node[-1] == len(centres) - 1
        assert (np.linalg.norm(tree.points - points[centres[node]], axis=1) <= radii[node] + 1e-6).all()


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (1, 1), (300, 2)])
def test_tree_join_of_small_and_equal_blocks(sizes):
    one = v.unit(np.ones((1, 8)))
    left, right = (v.CoverTree(np.repeat(one, n, axis=0), np.zeros((n, len(v.RADII)), np.int64)) for n in sizes)
    linked = v.linked_pairs(left, right, 0.95)
    assert linked.shape == sizes and linked.all()


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.01]), (7, [0.0, 1.0]), (9, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((tuple(r) for r in v.similar_vectors(frame).collect()), key=str)
    assert got == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (7, 0, 7, True), (9, 0, 9, True), (None, 2, 2, False)]


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert v.similar_vectors(frame).count() == 0
