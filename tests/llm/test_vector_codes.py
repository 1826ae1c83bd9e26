"""Vector codes against plain rounds that compare every part with every entry."""

import numpy as np
import pytest

from spreadlens.llm.vector_codes import assign, build, compress


@pytest.mark.parametrize("leaf", [1, 24])
def test_trees_assign_as_comparing_all(leaf):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (9, 3))
    points = centres[rng.integers(0, 9, 3000)] + rng.integers(-5, 6, (3000, 3))
    points[:900] = points[0]
    book = np.concatenate([centres, centres[:2], points[:3]])
    tree = build(points, leaf)
    found, sums, counts = assign(tree, book)
    nearest = ((tree.points[:, None] - book) ** 2).sum(2).argmin(1)
    assert (tree.points == points[tree.order]).all() and (found == nearest).all()
    assert (counts == np.bincount(nearest, minlength=len(book))).all()
    assert all((sums[i] == tree.points[nearest == i].sum(0)).all() for i in range(len(book)))


def test_centres_cover_their_nodes():
    points = np.random.default_rng(2).integers(-99, 99, (2000, 2))
    tree = build(points, 4)
    for level, below in zip(tree.levels, tree.levels[1:]):
        for i in np.flatnonzero(~level.leaf):
            own = below.parent == i
            centres = tree.points[below.start[own]]
            apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))
            assert (below.reach[own] <= level.reach[i] / 2).all() and (apart[~np.eye(len(centres), dtype=bool)] > level.reach[i] / 2).all()
            assert (tree.points[level.start[i]] == tree.points[below.start[own]]).all(1).any()


def plain(rows, parts, entries, rounds):
    kept = sorted((k, np.floor(np.array(v, float) * 256).astype(int)) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v))
    points = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        codes = np.array([[((books[p] - x[p]) ** 2).sum(1).argmin() for p in range(parts)] for x in points])
        if turn < rounds:
            books = np.array([[points[codes[:, p] == e, p].sum(0) // max(1, (codes[:, p] == e).sum()) if (codes[:, p] == e).any() else books[p, e] for e in range(len(books[p]))] for p in range(parts)])
    error = [sum(int(((books[p, c[p]] - x[p]) ** 2).sum()) for p in range(parts)) for c, x in zip(codes, points)]
    return {(k, tuple(c), e) for (k, _), c, e in zip(kept, codes.tolist(), error)}, books


def test_codes_and_codebooks_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6).astype("f4")]) for i in rng.permutation(300).tolist()]
    rows += [(400 + i, rows[0][1]) for i in range(300)]
    rows += [(-1, None), (-2, [0.1] * 5 + [None]), (-3, [float("nan")] + [0.0] * 5), (-4, [float("-inf")] + [0.0] * 5), (-5, [])]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<float>, own string, error int")
    coded, books = compress(table, parts=3, entries=8, rounds=2)
    want, want_books = plain(rows, 3, 8, 2)
    assert coded.columns == ["vec_id", "own", "code", "error"] and (books == want_books).all()
    assert {(r.vec_id, tuple(r.code), r.error) for r in coded.collect()} == want
    assert compress(table.limit(0))[0].count() == 0
    few, _ = compress(table.where("vec_id in (1, 2)").unionAll(table.where("vec_id = 1")), parts=2)
    assert [r.error for r in few.collect()] == [0, 0, 0]
