import itertools
from collections import defaultdict

import pytest

from spreadlens.operators import cascade

W = {"RT": 1.0, "QT": 1.0, "RP": 0.5}

DIAMONDS = [
    (2, 1, "QT"), (3, 1, "RP"), (4, 3, "RP"), (4, 2, "QT"),
    (102, 101, "QT"), (103, 101, "RP"), (104, 103, "RP"), (104, 102, "QT"),
    (5, 4, "QT"), (5, 104, "RP"),
]
TREE = [(2, 1, "QT"), (3, 1, "RP"), (4, 1, "RT"), (5, 2, "QT"), (6, 2, "RT"), (7, 3, "RT"), (8, 5, "QT"), (9, 5, "RP"), (10, 5, "RT")]
GRAFT = TREE + [(1, 0, "RP")]


def _links(spark, edges):
    return spark.createDataFrame(edges, "child_id bigint, parent_id bigint, link_type string")


def _paths(edges):
    """Brute force: every downward path from each vertex, as (length, deepest weight)."""
    kids = defaultdict(list)
    for c, p, t in {(c, p): (c, p, t) for c, p, t in edges}.values():
        kids[p].append((c, W[t]))
    out = defaultdict(list)

    def walk(root, node, d):
        for c, w in kids[node]:
            out[root].append((d, w))
            walk(root, c, d + 1)

    for v in list(kids):
        walk(v, v, 1)
    return out


def _measures(spark, edges):
    return {r["id"]: r for r in cascade.discussion_measures(_links(spark, edges)).collect()}


def test_diamonds(spark):
    m = _measures(spark, DIAMONDS)
    expect = {1: (2.75, 6), 2: (1.5, 2), 3: (1, 2), 4: (1, 1), 101: (2.5, 6), 102: (1.25, 2), 103: (0.75, 2), 104: (0.5, 1)}
    for v, (md, pd) in expect.items():
        assert (m[v]["md"], m[v]["pd"]) == (md, pd)
    assert set(m) == set(expect)


def test_tree_and_graft(spark):
    m = _measures(spark, TREE)
    assert {v: (m[v]["md"], m[v]["pd"]) for v in m} == {1: (4.625, 9), 2: (3.25, 5), 3: (1, 1), 5: (2.5, 3)}
    g = _measures(spark, GRAFT)
    assert (g[0]["md"], g[0]["pd"]) == (2.8125, 10)
    assert g[0]["harmonic_visibility"] == pytest.approx(3.375)


def test_against_brute_force(spark):
    for edges in (DIAMONDS, TREE, GRAFT):
        m = _measures(spark, edges)
        for v, paths in _paths(edges).items():
            assert m[v]["md"] == pytest.approx(sum(w / 2 ** (d - 1) for d, w in paths))
            assert m[v]["pd"] == len(paths)
            assert m[v]["harmonic_visibility"] == pytest.approx(sum(w / d for d, w in paths))
            assert 0 < m[v]["md"] <= m[v]["pd"]


def test_edges_overwrite(spark):
    inter = spark.createDataFrame(
        [(2, 1, 7, "RT"), (2, 1, 7, "QT"), (3, 1, 8, "QT"), (3, 1, 8, "RP"), (3, 1, 8, "RP")],
        "post_id bigint, target_id bigint, user_id bigint, type string",
    )
    got = {(r["child_id"], r["parent_id"]): r["link_type"] for r in cascade.cascade_edges(inter).collect()}
    assert got == {(2, 1): "QT", (3, 1): "RP"}


def test_descendants_and_ancestors(spark):
    links = _links(spark, DIAMONDS)
    desc = {(r["seed_id"], r["descendant_id"]): (r["min_distance"], r["paths"]) for r in cascade.descendants(links).collect()}
    assert desc[(1, 4)] == (2, 2)
    assert desc[(1, 5)] == (3, 2)
    m = _measures(spark, DIAMONDS)
    for seed in m:
        assert sum(p for (s, _), (_, p) in desc.items() if s == seed) == m[seed]["pd"]
    anc = {(r["seed_id"], r["ancestor_id"]): (r["min_distance"], r["max_distance"]) for r in cascade.ancestors(links).collect()}
    assert anc[(5, 1)] == (3, 3)
    assert anc[(5, 101)] == (3, 3)
    assert anc[(4, 1)] == (2, 2)
    assert anc[(5, 104)] == (1, 1)
    # Brute force: every (seed, ancestor) pair by walking up.
    parents = defaultdict(set)
    for c, p, _ in DIAMONDS:
        parents[c].add(p)
    want = {}
    for seed in list(parents):
        frontier, d = {seed}, 0
        while frontier:
            d += 1
            frontier = set(itertools.chain.from_iterable(parents.get(x, ()) for x in frontier))
            for a in frontier:
                lo, hi = want.get((seed, a), (d, d))
                want[(seed, a)] = (min(lo, d), max(hi, d))
    assert anc == want


def test_expand_and_vertex_depths(spark):
    links = _links(spark, DIAMONDS)
    rows = {(r["root_id"], r["parent_id"], r["child_id"]) for r in cascade.expand_from_roots(links).collect()}
    assert (1, 4, 5) in rows and (101, 104, 5) in rows
    assert len([r for r in rows if r[0] == 1]) == 5
    assert len([r for r in rows if r[0] == 101]) == 5
    depths = {r["id"]: (r["root"], r["depth"]) for r in cascade.vertex_depths(links).collect()}
    assert depths[1] == (True, 0) and depths[4] == (False, 2) and depths[5] == (False, 3)


def test_graft(spark):
    links = _links(spark, TREE)
    recorded = _links(spark, [(1, 0, "RP"), (2, 1, "RT")])
    merged, out = cascade.cascade_graft(links, recorded)
    got = {r["id"]: (r["root"], r["depth"], r["grafted"]) for r in out.collect()}
    assert got[0] == (True, 0, True)
    assert got[1] == (False, 1, True)
    assert got[8] == (False, 4, True)
    assert {(r["child_id"], r["parent_id"]): r["link_type"] for r in merged.collect()}[(2, 1)] == "QT"


def test_a_cycle_is_refused_but_edges_out_of_order_are_not(spark):
    with pytest.raises(ValueError):
        cascade.discussion_measures(_links(spark, [(2, 1, "RP"), (3, 2, "RP"), (1, 3, "RP"), (9, 3, "RT")]))
    rows = cascade.discussion_measures(_links(spark, [(1, 5, "RP"), (7, 1, "RP")])).collect()
    assert {r["id"]: r["pd"] for r in rows} == {5: 2, 1: 1}


def test_an_empty_graph_gives_empty_measures_and_zeros(spark):
    links = _links(spark, TREE).limit(0)
    posts = spark.createDataFrame([(1,), (2,)], "post_id long")
    for walk in (cascade.discussion_measures, cascade.expand_from_roots, cascade.ancestors, cascade.descendants, cascade.vertex_depths, cascade.root_depth_profile):
        assert walk(links).count() == 0
    assert {(r["id"], r["md"], r["pd"]) for r in cascade.cascade_attach(posts, links).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    merged, grafted = cascade.cascade_graft(links, _links(spark, [(2, 1, "RP")]))
    assert merged.count() == 1 and {r["id"] for r in grafted.where("grafted").collect()} == {1, 2}
