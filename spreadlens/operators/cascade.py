"""The cascade graph: edges, vertices and the measures that walk it.

The graph is a DAG (a parent is always older than its child), not a forest:
a post that quotes one post and replies to another has two parents. Walks are
frontier loops: each round is one join of the current frontier with the edge
table and one aggregate with a partial phase, then the frontier is
checkpointed so a lost executor recomputes one round only. The only value
that reaches the driver is whether the frontier is empty. Cascades may have any
depth; edges that form a cycle, which would never end, are refused first.

Edges and frontiers are written as Parquet under the checkpoint folder, so each
round's join has a shuffle right below both sides: adaptive execution then
broadcasts small frontiers and splits the partition of a viral parent at run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage
from spreadlens.settings import INTERACTION_WEIGHTS

# When a (child, parent) pair carries several interaction types, the higher rank wins.
TYPE_RANK = {"RT": 1, "QT": 2, "RP": 3}


def edge_weight(link_type: Column) -> Column:
    w = F.lit(None).cast("double")
    for t, v in INTERACTION_WEIGHTS.items():
        w = F.when(link_type == t, F.lit(v)).otherwise(w)
    return w


def cascade_edges(interactions: DataFrame) -> DataFrame:
    """One edge per (child, parent) from interaction rows; RP beats QT beats RT."""
    rank = F.lit(None).cast("int")
    for t, r in TYPE_RANK.items():
        rank = F.when(F.col("type") == t, F.lit(r)).otherwise(rank)
    best = (
        interactions.select(F.col("post_id").alias("child_id"), F.col("target_id").alias("parent_id"), rank.alias("r"))
        .where(F.col("r").isNotNull() & F.col("child_id").isNotNull() & F.col("parent_id").isNotNull())
        .groupBy("child_id", "parent_id")
        .agg(F.max("r").alias("r"))
    )
    name = F.lit(None).cast("string")
    for t, r in TYPE_RANK.items():
        name = F.when(F.col("r") == r, F.lit(t)).otherwise(name)
    return best.select("child_id", "parent_id", name.alias("link_type"))


def _unique_edges(links: DataFrame) -> DataFrame:
    """Edges with repeated rows collapsed (equal (child, parent) rows are copies)."""
    return links.select("child_id", "parent_id", "link_type").dropDuplicates(["child_id", "parent_id"])


def cascade_vertices(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Every stored post, child and parent once: root, is_post and placeholder flags.

    One union and one aggregate with a partial phase (a hot parent is combined
    map-side), no joins.
    """
    tagged = (
        posts.select(F.col("post_id").alias("id"), F.lit(True).alias("p"), F.lit(False).alias("c"))
        .unionByName(links.select(F.col("child_id").alias("id"), F.lit(False).alias("p"), F.lit(True).alias("c")))
        .unionByName(links.select(F.col("parent_id").alias("id"), F.lit(False).alias("p"), F.lit(False).alias("c")))
    )
    flags = tagged.groupBy("id").agg(F.max("p").alias("is_post"), F.max("c").alias("is_child"))
    return flags.select(
        "id",
        (~F.col("is_child")).alias("root"),
        "is_post",
        (~F.col("is_post") & ~F.col("is_child")).alias("placeholder"),
    )


def store_audit(posts: DataFrame, interactions: DataFrame, links: DataFrame) -> DataFrame:
    """(problem, post_id, target_id): where posts, interactions and edges, written apart, contradict each other.

    A target that is not stored is no problem. Joins are on the acting post, which is never a hot key.
    """
    pair = ["post_id", "target_id"]
    recorded = cascade_edges(interactions).toDF(*pair, "recorded")
    edges = _unique_edges(links).toDF(*pair, "linked")
    problem = (
        F.when(F.col("linked").isNull(), "edge_missing")
        .when(F.col("recorded").isNull(), "interaction_missing")
        .when(F.col("linked") != F.col("recorded"), "type_differs")
    )
    found = recorded.join(edges, pair, "full").select(problem.alias("problem"), *pair).where("problem IS NOT NULL")
    acts = interactions.where(F.col("type").isin("QT", "RP")).select(*pair, "type").distinct()
    unknown = acts.join(posts.select("post_id"), "post_id", "left_anti").select(F.lit("post_missing").alias("problem"), *pair).distinct()
    found = found.unionByName(unknown)
    for name, target, kind in (("quote_missing", "quote_to", "QT"), ("reply_missing", "reply_to", "RP")):
        said = posts.where(F.col(target).isNotNull()).select("post_id", F.col(target).alias("target_id")).distinct()
        missing = said.join(acts.where(F.col("type") == kind), pair, "left_anti")
        found = found.unionByName(missing.select(F.lit(name).alias("problem"), *pair))
    return found


def isolated_roots(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Stored posts that are neither a child nor a parent of any edge.

    Edge ends are deduplicated first (map-side), so the hot parent of a big
    cascade reaches the anti join once, not once per edge.
    """
    ends = (
        links.select(F.col("child_id").alias("post_id"))
        .unionByName(links.select(F.col("parent_id").alias("post_id")))
        .distinct()
    )
    return posts.select("post_id").join(ends, "post_id", "left_anti")


def _loop(first: DataFrame, step: Callable[[DataFrame, int], DataFrame]) -> list[DataFrame]:
    """Frontiers 1, 2, ... until one is empty; each is checkpointed. The first is returned even if empty."""
    frontiers = [cut_lineage(first)]
    while not frontiers[-1].isEmpty():
        frontiers.append(cut_lineage(step(frontiers[-1], len(frontiers) + 1)))
    return frontiers[:-1] or frontiers


def refuse_cycles(links: DataFrame) -> None:
    """Raise ``ValueError`` if the edges form a cycle.

    A cycle needs an edge whose parent is not older (smaller) than its child. Only when there
    is one are childless vertices peeled off, round by round, until no edge or a cycle is left.
    """
    if links.where("parent_id >= child_id").isEmpty():
        return
    edges = cut_lineage(links.select("child_id", "parent_id").distinct())
    left = edges.count()
    while left:
        parents = cut_lineage(edges.select(F.col("parent_id").alias("child_id")).distinct())
        edges = cut_lineage(edges.join(parents, "child_id", "left_semi"))
        before, left = left, edges.count()
        if left == before:
            raise ValueError("the edges form a cycle")


def _weighted(links: DataFrame) -> DataFrame:
    """Unique weighted edges without a cycle, written once.

    As they are read from files in every round, both sides of a round's join are shuffled right
    below it, and adaptive execution can split the edges of a viral parent over several tasks.
    """
    refuse_cycles(links)
    return cut_lineage(_unique_edges(links).withColumn("w", edge_weight(F.col("link_type"))))


def discussion_frontiers(links: DataFrame) -> list[DataFrame]:
    """Per-depth path sums below every vertex.

    Frontier ``d`` has one row per vertex with a downward path of length
    ``d``: ``ws`` sums the weights of those paths' deepest edges and ``n``
    counts them. ``F_1`` groups the edges by parent; ``F_{d+1}`` joins ``F_d``
    to the edges on the child and sums by parent.
    """
    edges = _weighted(links)
    first = edges.groupBy("parent_id").agg(F.sum("w").alias("ws"), F.count(F.lit(1)).alias("n"))
    first = first.withColumnRenamed("parent_id", "id")

    def step(frontier: DataFrame, _depth: int) -> DataFrame:
        below = frontier.select(F.col("id").alias("child_id"), "ws", "n")
        return (
            edges.join(below, "child_id")
            .groupBy("parent_id")
            .agg(F.sum("ws").alias("ws"), F.sum("n").alias("n"))
            .withColumnRenamed("parent_id", "id")
        )

    return _loop(first, step)


def discussion_measures(links: DataFrame) -> DataFrame:
    """MD, PD and harmonic visibility of every vertex that is some edge's parent.

    MD adds ``ws / 2^(d-1)`` per depth, PD adds ``n`` (ANSI arithmetic raises
    on 64-bit overflow instead of wrapping), harmonic visibility adds ``ws / d``.
    """
    frontiers = discussion_frontiers(links)
    parts = [
        f.select(
            "id",
            (F.col("ws") * F.lit(0.5 ** (d - 1))).alias("md"),
            F.col("n").alias("pd"),
            (F.col("ws") / F.lit(float(d))).alias("hv"),
        )
        for d, f in enumerate(frontiers, start=1)
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("id").agg(
        F.sum("md").alias("md"), F.sum("pd").alias("pd"), F.sum("hv").alias("harmonic_visibility")
    )


def muffled_discussion(links: DataFrame) -> DataFrame:
    return discussion_measures(links).select("id", "md")


def pure_discussion(links: DataFrame) -> DataFrame:
    return discussion_measures(links).select("id", "pd")


def harmonic_visibility(links: DataFrame) -> DataFrame:
    return discussion_measures(links).select("id", "harmonic_visibility")


def cascade_attach(posts: DataFrame, links: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """MD and PD on every vertex (0 where nothing lies below), with is_post."""
    if measures is None:
        measures = discussion_measures(links)
    vertices = cascade_vertices(posts, links)
    return vertices.join(measures.select("id", "md", "pd"), "id", "left").select(
        "id",
        "is_post",
        F.coalesce("md", F.lit(0.0)).alias("md"),
        F.coalesce("pd", F.lit(0).cast("long")).alias("pd"),
    )


def expand_from_roots(links: DataFrame) -> DataFrame:
    """Every edge reachable below every root, once per root."""
    edges = _weighted(links)
    children = edges.select("child_id").distinct()
    roots = edges.select(F.col("parent_id").alias("node")).distinct().join(
        children.withColumnRenamed("child_id", "node"), "node", "left_anti"
    )
    reach0 = roots.select(F.col("node").alias("root_id"), "node")

    def below(reach: DataFrame) -> DataFrame:
        return reach.join(edges.withColumnRenamed("parent_id", "node"), "node").select(
            "root_id", F.col("node").alias("parent_id"), "child_id", "link_type"
        )

    first = below(reach0).dropDuplicates(["root_id", "child_id", "parent_id"])

    def step(frontier: DataFrame, _d: int) -> DataFrame:
        reach = frontier.select("root_id", F.col("child_id").alias("node")).distinct()
        return below(reach).dropDuplicates(["root_id", "child_id", "parent_id"])

    levels = _loop(first, step)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.dropDuplicates(["root_id", "parent_id", "child_id"])


def ancestors(links: DataFrame) -> DataFrame:
    """(seed, ancestor, min_distance, max_distance) for every child seed.

    Only rows whose current ancestor itself has a parent are carried to the
    next round, so the hot root of a big cascade never enters a join key.
    """
    edges = _weighted(links)
    has_parent = edges.select(F.col("child_id").alias("parent_id")).distinct().withColumn("up", F.lit(True))
    edges_up = cut_lineage(
        edges.join(has_parent, "parent_id", "left").select(
            "child_id", "parent_id", F.coalesce("up", F.lit(False)).alias("up")
        )
    )
    first = edges_up.select(F.col("child_id").alias("seed_id"), F.col("parent_id").alias("ancestor_id"), "up").distinct()

    def step(frontier: DataFrame, _d: int) -> DataFrame:
        go = frontier.where("up").select("seed_id", F.col("ancestor_id").alias("child_id"))
        return (
            go.join(edges_up, "child_id")
            .select("seed_id", F.col("parent_id").alias("ancestor_id"), "up")
            .distinct()
        )

    levels = _loop(first, step)
    out = levels[0].select("seed_id", "ancestor_id", F.lit(1).alias("d"))
    for d, lv in enumerate(levels[1:], start=2):
        out = out.unionByName(lv.select("seed_id", "ancestor_id", F.lit(d).alias("d")))
    return out.groupBy("seed_id", "ancestor_id").agg(
        F.min("d").cast("int").alias("min_distance"), F.max("d").cast("int").alias("max_distance")
    )


def descendants(links: DataFrame) -> DataFrame:
    """(seed, descendant, min_distance, paths) for every parent seed."""
    edges = _weighted(links)
    first = edges.select(F.col("parent_id").alias("seed_id"), F.col("child_id").alias("descendant_id"), F.lit(1).cast("long").alias("paths"))

    def step(frontier: DataFrame, _d: int) -> DataFrame:
        go = frontier.select("seed_id", F.col("descendant_id").alias("parent_id"), "paths")
        return (
            go.join(edges, "parent_id")
            .groupBy("seed_id", F.col("child_id").alias("descendant_id"))
            .agg(F.sum("paths").alias("paths"))
        )

    levels = _loop(first, step)
    out = levels[0].withColumn("d", F.lit(1))
    for d, lv in enumerate(levels[1:], start=2):
        out = out.unionByName(lv.withColumn("d", F.lit(d)))
    return out.groupBy("seed_id", "descendant_id").agg(
        F.min("d").cast("int").alias("min_distance"), F.sum("paths").alias("paths")
    )


def vertex_depths(links: DataFrame) -> DataFrame:
    """(id, root, depth): depth is the most edges on any path up to a root.

    Level ``k`` holds the vertices reachable from a root by a path of exactly
    ``k`` edges; a vertex's depth is the last level it appears in.
    """
    edges = _weighted(links)
    children = edges.select(F.col("child_id").alias("id")).distinct()
    parents = edges.select(F.col("parent_id").alias("id")).distinct()
    roots = parents.join(children, "id", "left_anti")

    def step(frontier: DataFrame, _d: int) -> DataFrame:
        return (
            frontier.select(F.col("id").alias("parent_id"))
            .join(edges, "parent_id")
            .select(F.col("child_id").alias("id"))
            .distinct()
        )

    levels = _loop(roots, step)
    out = levels[0].withColumn("depth", F.lit(0))
    for d, lv in enumerate(levels[1:], start=1):
        out = out.unionByName(lv.withColumn("depth", F.lit(d)))
    depth = out.groupBy("id").agg(F.max("depth").cast("int").alias("depth"))
    return depth.select("id", (F.col("depth") == 0).alias("root"), "depth")


def graft_edges(links: DataFrame, recorded: DataFrame) -> DataFrame:
    """Stored edges plus recorded edges whose (child, parent) pair is missing."""
    base = _unique_edges(links)
    extra = recorded.join(base.select("child_id", "parent_id"), ["child_id", "parent_id"], "left_anti")
    return base.unionByName(extra.select("child_id", "parent_id", "link_type"))


def cascade_graft(links: DataFrame, recorded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged edges and, per vertex, root, depth and whether grafting changed them."""
    merged = graft_edges(links, recorded)
    merged = cut_lineage(merged)
    after = vertex_depths(merged)
    before = vertex_depths(links).select("id", F.col("root").alias("root0"), F.col("depth").alias("depth0"))
    out = after.join(before, "id", "left").select(
        "id",
        "root",
        "depth",
        (
            F.col("depth0").isNull() | (F.col("depth0") != F.col("depth")) | (F.col("root0") != F.col("root"))
        ).alias("grafted"),
    )
    return merged, out


def root_depth_profile(links: DataFrame) -> DataFrame:
    """(root_id, depth, vertices): how many vertices lie at each shortest distance below each root.

    A frontier per root walks down one level per round; each pair counts at its
    smallest depth, and the counts are one aggregate over all levels.
    Roots are vertices that are never a child; an isolated root has no rows.
    """
    edges = _weighted(links)
    children = edges.select(F.col("child_id").alias("node")).distinct()
    roots = edges.select(F.col("parent_id").alias("node")).distinct().join(children, "node", "left_anti")
    first = roots.select(F.col("node").alias("root_id"), "node").join(
        edges.withColumnRenamed("parent_id", "node"), "node"
    ).select("root_id", F.col("child_id").alias("node")).distinct()

    def step(frontier: DataFrame, _d: int) -> DataFrame:
        return (
            frontier.join(edges.withColumnRenamed("parent_id", "node"), "node")
            .select("root_id", F.col("child_id").alias("node"))
            .distinct()
        )

    levels = _loop(first, step)
    out = levels[0].withColumn("d", F.lit(1))
    for d, lv in enumerate(levels[1:], start=2):
        out = out.unionByName(lv.withColumn("d", F.lit(d)))
    nearest = out.groupBy("root_id", "node").agg(F.min("d").alias("depth"))
    return nearest.groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("vertices")).select(
        "root_id", F.col("depth").cast("int").alias("depth"), "vertices"
    )


def cascade_growth(links: DataFrame, interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """(root_id, hour, interactions): recorded interactions per cascade and hour since its root.

    Rows equal in post and type are copies of one interaction and count once.
    Every interaction is charged to each root its acting post lies under
    (through the stored edges); the hour counts from the root's creation, so
    roots that are not stored posts (no creation time) are left out. Interactions
    are summed up by root and time before the root's own time is joined.
    """
    under = expand_from_roots(links).select("root_id", F.col("child_id").alias("post_id")).distinct()
    acts = interactions.dropDuplicates(["post_id", "type"]).select("post_id", "created_at")
    at_once = cut_lineage(cut_lineage(acts).join(cut_lineage(under), "post_id").groupBy("root_id", "created_at").agg(F.count("*").alias("n")))
    born = posts.select(F.col("post_id").alias("root_id"), F.col("created_at").alias("root_at"))
    hours = F.floor((F.unix_seconds(F.col("created_at")) - F.unix_seconds(F.col("root_at"))) / 3600).cast("int")
    return at_once.join(born, "root_id").groupBy("root_id", hours.alias("hour")).agg(F.sum("n").alias("interactions"))


def cascade_half_life(growth: DataFrame) -> DataFrame:
    """(root_id, interactions, half_life_hour): the first hour by whose end half of a cascade's interactions had arrived.

    Works on :func:`cascade_growth` rows, one per (root, hour): a running sum
    in a window per root, whose rows are hours (a few hundred per cascade at
    most), not interactions.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("root_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("root_id")
    running = growth.select(
        "root_id",
        "hour",
        F.sum("interactions").over(w).alias("so_far"),
        F.sum("interactions").over(total).alias("total"),
    )
    return (
        running.where(F.col("so_far") * 2 >= F.col("total"))
        .groupBy("root_id")
        .agg(F.first("total").alias("interactions"), F.min("hour").alias("half_life_hour"))
    )


def cascade_momentum(links: DataFrame, interactions: DataFrame) -> DataFrame:
    """(root_id, statuses, peak_hour, peak_statuses, rise_hour, rise): when each cascade ran fastest.

    Every status below a root counts once, in the UTC hour of its first recorded interaction; hours
    without one count as 0. The peak is the hour that holds most statuses together with the two
    hours before, the rise the one that exceeds the hour before by most; the earliest wins ties. A
    window only ever orders the hours of one cascade, which its statuses are summed up to first.
    """
    from pyspark.sql import Window

    hour = F.floor(F.unix_seconds(F.min("created_at")) / 3600)
    born = interactions.where("created_at is not null").groupBy(F.col("post_id").alias("child_id")).agg(hour.alias("hour"))
    below = cut_lineage(expand_from_roots(links).select("root_id", "child_id").distinct())
    hours = below.join(born, "child_id").groupBy("root_id", "hour").agg(F.count("*").alias("n"))
    order = Window.partitionBy("root_id").orderBy("hour")
    three = F.sum("n").over(order.rangeBetween(-2, 0))
    rise = F.col("n") - F.coalesce(F.sum("n").over(order.rangeBetween(-1, -1)), F.lit(0))
    best = hours.select("root_id", "n", F.struct(three.alias("n"), (-F.col("hour")).alias("hour")).alias("peak"), F.struct(rise.alias("n"), (-F.col("hour")).alias("hour")).alias("rise"))
    found = best.groupBy("root_id").agg(F.sum("n").alias("statuses"), F.max("peak").alias("peak"), F.max("rise").alias("rise"))
    return found.select(
        "root_id", "statuses", F.timestamp_seconds(F.col("peak.hour") * -3600).alias("peak_hour"), F.col("peak.n").alias("peak_statuses"),
        F.timestamp_seconds(F.col("rise.hour") * -3600).alias("rise_hour"), F.col("rise.n").alias("rise"),
    )
