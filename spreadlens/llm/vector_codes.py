"""Compress vectors to short codes: one codebook entry for each of their parts.

Codebooks are fitted by Lloyd's rounds over cover trees. Every block of vectors gets one tree
for each part, built once: a node stands for all points within its reach, and running sums
over the points in tree order give the sum below any node. When the nearest entry stays the
nearest for everything within reach, by the triangle inequality, the whole subtree is assigned
at once; only nodes in doubt are opened, down to exact comparisons of single points.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vector components are rounded down to multiples of one over this.
SCALE = 256
#: Vectors that share a set of trees, and points below which a node is not divided.
BLOCK, LEAF = 16_384, 24


@dataclass
class Level:
    """Nodes of one depth: the range of each in tree order, its parent in the level above, its reach, and if it has no children."""

    start: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    reach: np.ndarray
    leaf: np.ndarray


@dataclass
class CoverTree:
    """Integer points in tree order; a node's first point is its centre, and centres with one parent lie more than its half reach apart."""

    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    levels: list[Level]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1).astype(float))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    sizes = end - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _divided(points: np.ndarray, node: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For each point the child of its node that takes it: the first child with a centre within ``reach``.

    ``node`` numbers the node of each point in ascending order. All nodes get their next child in the same step.
    """
    child, left, n = np.empty(len(points), np.int64), np.arange(len(points)), 0
    while len(left):
        nodes, first, inverse = np.unique(node[left], return_index=True, return_inverse=True)
        near = _distances(points[left], points[left[first]][inverse]) <= reach[node[left]]
        child[left[near]] = n + inverse[near]
        left, n = left[~near], n + len(nodes)
    return child


def build(points: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """A cover tree over the rows of an integer array."""
    order, points = np.arange(len(points)), points.astype(np.int64)
    start, end, parent = np.zeros(1, np.int64), np.array([len(points)]), np.zeros(1, np.int64)
    levels = []
    while len(start):
        sizes = end - start
        places = _ranges(start, end)
        own = np.repeat(np.arange(len(start)), sizes)
        reach = np.maximum.reduceat(_distances(points[places], points[np.repeat(start, sizes)]), np.cumsum(sizes) - sizes)
        small = (sizes <= leaf) | (reach == 0)
        levels.append(Level(start, end, parent, reach, small))
        opened = ~small[own]
        places, own = places[opened], own[opened]
        child = _divided(points[places], own, reach / 2)
        sort = np.lexsort((child, own))
        order[places], points[places] = order[places[sort]], points[places[sort]]
        edge = np.flatnonzero(np.diff(child[sort], prepend=-1, append=-1))
        start, end, parent = places[edge[:-1]], places[edge[1:] - 1] + 1, own[edge[:-1]]
    return CoverTree(order, points, np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)]), levels)


def assign(tree: CoverTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each point in tree order, ties to the first; and each entry's sum and number of points."""
    found, asked = np.zeros(len(tree.points), np.int64), np.ones(1, bool)
    sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
    for level in tree.levels:
        at = np.flatnonzero(asked[level.parent])
        away = _distances(tree.points[level.start[at], None], book)
        nearest = away.argmin(1)
        best = away[np.arange(len(at)), nearest]
        away[np.arange(len(at)), nearest] = np.inf
        sure = best + 2 * level.reach[at] + 1e-6 * (1 + best) < away.min(1)
        start, end, entry = level.start[at[sure]], level.end[at[sure]], nearest[sure]
        np.add.at(sums, entry, tree.sums[end] - tree.sums[start])
        np.add.at(counts, entry, end - start)
        found[_ranges(start, end)] = np.repeat(entry, end - start)
        exact = at[~sure & level.leaf[at]]
        places = _ranges(level.start[exact], level.end[exact])
        points = tree.points[places]
        entry = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        found[places] = entry
        np.add.at(sums, entry, points)
        np.add.at(counts, entry, 1)
        asked = np.zeros(len(level.start), bool)
        asked[at[~sure & ~level.leaf[at]]] = True
    return found, sums, counts


def _planted(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """(own, trees): the other columns of a block of vectors as a list of structs, and its trees as bytes."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                points = part.column(1).flatten().to_numpy().reshape(-1, parts, size // parts)
                trees = pickle.dumps([build(points[:, i]) for i in range(parts)])
                own = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([own, pa.array([trees])], ["own", "trees"])

    kind = vectors.schema["own"].dataType.simpleString()
    return cut_lineage(vectors.mapInArrow(plant, f"own array<{kind}>, trees binary"))


def _refined(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the points nearest to them; unused entries stay."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for i, tree in enumerate(pickle.loads(trees.as_py())):
                    _, add, n = assign(tree, books[i])
                    sums[i] += np.column_stack([add, n])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "n"])

    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for at, n in planted.select("trees").mapInArrow(total, "at long, n long").groupBy("at").agg(F.sum("n")).collect():  # a few for each entry
        sums.flat[at] = n
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (an array of entry numbers) and ``error`` in place of ``vector``, and the codebooks.

    The codebooks, indexed by part, entry and component, start from the vectors with the
    smallest keys. Components become integers, rounded down after scaling. Rows whose vector is
    null or empty, or has a null, infinite or missing component, are left out: the first vector sets the
    length, which must be a multiple of ``parts``. Equal rows all stay. Scaled components up to
    2^28 are exact. An empty table gives an empty result and empty codebooks.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    own = F.struct(*[c for c in vectors.columns if c not in (vector, "code", "error")])
    kept = vectors.where(finite & (F.size(vector) > 0)).select(own.alias("own"), whole.alias("points"))
    first = kept.orderBy(f"own.{key}", "points").select("points").limit(entries).collect()
    size = len(first[0][0]) if first else 0
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    start = [row[0] for row in first if len(row[0]) == size]
    books = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    planted = _planted(kept.where(F.size("points") == size), size, parts)
    for _ in range(rounds if size else 0):
        books = _refined(planted, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column(0).slice(i, 1).flatten()
                codes, error = np.zeros((len(own), parts), np.int32), np.zeros(len(own), np.int64)
                for part, tree in enumerate(pickle.loads(batch.column(1)[i].as_py())):
                    found = assign(tree, books[part])[0]
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * parts, pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([own, lists, pa.array(error)], ["own", "code", "error"])

    kind = kept.schema["own"].dataType.simpleString()
    coded = planted.mapInArrow(encode, f"own {kind}, code array<int>, error long")
    return coded.select("own.*", "code", "error"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code in hexadecimal digits, its error and that of its label, and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
