"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths reaches the driver, at most one number for each
length. A configuration linear program over it, whose columns are ways to fill a
sequence, is solved by multiplicative weights: lengths that lag behind their share grow
dearer, and a knapsack table prices the best filling around every length. The fractional
columns are rounded to whole sequences, and what remains goes to the tightest gap.
Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spreadlens.llm.subwords import read_vocabulary, word_ids
from spreadlens.session import cut_lineage

CAPACITY = 4096
END = 1
#: Pieces of one length are numbered in so many slices, so that no task holds a whole length.
SLICES = 1024
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def token_pieces(text: str | Column, vocabulary: str, capacity: int = CAPACITY, end: int = END) -> Column:
    """Each text's ids, closed by ``end``, as pieces of at most ``capacity`` with a checksum of their ids."""
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
    last = np.array([end], "<u4").tobytes()

    def of(texts: pa.Array) -> pa.Array:
        known, out = word_ids(vocabulary), []
        for text in texts.to_pylist():
            ids = known.text(text or "") + last
            cuts = range(0, len(ids), 4 * capacity)
            out.append([
                {"piece": i, "start": a // 4, "length": len(part := ids[a : a + 4 * capacity]) // 4, "ids_crc32": zlib.crc32(part)}
                for i, a in enumerate(cuts)
            ])
        return pa.array(out, kind)

    return arrow_udf(of, PIECES).asNondeterministic()(text)


def _knapsack(price: np.ndarray) -> list[int]:
    """For each room, the length to put first in its dearest filling; 0 leaves the rest empty."""
    best, first = np.zeros(len(price)), [0] * len(price)
    for room in range(1, len(price)):
        values = price[1 : room + 1] + best[room - 1 :: -1][:room]
        at = int(values.argmax())
        if values[at] > best[room - 1]:
            best[room], first[room] = values[at], at + 1
        else:
            best[room], first[room] = best[room - 1], first[room - 1]
    return first


def fractional_fillings(count: np.ndarray, rounds: int = 40, rate: float = 1.0) -> dict[tuple[int, ...], float]:
    """How often to use each filling so that every length is used about as often as it occurs."""
    capacity, used, amounts = len(count) - 1, np.zeros(len(count)), defaultdict(float)
    lengths = np.flatnonzero(count)[::-1].tolist()
    wanted, size = np.maximum(count, 1), np.arange(len(count)) / capacity
    for turn in range(1, rounds + 1):
        due = count * turn / rounds
        price = np.where(count > 0, size * np.exp(-rate * (used - due) / wanted), -1.0)
        first = _knapsack(price)
        for length in lengths:
            lacking = due[length] - used[length]
            if lacking <= 0:
                continue
            filling, room = [length], capacity - length
            while first[room]:
                filling.append(first[room])
                room -= first[room]
            amount = lacking / filling.count(length)
            amounts[tuple(sorted(filling, reverse=True))] += amount
            for x in filling:
                used[x] += amount
    return amounts


class Places:
    """Where the pieces of each length go: runs of pieces in runs of sequences at one offset."""

    def __init__(self, count: np.ndarray):
        self.capacity, self.left = len(count) - 1, count.copy()
        self.rank, self.sequences, self.runs = np.zeros(len(count), np.int64), 0, []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, length: int, n: int, sequence: int, room: int) -> None:
        """The next ``n`` pieces of ``length`` into as many sequences that have ``room`` left."""
        self.runs.append((length, int(self.rank[length]), sequence, self.capacity - room))
        self.rank[length] += n
        self.left[length] -= n

    def open(self, filling: tuple[int, ...], n: int) -> None:
        """``n`` new sequences with the same filling."""
        room = self.capacity
        for length in filling:
            self.put(length, n, self.sequences, room)
            room -= length
        self.gaps[room].append((self.sequences, n))
        self.sequences += n

    def best_fit(self) -> None:
        """All that is left, long pieces first, each into the smallest gap that holds it."""
        open_gaps = np.zeros(self.capacity + 1, bool)
        open_gaps[[g for g, runs in self.gaps.items() if runs]] = True
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                room = length + int(open_gaps[length:].argmax())
                if not open_gaps[room]:
                    each = min(n, self.capacity // length)
                    self.open((length,) * each, n // each)
                    open_gaps[self.capacity - each * length] = True
                    continue
                sequence, wide = self.gaps[room].pop()
                if wide > n:
                    self.gaps[room].append((sequence + n, wide - n))
                self.put(length, min(n, wide), sequence, room)
                self.gaps[room - length].append((sequence, min(n, wide)))
                open_gaps[room], open_gaps[room - length] = bool(self.gaps[room]), True


def _from_fillings(count: np.ndarray) -> Places:
    """Places by rounded fillings, and best fit for what they leave."""
    places = Places(count)
    if count[-1]:
        places.open((len(count) - 1,), int(count[-1]))
    rest = np.append(count[:-1], 0)
    for filling, amount in sorted(fractional_fillings(rest).items(), key=lambda x: (-x[0][0], -x[1], x[0])):  # long pieces have the least choice
        fits = min(int(places.left[x]) // filling.count(x) for x in set(filling))
        if n := min(fits, int(amount)):
            places.open(filling, n)
    places.best_fit()
    return places


def plan(count: np.ndarray) -> Places:
    """Places for ``count[length]`` pieces of every length up to the capacity, the last index.

    Where pieces are few and large, rounding can cost more than the fillings save, so plain best fit is tried too.
    """
    plain = Places(count)
    plain.best_fit()
    return min(_from_fillings(count), plain, key=lambda places: places.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ids_crc32, ...) with their ``sequence_id`` and ``offset``.

    Rows that are equal in all of these columns are interchangeable and each get a place.
    """
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SLICES)))
    sizes = cut_lineage(pieces.groupBy("length", "slice").count())
    count = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("count")).collect():
        count[length] = n
    runs = np.array(sorted(plan(count).runs), np.int64).reshape(-1, 4)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        key = (lengths.to_numpy() << 48) + ranks.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[at, 2] + key - starts[at]), pa.array(runs[at, 3])], ["sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(sizes.select("length", "slice", before.alias("before")), ["length", "slice"])
    spot = arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>").asNondeterministic()
    placed = ranked.withColumn("spot", spot("length", F.col("before") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "spot.sequence_id", "spot.offset")


def pack_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each piece of each document, with its sequence and offset; a null text has only the end id."""
    pieces = docs.select(F.col(doc).alias("doc_id"), token_pieces(text, read_vocabulary(tokenizer_dir)).alias("pieces"))
    return pack(cut_lineage(pieces.select("doc_id", F.inline("pieces"))))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
