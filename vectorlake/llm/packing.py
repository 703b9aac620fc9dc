"""Pack token pieces into sequences of fixed capacity, wasting little.

Lengths are whole numbers up to the capacity, so the pieces of any corpus
are described by one count per length.  The packing is planned on these
counts and each piece then looks up its place by its length and its rank
among the pieces of that length.

The plan starts with the dominance rules of Martello and Toth: where one
small set of pieces to put beside the longest piece is provably as good as
every alternative, that sequence is fixed for good.  What remains is packed
best fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

RANKED_TOGETHER = 256


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = {n: c for n, c in sorted(counts.items()) if c}
        self.lengths = list(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, n: int, first_sequence: int, offset: int) -> None:
        """Put one piece of ``length`` into each of ``n`` neighbouring sequences."""
        self.slots.append((length, self.used[length], n, first_sequence, offset))
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def _fix(self, n: int, *lengths: int) -> None:
        offset = 0
        for length in lengths:
            self.place(length, n, self.sequences, offset)
            offset += length
        self.sequences += n

    def _smallest(self, besides: int, n: int) -> list[int]:
        """The ``n`` shortest pieces that are left besides one of length ``besides``."""
        out: list[int] = []
        for length in self.lengths:
            out += [length] * min(n, self.left[length] - (length == besides))
            if len(out) >= n:
                break
        return out[:n]

    def _best_pair(self, room: int, besides: int) -> int:
        """The most that two pieces can fill of ``room``."""
        best, low, high = 0, 0, bisect_left(self.lengths, room) - 1
        while low <= high:
            x, y = self.lengths[low], self.lengths[high]
            if x + y > room or (low == high and self.left[x] - (x == besides) < 2):
                high -= 1
            else:
                best = max(best, x + y)
                low += 1
        return best

    def reduce(self) -> None:
        """Fix the sequences that dominate every alternative, longest piece first.

        With ``best`` the longest piece that fits beside it, a pair is as
        good as any other filling if it is full, if no second piece could
        join, or if no two others that fit are longer together than ``best``
        and no three fit: what the alternative holds can take ``best``'s place.
        """
        for long in reversed(self.lengths.copy()):
            room = self.capacity - long
            while self.left[long]:
                others = self._smallest(long, 3)
                if not others or others[0] > room:
                    self._fix(self.left[long], long)
                    break
                at = bisect_left(self.lengths, room + 1) - 1
                best = self.lengths[at]
                if best == long and self.left[long] < 2:
                    best = self.lengths[at - 1]
                full = best == room or len(others) < 2 or others[0] + others[1] > room
                if not full and (len(others) == 3 and sum(others) <= room or self._best_pair(room, long) > best):
                    break
                self._fix(self.left[long] // 2 if best == long else min(self.left[long], self.left[best]), long, best)

    def best_fit(self) -> None:
        """Put each remaining piece, longest first, where it leaves the least room."""
        rooms: list[int] = []
        open_at: dict[int, list[tuple[int, int]]] = {}

        def keep(room: int, first: int, n: int) -> None:
            if n and room:
                if not open_at.get(room):
                    insort(rooms, room)
                open_at.setdefault(room, []).append((first, n))

        while self.lengths:
            length = self.lengths[-1]
            n = self.left[length]
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-n // (self.capacity // length))
                self.place(length, fresh, self.sequences, 0)
                keep(self.capacity - length, self.sequences, fresh)
                self.sequences += fresh
                continue
            room = rooms[at]
            first, there = open_at[room].pop()
            if not open_at[room]:
                rooms.pop(at)
            now = min(n, there)
            self.place(length, now, first, self.capacity - room)
            keep(room, first + now, there - now)
            keep(room - length, first, now)


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """(slots, number of sequences) for so many pieces of each length.

    A slot (length, first rank, n, first sequence, offset) places ``n``
    pieces of neighbouring ranks at the same offset of neighbouring sequences.
    """
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return np.array(sorted(plan.slots), np.int64).reshape(-1, 5), plan.sequences


def _look_up(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack(pieces: DataFrame, capacity: int, by: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, which has a ``length`` from 1 to ``capacity``.

    Offsets are gapless from 0 within a sequence.  ``pieces`` is read three
    times and must give the same rows each time, so pass a written table.
    ``by`` names the columns that tell rows apart, all of them by default;
    give it where others are wide.  Repeated rows each get their own place.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    counts = pieces.groupBy(F.col("length").cast("long").alias("length")).agg(F.count("*").alias("n"))
    found = {r["length"]: r["n"] for r in counts.collect()}  # one row per length, so ``capacity`` at most
    slots, _ = plan_packing(found, capacity)

    # Ranks are taken in small groups, so that a frequent length is no single task's work.
    groups = F.broadcast(spark.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in found.items()], "_length bigint, _groups bigint"))
    names = pieces.columns
    told_apart = [F.col(f"`{c}`") for c in by or names]
    grouped = pieces.join(groups, F.col("length") == F.col("_length")).withColumn("_group", F.pmod(F.xxhash64(*told_apart), "_groups"))
    sizes = grouped.groupBy("_length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_length", "_group").orderBy(*told_apart)
    ranked = grouped.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["_length", "_group"])
    schema = ", ".join([*[f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in names], "sequence_id bigint", "offset bigint"])
    return ranked.select(*[F.col(f"`{c}`") for c in names], (F.col("_before") + F.col("_row")).alias("_rank")).mapInArrow(_look_up(slots), schema)
