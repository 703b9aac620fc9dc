"""Write training text as packed matrices of token ids.

Every task packs the texts it reads, so ids are never shuffled.  Pieces are
gathered into blocks of a fixed number of tokens and packed best fit,
longest first; a segment tree over the free capacities finds the fullest
sequence that still has room.  Each block becomes one .npz file with

* ``ids``: a (sequences, capacity) matrix, 0 beyond a sequence's end,
* ``lengths`` and ``rows``: the cumulative segment lengths of all sequences
  in a row, and where each sequence's begin,
* ``resets``: one bit per place of ``ids``, set where positions restart at 0.

Files are renamed when complete and listed in the returned table, so a
retried task replaces its own output.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_folder, ship_package
from ..sources.files import resolve
from .tokens import token_pieces

BLOCK_TOKENS = 4_000_000


class RoomTree:
    """Counts of open sequences by free capacity, with a search for the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, n: int) -> None:
        at = self.size + room
        while at:
            self.count[at] += n
            at >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest free capacity of at least ``length`` that some sequence has."""
        at = self.size + length
        if self.count[at]:
            return length
        while at > 1 and (at & 1 or not self.count[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.size:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.size


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence, in their order within it."""
    tree, open_at, sequences = RoomTree(capacity), {}, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tree.tightest(length)
        if room is None:
            room, at = capacity, len(sequences)
            sequences.append([])
        else:
            at = open_at[room].pop()
            tree.add(room, -1)
        sequences[at].append(i)
        if room > length:
            open_at.setdefault(room - length, []).append(at)
            tree.add(room - length, 1)
    return sequences


def to_matrix(pieces: list[np.ndarray], sequences: list[list[int]], capacity: int, dtype: np.dtype) -> dict[str, np.ndarray]:
    """The arrays of one file; see the module's description."""
    ids = np.zeros((len(sequences), capacity), dtype)
    resets = np.zeros((len(sequences), capacity), bool)
    lengths, rows = [], [0]
    for s, members in enumerate(sequences):
        ends = np.cumsum([0, *[len(pieces[i]) for i in members]])
        ids[s, : ends[-1]] = np.concatenate([pieces[i] for i in members])
        resets[s, ends[:-1]] = True
        lengths.append(ends)
        rows.append(rows[-1] + len(ends))
    return {"ids": ids, "lengths": np.concatenate(lengths).astype(np.int32), "rows": np.array(rows), "resets": np.packbits(resets, axis=1)}


def positions(resets: np.ndarray, capacity: int) -> np.ndarray:
    """The position of every place of ``ids`` within its segment."""
    starts = np.unpackbits(resets, axis=1, count=capacity).astype(bool)
    place = np.arange(capacity)
    return place - np.maximum.accumulate(np.where(starts, place, 0), axis=1)


def _writer(folder: str, capacity: int, dtype: str, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, root = resolve(folder)
        part, block = TaskContext.get().partitionId(), 0
        keys, numbers, pieces, tokens = [], [], [], 0

        def write() -> pa.RecordBatch:
            sequences = best_fit_decreasing(np.array([len(p) for p in pieces]), capacity)
            name = f"ids-{part:06d}-{block:04d}.npz"
            data = io.BytesIO()
            np.savez(data, **to_matrix(pieces, sequences, capacity, np.dtype(dtype)))
            temporary = f"{root}/_temporary-{name}-{uuid.uuid4().hex}"
            with fs.open_output_stream(temporary) as sink:
                sink.write(data.getbuffer())
            fs.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{name}", "row": s, "tokens": sum(len(pieces[i]) for i in members),
                "segments": [{"id": keys[i], "piece": numbers[i], "length": len(pieces[i])} for i in members],
            } for s, members in enumerate(sequences)], schema=schema)

        for batch in batches:
            for key, number, ids in zip(batch.column("id").to_pylist(), batch.column("piece").to_pylist(), batch.column("ids"), strict=True):
                keys.append(key)
                numbers.append(number)
                pieces.append(np.frombuffer(ids.as_py(), "<u4").astype(dtype))
                tokens += len(pieces[-1])
                if tokens >= BLOCK_TOKENS:
                    yield write()
                    keys, numbers, pieces, tokens, block = [], [], [], 0, block + 1
        if pieces:
            yield write()

    return run


def write_id_matrices(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", folder: str | None = None, dtype: str = "uint16") -> DataFrame:
    """Tokenise, pack and write ``docs``; one row per sequence written.

    Returns (path, row, tokens, segments), where ``segments`` lists the id,
    piece number and length of what the sequence holds, in order.  Texts
    longer than ``capacity`` are cut into pieces, none of them dropped; a
    null or empty text is its end token.  ``dtype`` must hold all token ids.
    Without ``folder``, files go to a new folder in the checkpoint area.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or run_folder(spark, "id-matrices")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    pieces = token_pieces(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), tokenizer, capacity)
    kind = pieces.schema["id"].dataType.simpleString()
    schema = f"path string, row int, tokens bigint, segments array<struct<id:{kind},piece:int,length:int>>"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return materialize(spark, pieces.select("id", "piece", "ids").mapInArrow(_writer(folder, capacity, dtype, arrow), schema), "id-matrices-list")
