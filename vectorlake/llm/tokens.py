"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# About 250 bytes each.
CACHED_WORDS = 1_200_000


class Encoder:
    """Encode texts word by word, remembering the ids of words seen before.

    It fits tokenizers that ignore case and drop white space, so that a
    text's ids are those of its words in a row.  A full memory keeps what it
    has: the words met first are mostly the frequent ones.
    """

    _open: dict[str, "Encoder"] = {}

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self._encode([".", ","])

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """The encoder of ``path`` that this Python worker keeps between tasks."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        found = {w: array("I", e.ids).tobytes() for w, e in zip(words, encoded, strict=True)}
        if len(self.known) < CACHED_WORDS:
            self.known.update(found)
        return found

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if "<|" not in text:  # special tokens are told by their case
            text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        words = text.replace("\n", " ").split(" ")
        known = self.known
        new = set(words).difference(known)
        if not new:
            return b"".join(map(known.__getitem__, words))
        # Letters before a full stop or comma are a token run of their own.
        ended = {w: w[:-1] for w in new if w[-1] in ".," and w[:-1].lower().isalpha()}
        found = self._encode(list((new.difference(ended) | set(ended.values())).difference(known)))
        found |= {w: (found.get(stem) or known[stem]) + known[w[-1]] for w, stem in ended.items()}
        if len(known) < CACHED_WORDS:
            known.update(found)
            return b"".join(map(known.__getitem__, words))
        return b"".join([known[w] if w in known else found[w] for w in words])


def _cut(path: str, limit: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder.of(path)
        for batch in batches:
            row, piece, ids, size = [], [], [], 0
            for i, text in enumerate(batch.column(0)):
                data = encode(text.as_py() or "") + end
                for p, at in enumerate(range(0, len(data), 4 * limit)):
                    row.append(i)
                    piece.append(p)
                    ids.append(data[at : at + 4 * limit])
                size += len(data)
                if size > 8_000_000 or i == batch.num_rows - 1:
                    of = np.array(piece, np.int32)
                    yield pa.RecordBatch.from_arrays([
                        *[c.take(pa.array(row)) for c in batch.columns[1:]],
                        pa.array(of), pa.array(of.astype(np.int64) * limit),
                        pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ], names=[*batch.schema.names[1:], "piece", "start", "length", "ids"])
                    row, piece, ids, size = [], [], [], 0

    return run


def token_pieces(docs: DataFrame, tokenizer: str, limit: int, text: str = "text", end_id: int = 1) -> DataFrame:
    """One row per piece of at most ``limit`` tokens, with all other columns of ``docs``.

    Adds ``piece`` (from 0), ``start`` (the text's ids before it), ``length``
    and ``ids`` (little-endian 32-bit).  Every text ends with ``end_id``, so a
    null or empty one is a piece of one token.  Only texts beyond the limit
    are cut.  ``tokenizer`` is a file that every executor can open.
    """
    ship_package(docs.sparkSession)
    added = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
    rest = [c for c in docs.columns if c != text and c not in added]
    chosen = docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in rest])
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest], *[f"{c} {t}" for c, t in added.items()]])
    return chosen.mapInArrow(_cut(tokenizer, limit, end_id), schema)
