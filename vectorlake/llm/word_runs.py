"""Find stretches of words that repeat with a fixed period, and keep one period of each.

A run is a stretch of words that its smallest period ``q`` repeats at least
four times, and that no neighbouring word extends.  Boilerplate, stuck
generators and pasted tables show up as runs, whatever their period.

Every word of a run comes back in each period, so a word seen fewer than
four times in a segment lies in no run there and splits it.  The parts are
counted again, and split again, until every word of a segment is frequent
within it.  Ordinary prose falls apart at once; the few segments left are
compared with themselves at every lag.

Texts are handled one by one, so repeated rows and ids are fine.  A null or
empty text has no runs and collapses to an empty one.  Words are runs of
anything but ASCII white space and keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

REPEATS = 4
MIN_LENGTH = 6

# A segment that a split leaves almost whole is scanned as it is, which keeps
# the work near n log n for texts that would otherwise lose a word at a time.
LEAST_CUT = 1 / 64
PROBES = 16
BATCH_BYTES = 8_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _frequent_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Segments whose words all occur ``REPEATS`` times or more within them."""
    open_ = [(0, len(words))]
    while open_:
        begin, end = open_.pop()
        if end - begin < MIN_LENGTH:
            continue
        _, at, counts = np.unique(words[begin:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[at] < REPEATS) + begin
        if not len(rare):
            yield begin, end
            continue
        edges = np.concatenate([[begin - 1], rare, [end]])
        parts = [(int(a) + 1, int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > MIN_LENGTH]
        hardly = (1 - LEAST_CUT) * (end - begin)
        for part in parts:
            if part[1] - part[0] > hardly:
                yield part
            else:
                open_.append(part)


def _scan_lags(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Every run (start, length, period) of a segment, by period.

    A run of period ``q`` holds ``REPEATS - 1`` multiples of ``q`` in a row
    whose words recur ``q`` words later, so only those are compared first.
    ``reach`` tells how far runs of smaller periods go on from each word: two
    periods inside one of them have that smaller period.
    """
    n = len(words)
    reach = np.zeros(n, np.int64)
    for q in range(1, n // REPEATS + 1):
        every = words[::q]
        same = every[1:] == every[:-1]
        hit = same[: len(same) - REPEATS + 2].copy()
        for k in range(1, REPEATS - 1):
            hit &= same[k : k + len(hit)]
        at = np.flatnonzero(hit) * q
        at = at[reach[at] < at + 2 * q]
        for d in np.linspace(1, (REPEATS - 2) * q, PROBES).astype(np.int64):
            if not len(at):
                break
            at = at[words[at + d] == words[at + d + q]]
        if not len(at):
            continue
        edges = np.flatnonzero(np.diff(words[:-q] == words[q:], prepend=False, append=False))
        start, length = edges[::2], edges[1::2] - edges[::2] + q
        long = (length >= max(MIN_LENGTH, REPEATS * q)) & (reach[start] < start + 2 * q)
        for s, m in zip(start[long].tolist(), length[long].tolist(), strict=True):
            reach[s : s + m] = np.maximum(reach[s : s + m], s + m)
            yield s, m, q


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of one text as (start, length, period), by start and then period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return sorted((begin + s, m, q) for begin, end in _frequent_segments(ids) for s, m, q in _scan_lags(ids[begin:end]))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without what follows the first period of each run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).cast(pa.large_binary())
        counts, found, collapsed, size, first = [], [], [], 0, 0
        for i, text in enumerate(texts):
            words = (text.as_py() or b"").split()
            runs = find_runs(words)
            counts.append(len(words))
            found.append([{"start": s, "length": m, "period": q} for s, m, q in runs])
            collapsed.append(_collapse(words, runs))
            size += len(collapsed[-1])
            if size > BATCH_BYTES or i == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([
                    *[c.slice(first, i + 1 - first) for c in batch.columns[1:]],
                    pa.array(counts, pa.int64()), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string()),
                ], names=[*batch.schema.names[1:], "n_words", "runs", "collapsed"])
                counts, found, collapsed, size, first = [], [], [], 0, i + 1


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (array of start, length and period, in words) and ``collapsed``.

    ``collapsed`` holds the words left, joined by single spaces, once every
    run is cut down to its first period.  All columns but ``text`` are kept;
    one named like an added column is replaced.
    """
    ship_package(docs.sparkSession)
    added = {"n_words": "bigint", "runs": "array<struct<start: bigint, length: bigint, period: bigint>>", "collapsed": "string"}
    rest = [c for c in docs.columns if c != text and c not in added]
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest], *[f"{c} {t}" for c, t in added.items()]])
    return docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in rest]).mapInArrow(_search, schema)
