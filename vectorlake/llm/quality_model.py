"""Quality scores from gradient-boosted trees over document statistics.

Each text is described by a few numbers.  Trees are grown on histograms of
binned values, level by level, from a bounded sample of labelled texts.
All trees have the same depth and are stored as flat arrays, so that a
whole batch of documents walks down a tree in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrays import hashed_words, shingle_sets

FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "distinct_triples", "upper", "digits", "punctuation",
    "symbols", "beyond_ascii", "spaces", "line_length", "repeated_lines", "byte_entropy",
)
_CLASSES = {
    "upper": range(65, 91), "digits": range(48, 58), "punctuation": b"!?.,;:'\"()-", "symbols": b"#*$%&|<>{}[]\\/=+@~^_",
    "beyond_ascii": range(128, 256), "spaces": b" \t\r\n",
}
_MEMBER = np.array([[b in c for b in range(256)] for c in _CLASSES.values()], np.float64)


def describe(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as an empty one."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for first, end, hashes, offsets in hashed_words(texts):
        triples = np.diff(shingle_sets(hashes, offsets, 3)[1])
        for i in range(first, end):
            data = np.frombuffer((texts[i] or "").encode("utf-8", "surrogatepass"), np.uint8)
            words = hashes[offsets[i - first] : offsets[i - first + 1]]
            n = max(len(words), 1)
            _, uses = np.unique(words, return_counts=True)
            counts = np.bincount(data, minlength=256)
            share = counts / max(len(data), 1)
            used = share[share > 0]
            lines = [x for x in (texts[i] or "").split("\n") if x.strip()]
            by_class = _MEMBER @ share
            out[i] = (
                np.log1p(len(words)), (len(data) - counts[[9, 10, 13, 32]].sum()) / n, len(uses) / n, uses.max(initial=0) / n,
                triples[i - first] / max(n - 2, 1), *by_class, len(data) / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1), -(used * np.log2(used)).sum(),
            )
    return out


@dataclass
class Trees:
    """Complete binary trees: node ``i`` has children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            at = np.zeros(len(x), int)
            while len(at) and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on the logistic loss."""
    if not len(x):
        raise ValueError("there are no labelled texts to learn from")
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    inner = 2**depth - 1
    features, limits, leaves = np.zeros((trees, inner), int), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            width, base = 2**level, 2**level - 1
            best = np.zeros(width)
            for f, c in enumerate(cuts):
                key = (node - base) * bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(key, w, width * bins).reshape(width, bins), 1) for w in (slope, curve))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, : len(c)]
                if not gain.size:
                    continue
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best + 1e-9)
                best[better] = top[better]
                features[t, base + better] = f
                limits[t, base + better] = c[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > limits[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        leaves[t] = rate * g / (h + ridge)
        total += leaves[t][node - inner]
    return Trees(features, limits, leaves, start)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = describe(batch.column(0).to_pylist())
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], names=[*batch.schema.names[1:], "features"])


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the array ``features``; all other columns are kept."""
    ship_package(docs.sparkSession)
    rest = [c for c in docs.columns if c not in (text, "features")]
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest], "features array<float>"])
    return docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in rest]).mapInArrow(_describe, schema)


def train(labelled: DataFrame, key: str = "doc_id", label: str = "quality", sample: int = 30_000) -> Trees:
    """Fit on about ``sample`` rows with ``features`` and a 0/1 label, picked by a hash of the key.

    Null labels are passed over.  The sample is a few megabytes at most.
    Without any label there are no trees, and every text scores 0.5.
    """
    known = labelled.where(F.col(label).isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = known.where(draw).select(F.col(label).cast("double").alias("y"), "features").orderBy(key).toArrow()
    if not rows.num_rows:
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1), np.float32), np.zeros((0, 2)), 0.0)
    x = np.array(rows["features"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return grow(x, rows["y"].to_numpy())


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.value.score(x))], names=[*batch.schema.names[1:], "score"])

    return run


def with_score(described: DataFrame, model: Trees) -> DataFrame:
    """Replace ``features`` by ``score``, the probability of label 1; all other columns are kept."""
    spark = described.sparkSession
    ship_package(spark)
    rest = [c for c in described.columns if c not in ("features", "score")]
    schema = ", ".join([*[f"`{c}` {described.schema[c].dataType.simpleString()}" for c in rest], "score double"])
    return described.select("features", *[F.col(f"`{c}`") for c in rest]).mapInArrow(_score(spark.sparkContext.broadcast(model)), schema)
