"""Language of a text from the average of its hashed subword embeddings.

A text's features are all its runs of two to four bytes, ASCII letters
lower-cased, hashed into a fixed number of buckets.  Their embeddings are
averaged and a linear softmax names the language.  Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample;
for prediction they collapse into one table of scores per bucket.

Scores are calibrated on a part of the sample that training does not see:
a temperature makes them probabilities, and ``reject_below`` is the score
above which the wanted share of that part is right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
CHUNK = 1 << 20
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def subwords(text: str) -> Iterator[np.ndarray]:
    """The buckets of all subwords of a text, a chunk at a time."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, max(len(data) - 1, 0), CHUNK):
        part = _FOLD[data[at : at + CHUNK + 3]]
        run, out = part, []
        for n in (2, 3, 4):
            run = run[:-1] * np.uint32(0x01000193) ^ part[n - 1 :]
            out.append(((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))[:CHUNK])
        yield np.concatenate(out)


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, accepted); texts without a letter are ``und`` and never accepted."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.table[buckets].sum(0, dtype=np.float64)
            n += len(buckets)
        p = _softmax((total / max(n, 1) + self.bias)[None])[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.reject_below)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], width: int = 16, epochs: int = 12, rate: float = 0.5, precision: float = 0.99, seed: int = 1) -> Model:
    """Train on (language, buckets, their counts) triples; every fifth one calibrates."""
    languages = sorted({s[0] for s in samples})
    if not languages:
        raise ValueError("there is no labelled text to learn a language from")
    rng = np.random.default_rng(seed)
    samples = [samples[i] for i in rng.permutation(len(samples))]
    labels = np.array([languages.index(s[0]) for s in samples])

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            _, buckets, counts = samples[r]
            x[i, buckets] = counts / max(counts.sum(), 1)
        return x

    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    top, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    held = np.arange(len(samples)) % 5 == 4 if len(samples) >= 5 else np.zeros(len(samples), bool)
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(train), -(-len(train) // 32)):
            x = dense(rows)
            hidden = x @ embed
            error = _softmax(hidden @ top + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= rate * (1 - epoch / epochs) / len(rows)
            # Averages are tiny against single counts, so embeddings take longer steps.
            embed -= BUCKETS / 64 * (x.T @ (error @ top.T))
            top -= 4 * hidden.T @ error
            bias -= error.sum(0)

    table = embed @ top
    check = np.flatnonzero(held) if held.any() else train
    logits = np.concatenate([dense(rows) @ table + bias for rows in np.array_split(check, -(-len(check) // 64))])
    right = labels[check]
    losses = {t: -np.log(_softmax(logits * t)[np.arange(len(check)), right] + 1e-12).mean() for t in np.geomspace(0.25, 16, 25)}
    sharpness = min(losses, key=losses.get)
    p = _softmax(logits * sharpness)
    order = np.argsort(-p.max(1))
    share = np.cumsum((p.argmax(1) == right)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(share >= precision)
    reject_below = float(p.max(1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, (table * sharpness).astype(np.float32), bias * sharpness, reject_below)


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(*batch.columns, strict=True):
            counts = np.zeros(BUCKETS, np.int64)
            for buckets in subwords(text.as_py()):
                counts += np.bincount(buckets, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pylist([{"label": label.as_py(), "buckets": used.astype(np.uint16).tobytes(), "counts": counts[used].astype(np.float32).tobytes()}])


def train(labelled: DataFrame, key: str = "doc_id", label: str = "lang", text: str = "text", sample: int = 4000) -> Model:
    """Fit on about ``sample`` whole texts, spread evenly over the languages.

    Rows are picked by a hash of their key; those with a null label or text
    are passed over.  At most ``sample`` sparse counts of 100 kB reach the
    driver.  Without any such row the model knows no language and calls every
    text ``und``.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"), F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)).alias("draw")).where("label is not null and text is not null")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    limits = sizes.select(F.col("label").alias("_label"), (F.lit(sample * float(1 << 30)) / F.lit(max(1, sizes.count())) / F.col("n")).alias("below"))
    # One row per language, of which the model holds a column each.
    chosen = known.join(F.broadcast(limits), (F.col("label") == F.col("_label")) & (F.col("draw") < F.col("below"))).select("label", "text")
    rows = chosen.mapInArrow(_count_subwords, "label string, buckets binary, counts binary").orderBy("label", "buckets", "counts").collect()
    if not rows:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    return fit([(r["label"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["counts"], np.float32)) for r in rows])


def _predict(model, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch.column(0)]
            language, score, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], names=names)

    return run


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred``, ``score`` and ``accepted``; all other columns are kept."""
    spark = docs.sparkSession
    ship_package(spark)
    added = {"lang_pred": "string", "score": "double", "accepted": "boolean"}
    rest = [c for c in docs.columns if c != text and c not in added]
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest], *[f"{c} {t}" for c, t in added.items()]])
    sent = spark.sparkContext.broadcast(model)
    return docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in rest]).mapInArrow(_predict(sent, [*rest, *added]), schema)
