"""GeoJSON files as rows, however large a single collection is.

A file of up to ``RANGE_BYTES`` is read whole.  A larger one is cut into
byte ranges that are read side by side:

1. Each range counts its quotes and brackets, once as if it began inside a
   string and once as if not.  Added up in order, the quotes tell which of
   the two is true, and the brackets how deep every range begins.
2. Each range hands out the features that begin in it, reading on to the end
   of the last one, and keeps the rest of the text with a stand-in for them.
   Joined up, that rest is a small document that shows whether the whole
   file is well formed.

So the split never depends on what strings hold or where ranges end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import materialize
from .files import resolve

RANGE_BYTES = 16 << 20
LOOK_BACK = 256
BATCH_BYTES = 4 << 20

STAND_IN = b'{"type":"Feature","geometry":null,"properties":null}'
_REPEATED = re.compile(re.escape(STAND_IN) + rb"(?:[ \t\r\n]*,[ \t\r\n]*" + re.escape(STAND_IN) + rb")+")
_FEATURES_KEY = re.compile(rb'"features"[ \t\r\n]*:[ \t\r\n]*$')

_STEP = np.zeros(256, np.int64)
_STEP[list(b"{[")], _STEP[list(b"}]")] = 1, -1

Batches = Iterator[pa.RecordBatch]


class _Text:
    """Part of a file, with the places of its quotes and brackets (counted from the file's start)."""

    def __init__(self, source, start: int, end: int) -> None:
        look = LOOK_BACK
        while True:
            self.first = max(0, start - look)
            source.seek(self.first)
            self.data = source.read(end - self.first)
            if self.first == 0 or self.data[: start - self.first].strip(b"\\"):
                break
            look *= 2
        bytes_ = np.frombuffer(self.data, np.uint8)
        quotes = np.flatnonzero(bytes_ == ord('"'))
        escapes, live, back = np.zeros(len(quotes), np.int64), np.arange(len(quotes)), 1
        while len(live):
            at = quotes[live] - back
            live = live[(at >= 0) & (bytes_[at] == ord("\\"))]
            escapes[live] += 1
            back += 1
        self.quotes = quotes[escapes % 2 == 0] + self.first
        self.quotes = self.quotes[self.quotes >= start]
        self.brackets = np.flatnonzero(_STEP[bytes_]) + self.first
        self.brackets = self.brackets[self.brackets >= start]
        self.bytes = bytes_

    def structure(self, inside: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places and steps of the brackets outside strings, if the part begins ``inside`` one or not."""
        open_ = (np.searchsorted(self.quotes, self.brackets) + inside) % 2 == 0
        places = self.brackets[open_]
        return places, _STEP[self.bytes[places - self.first]]

    def cut(self, start: int, end: int) -> bytes:
        return self.data[start - self.first : end - self.first]


def _containers(text: _Text, places: np.ndarray, before: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where members of the root object open, and which of them are its list of features."""
    opened = places[(before == 1) & (steps > 0)]
    listed = [text.cut(p, p + 1) == b"[" and bool(_FEATURES_KEY.search(text.cut(max(text.first, p - LOOK_BACK), p))) for p in opened.tolist()]
    return opened, np.array(listed, bool)


def _each(ranges: DataFrame, work: Callable, schema: str) -> DataFrame:
    """The rows that ``work`` yields for the open file and the fields of every range."""
    target = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                fs, name = resolve(row["path"])
                with fs.open_input_file(name) as source:
                    for out in work(source, row):
                        held.append(out)
                        size += 200 + len(out.get("text") or b"") + len(out.get("rest") or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=target)
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=target)

    # The rows themselves are too short for Spark to spread them.
    tasks = min(ranges.count(), 4 * ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(1, tasks)).mapInArrow(run, schema)


def _count(source, row: dict) -> Iterator[dict]:
    text = _Text(source, row["start"], row["end"])
    outside, inside = (int(text.structure(i)[1].sum()) for i in (False, True))
    yield {"path": row["path"], "start": row["start"], "end": row["end"], "quotes": len(text.quotes), "outside": outside, "inside": inside}


def _find_list(source, row: dict) -> Iterator[dict]:
    text = _Text(source, row["start"], row["end"])
    places, steps = text.structure(row["in_string"])
    _, listed = _containers(text, places, row["depth"] + np.cumsum(steps) - steps, steps)
    yield {k: row[k] for k in ("path", "start", "end", "in_string", "depth")} | {"last_listed": bool(listed[-1]) if len(listed) else None}


def _find_end(source, start: int, inside: bool, depth: int) -> int | None:
    """Where the feature that is open at ``start`` ends; null if the file does before."""
    size = 1 << 16
    while True:
        text = _Text(source, start, start + size)
        places, steps = text.structure(inside)
        closed = places[(depth + np.cumsum(steps) == 2) & (steps < 0)]
        if len(closed):
            return int(closed[0]) + 1
        if start + size > text.first + len(text.data):
            return None
        size *= 4


def _extract(source, row: dict) -> Iterator[dict]:
    start, end = row["start"], row["end"]
    text = _Text(source, start, end)
    places, steps = text.structure(row["in_string"])
    after = row["depth"] + np.cumsum(steps)
    opened, listed = _containers(text, places, after - steps, steps)
    within = np.concatenate([[row["listed"]], listed])[np.searchsorted(opened, places)].astype(bool)
    begins = places[within & (after == 3) & (steps > 0)].tolist()
    ends = (places[within & (after == 2) & (steps < 0)] + 1).tolist()

    rest, at, k = [], start, 0
    if row["listed"] and row["depth"] > 2:  # the feature that is open here belongs to an earlier range
        at = ends.pop(0) if ends else end
    for k, begin in enumerate(begins):
        stop = ends[k] if k < len(ends) else _find_end(source, end, (row["in_string"] + len(text.quotes)) % 2 == 1, int(after[-1]))
        if stop is None:
            break
        if stop <= end:
            feature = text.cut(begin, stop)
        else:
            source.seek(begin)
            feature = source.read(stop - begin)
        rest += [text.cut(at, begin), STAND_IN]
        at = min(stop, end)
        yield {"path": row["path"], "start": start, "place": k, "text": feature, "rest": None}
    rest.append(text.cut(at, end))
    yield {"path": row["path"], "start": start, "place": None, "text": None, "rest": _REPEATED.sub(STAND_IN, b"".join(rest))}


def _ranges(spark: SparkSession, files: DataFrame, size: int) -> DataFrame:
    """The byte ranges of ``files`` with the state in which each begins."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long")))
    ranges = files.select("path", "length", starts.alias("start")).select("path", "start", F.least(F.col("start") + size, "length").alias("end"))
    place = "path string, start bigint, end bigint"
    counted = materialize(spark, _each(ranges, _count, f"{place}, quotes bigint, outside bigint, inside bigint"), "range_counts")

    # One short row per range: what all ranges before it add up to.
    order = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0))
    placed = counted.withColumn("in_string", sum_before("quotes") % 2 == 1)
    placed = placed.withColumn("step", F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))).withColumn("depth", sum_before("step"))
    state = f"{place}, in_string boolean, depth bigint"
    found = materialize(spark, _each(placed.select("path", "start", "end", "in_string", "depth"), _find_list, f"{state}, last_listed boolean"), "range_states")
    return found.withColumn("listed", F.coalesce(F.last("last_listed", ignorenulls=True).over(order), F.lit(False))).drop("last_listed")


def utf8_text(data: Column) -> Column:
    """Bytes as text, or null where they are not UTF-8."""
    return F.when(F.is_valid_utf8(data.cast("string")), data.cast("string"))


def read_large_files(spark: SparkSession, files: DataFrame, size: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """(documents, features) of the GeoJSON ``files``, given by path and length.

    Documents are (path, body) with at most one stand-in for all features of
    a collection, which follow as (path, feature_index, text).
    """
    ranges = materialize(spark, _ranges(spark, files, size), "ranges")
    parts = materialize(spark, _each(ranges, _extract, "path string, start bigint, place bigint, text binary, rest binary"), "range_features")

    rest = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", F.hex("rest").alias("hex")))), lambda r: r["hex"]), "")
    bodies = parts.where("rest is not null").groupBy("path").agg(rest.alias("hex")).select("path", utf8_text(F.unhex("hex")).alias("body"))
    stand_in = STAND_IN.decode()
    repeated = re.escape(stand_in) + r"(?:[ \t\r\n]*,[ \t\r\n]*" + re.escape(stand_in) + ")+"
    documents = bodies.withColumn("body", F.regexp_replace("body", repeated, stand_in))

    features = parts.where("place is not null")
    order = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = features.groupBy("path", "start").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))).drop("n")
    numbered = features.join(F.broadcast(before), ["path", "start"]).select("path", (F.col("before") + F.col("place")).cast("int").alias("feature_index"), utf8_text(F.col("text")).alias("text"))
    return documents, numbered
