"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even if ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone.

    Spark's ``lower`` also folds accented letters; it is used where a text
    has none, because it is much faster than ``translate``.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs matching ``separators``."""
    return F.filter(F.split(text, separators), lambda w: w != "")


def indexes(n: Column) -> Column:
    """The array 0, 1, ..., n - 1, empty for n below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def covered_length(spans: Column) -> Column:
    """Positions inside the union of ``spans``, an array of struct<start, end> with ends exclusive."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], seen["end"]))
        return F.struct(F.greatest(seen["end"], span["end"]).cast("long").alias("end"), (seen["total"] + new).cast("long").alias("total"))

    return F.aggregate(F.sort_array(spans), zero, add, lambda seen: seen["total"])


def running_totals(lengths: Column, block: int = 256) -> Column:
    """Sums of all earlier elements, for each element of an array of longs.

    Appending to an array copies it, so totals are taken within blocks and
    then across them: long arrays stay far from quadratic cost.
    """
    zero = F.array(F.lit(0).cast("long"))

    def totals(xs: Column) -> Column:
        return F.aggregate(xs, zero, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def join(parts: Column) -> Column:
        before = totals(F.transform(parts, lambda p: F.element_at(p, -1)))
        return bind(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.transform(F.slice(p, 1, F.size(p) - 1), lambda v: v + F.get(b, i)))))

    starts = F.transform(indexes(F.ceil(F.size(lengths) / block).cast("int")), lambda i: i * block + 1)
    return bind(F.transform(starts, lambda s: totals(F.slice(lengths, s, block))), join)
