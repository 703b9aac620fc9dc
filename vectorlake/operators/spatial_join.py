"""Two-dimensional range join of bounding boxes on a multi-level grid.

Spark plans an inequality join on four box comparisons as a nested
loop.  Here every box is instead mapped to the cells of a power-of-two
grid and the two sides meet in an equi-join on ``(level, cell_x,
cell_y)``:

* A box's *level* is the smallest grid whose cell side is at least the
  box's larger side (never below a floor chosen from the typical size
  of the left boxes).  At its own level a box covers at most 2×2 cells.
* A pair is handled at the larger of its two levels.  Each row is
  replicated only to the levels present on the other side that are
  above its own, and at each such level still covers at most 2×2
  cells, so replication is bounded by the number of distinct levels.
* A pair is emitted only in the cell that holds the lower-left corner
  of the boxes' intersection, so it appears exactly once, without a
  ``distinct``.

Cell sides are powers of two, so ``floor(x / side)`` is exact and both
sides agree on cell numbers.  Hot cells (dense cities) are split by
adaptive execution's skew-join handling; a side small enough at run
time becomes a broadcast hash join by Spark's own size check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import boxes_meet

_LEVEL_CAP = 1100  # log2 of the largest finite double is below 1024


def _size(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return F.greatest(xmax - xmin, ymax - ymin)


def _raw_level(size: Column) -> Column:
    """Smallest integer l with 2**l >= size (null for zero-size boxes)."""
    return F.when(size > 0, F.ceil(F.log2(size)).cast("int"))


def _finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return cond


def _level_stats(df: DataFrame, box: tuple[str, str, str, str], with_median: bool):
    """Grid levels present on one side (and its median box size), kept on the DataFrame object.

    A side joined several times (the same AOI table against files, row
    groups and rows) is scanned for its statistics once.
    """
    cache = df.__dict__.setdefault("_grid_level_stats", {})
    key = (tuple(box), with_median)
    if key not in cache:
        cache[key] = _compute_level_stats(df, box, with_median)
    return cache[key]


def _compute_level_stats(df: DataFrame, box: tuple[str, str, str, str], with_median: bool):
    xmin, ymin, xmax, ymax = (F.col(c) for c in box)
    size = _size(xmin, ymin, xmax, ymax)
    aggs = [F.collect_set(_raw_level(size)).alias("levels")]
    if with_median:
        aggs.append(F.percentile_approx(F.when(size > 0, size), 0.5, 1000).alias("median"))
    row = df.where(_finite(xmin, ymin, xmax, ymax)).agg(*aggs).first()
    levels = {int(v) for v in (row["levels"] or [])}
    return levels, (row["median"] if with_median else None)


def _cells(df: DataFrame, box: tuple, own_level: Column, levels: list[int], other: set[int], tag: str) -> DataFrame:
    """Replicate rows to their levels and explode the covered cells."""
    xmin, ymin, xmax, ymax = (F.col(c) for c in box)
    wanted = F.filter(
        F.array(*[F.lit(v) for v in levels]),
        lambda v: (v == own_level) | ((v > own_level) & F.array_contains(F.array(*[F.lit(o) for o in sorted(other)] or [F.lit(None).cast("int")]), v)),
    )
    out = (
        df.where(_finite(xmin, ymin, xmax, ymax))
        .withColumn(f"_{tag}lvl", own_level)
        .withColumn("_glvl", F.explode(wanted))
    )
    side = F.pow(F.lit(2.0), F.col("_glvl"))
    return (
        out.withColumn("_gcx", F.explode(F.sequence(F.floor(xmin / side), F.floor(xmax / side))))
        .withColumn("_gcy", F.explode(F.sequence(F.floor(ymin / side), F.floor(ymax / side))))
    )


def bbox_join(
    left: DataFrame,
    right: DataFrame,
    left_box: tuple[str, str, str, str],
    right_box: tuple[str, str, str, str],
    strict: bool = False,
    floor_level: int | None = None,
) -> DataFrame:
    """Every pair of rows whose boxes meet (closed test, or strict), each pair once.

    Both sides keep all their columns; names must not collide.  Rows with
    a null or non-finite box take no part.
    """
    left_levels, median = _level_stats(left, left_box, floor_level is None)
    right_levels, _ = _level_stats(right, right_box, False)
    if floor_level is None:
        floor_level = math.ceil(math.log2(median)) if median and median > 0 else 0
    floor_level = max(-_LEVEL_CAP, min(_LEVEL_CAP, floor_level))

    def lifted(levels: set[int]) -> set[int]:
        return {max(v, floor_level) for v in levels} | {floor_level}

    lv, rv = lifted(left_levels), lifted(right_levels)
    all_levels = sorted(lv | rv)

    def own(box):
        raw = _raw_level(_size(*(F.col(c) for c in box)))
        return F.greatest(F.coalesce(raw, F.lit(floor_level)), F.lit(floor_level))

    lc = _cells(left, left_box, own(left_box), all_levels, rv, "l")
    rc = _cells(right, right_box, own(right_box), all_levels, lv, "r").withColumnsRenamed(
        {"_glvl": "_rglvl", "_gcx": "_rgcx", "_gcy": "_rgcy"}
    )
    joined = lc.join(
        rc,
        (F.col("_glvl") == F.col("_rglvl")) & (F.col("_gcx") == F.col("_rgcx")) & (F.col("_gcy") == F.col("_rgcy")),
        "inner",
    )
    lx0, ly0, lx1, ly1 = (F.col(c) for c in left_box)
    rx0, ry0, rx1, ry1 = (F.col(c) for c in right_box)
    side = F.pow(F.lit(2.0), F.col("_glvl"))
    keep = (
        (F.col("_glvl") == F.greatest(F.col("_llvl"), F.col("_rlvl")))
        & boxes_meet((lx0, ly0, lx1, ly1), (rx0, ry0, rx1, ry1), strict)
        & (F.floor(F.greatest(lx0, rx0) / side) == F.col("_gcx"))
        & (F.floor(F.greatest(ly0, ry0) / side) == F.col("_gcy"))
    )
    return joined.where(keep).drop("_llvl", "_rlvl", "_glvl", "_gcx", "_gcy", "_rglvl", "_rgcx", "_rgcy")
