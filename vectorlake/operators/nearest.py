"""Nearest building of each area, however far away it is.

A distance limit would miss remote areas, and comparing every area with
every building does not scale.  So buildings are summed up in a pyramid of
grid cells, each with the box of what it holds, and every area walks down
from the top.  At each level it drops the cells that are surely farther away
than the farthest that its nearest building can be.  A few cells around that
distance are left, whatever the number of buildings, and only the buildings
in them are measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import materialize
from .overlay import A_BOX, B_BOX

# Grid levels between two levels of the pyramid: a cell has up to 256 below it.
STEP = 4
# Room for rounding when bounds are compared.
SLACK = 1 + 1e-9


def _gap(box_a: tuple, box_b: tuple) -> Column:
    """Distance of two boxes, 0 if they meet: no two of their points are nearer."""
    ax0, ay0, ax1, ay1 = (F.col(c) for c in box_a)
    bx0, by0, bx1, by1 = (F.col(c) for c in box_b)
    zero = F.lit(0.0)
    return F.hypot(F.greatest(bx0 - ax1, ax0 - bx1, zero), F.greatest(by0 - ay1, ay0 - by1, zero))


def _reach(points: Column, box: tuple) -> Column:
    """A distance within which all of a box lies from at least one of ``points``."""
    x0, y0, x1, y1 = (F.col(c) for c in box)
    far = lambda p: F.hypot(F.greatest(F.abs(p["x"] - x0), F.abs(p["x"] - x1)), F.greatest(F.abs(p["y"] - y0), F.abs(p["y"] - y1)))
    return F.array_min(F.transform(points, far))


def _outermost(edges: Column) -> Column:
    """The vertices farthest west, east, south and north."""
    at = F.transform(edges, lambda e: F.struct(e["x0"].alias("x"), e["y0"].alias("y")))
    turned = F.transform(edges, lambda e: F.struct(e["y0"].alias("y"), e["x0"].alias("x")))
    ends = lambda points: [F.struct(p["x"].alias("x"), p["y"].alias("y")) for p in (F.array_min(points), F.array_max(points))]
    return F.array(*ends(at), *ends(turned))


def _in_reach(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Drop what is farther from an area than its nearest building can be."""
    measured = pairs.withColumn("_gap", _gap(A_BOX, B_BOX)).withColumn("_reach", _reach(F.col("points"), B_BOX))
    measured = materialize(spark, measured, "nearest_cells")
    limit = measured.groupBy("aoi_id").agg((F.min("_reach") * SLACK).alias("_limit"))
    return measured.join(limit, "aoi_id").where("_gap <= _limit").drop("_gap", "_reach", "_limit")


def _cell(level: Column | int) -> list[Column]:
    side = F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level)
    centre = lambda low, high: F.floor((F.col(low) / 2 + F.col(high) / 2) / side)
    return [centre("b_xmin", "b_xmax").alias("cell_x"), centre("b_ymin", "b_ymax").alias("cell_y")]


def nearest_candidates(spark: SparkSession, areas: DataFrame, buildings: DataFrame) -> DataFrame:
    """(aoi_id, building_id) pairs, the nearest building of every area among them.

    ``areas`` has aoi_id, a box and ``a_shape``; ``buildings`` building_id and a box.
    """
    low, high = F.least(F.min("b_xmin"), F.min("b_ymin")), F.greatest(F.max("b_xmax"), F.max("b_ymax"))
    size = F.percentile_approx(F.greatest(F.col("b_xmax") - F.col("b_xmin"), F.col("b_ymax") - F.col("b_ymin")), 0.5)
    extent, typical = buildings.agg(high - low, size).first()
    if extent is None:
        return areas.select("aoi_id", F.lit(None).cast("string").alias("building_id")).where(F.lit(False))
    top = math.ceil(math.log2(extent)) if extent > 0 else 0
    # The lowest cells are 32 buildings wide or more.
    bottom = min(top, math.ceil(math.log2(typical)) + 5) if typical > 0 else top - 10 * STEP
    levels = list(range(bottom, top + STEP, STEP))

    box = [F.min("b_xmin").alias("b_xmin"), F.min("b_ymin").alias("b_ymin"), F.max("b_xmax").alias("b_xmax"), F.max("b_ymax").alias("b_ymax")]
    placed = buildings.select("building_id", *B_BOX, *_cell(bottom))
    lowest = materialize(spark, placed.groupBy("cell_x", "cell_y").agg(*box), "lowest_cells")
    above = lambda c, n: F.floor(F.col(c) / F.pow(F.lit(2.0), n * STEP))
    every = lowest.withColumn("n", F.explode(F.array(*[F.lit(i) for i in range(len(levels))])))
    every = every.groupBy("n", above("cell_x", F.col("n")).alias("cell_x"), above("cell_y", F.col("n")).alias("cell_y")).agg(*box)
    pyramid = materialize(spark, every, "cell_pyramid")

    frontier = areas.select("aoi_id", *A_BOX, _outermost(F.col("a_shape.edges")).alias("points"))
    # Up to four cells hold everything, so that each area starts with them all.
    highest = pyramid.where(F.col("n") == len(levels) - 1).select(F.struct("cell_x", "cell_y", *B_BOX).alias("c"))
    start = [r["c"] for r in highest.collect()]
    cells = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in c.asDict().items()]) for c in start])
    frontier = _in_reach(spark, frontier.withColumn("c", F.explode(cells)).select("aoi_id", *A_BOX, "points", "c.*"))
    kept = ["aoi_id", *A_BOX, "points"]
    for n in range(len(levels) - 2, -1, -1):
        below = pyramid.where(F.col("n") == n).select("cell_x", "cell_y", *B_BOX, above("cell_x", F.lit(1)).alias("_x"), above("cell_y", F.lit(1)).alias("_y"))
        frontier = frontier.select(*kept, F.col("cell_x").alias("_x"), F.col("cell_y").alias("_y")).join(below, ["_x", "_y"]).drop("_x", "_y")
        frontier = _in_reach(spark, frontier)
    found = frontier.select(*kept, "cell_x", "cell_y").join(placed, ["cell_x", "cell_y"])
    return _in_reach(spark, found).select("aoi_id", "building_id")


def nearest_buildings(spark: SparkSession, areas: DataFrame, buildings: DataFrame) -> DataFrame:
    """(aoi_id, building_id, distance) of the building nearest to each area, ties to the lowest id.

    No area may meet a building.  ``buildings`` also has ``b_parts``.
    """
    pairs = nearest_candidates(spark, areas, buildings)
    shaped = pairs.join(buildings.select("building_id", "b_parts"), "building_id").join(areas.select("aoi_id", "a_shape"), "aoi_id")
    distance = G.let(G.edges(F.col("b_parts")), lambda b: G.boundary_distance(F.col("a_shape.edges"), b))
    measured = shaped.select("aoi_id", "building_id", distance.alias("distance"))
    best = F.min(F.struct("distance", "building_id")).alias("best")
    return measured.groupBy("aoi_id").agg(best).select("aoi_id", "best.building_id", "best.distance")
