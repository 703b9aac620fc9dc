"""Geometry measures and predicates as Spark expressions.

All functions take and return ``Column`` objects and work on the parts
array produced by ``udfs.wkb_info`` (``array<struct<kind, rings>>``,
each ring a struct of ``x`` and ``y`` arrays).  They run inside the JVM
as higher-order functions, so no row leaves Spark for them.

Overlap area uses the edge-pair form of the intersection area: with
outer rings counter-clockwise and holes clockwise, and ``s(e)`` the sign
of an edge's x direction,

    area(A ∩ B) = -1/2 · Σ_e∈A Σ_f∈B s(e)·s(f) · ∫ |e(x) − f(x)| dx

over the x range the two edges share.  It follows from writing each
polygon's indicator function as a signed sum over the edges above a
point, and needs no clipped geometry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


EDGE = T.StructType([
    T.StructField("x0", T.DoubleType()), T.StructField("y0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()), T.StructField("y1", T.DoubleType()),
    T.StructField("areal", T.BooleanType()), T.StructField("part", T.IntegerType()),
])
SLOPE_EDGE = T.StructType([
    T.StructField("s", T.DoubleType()),
    T.StructField("xl", T.DoubleType()), T.StructField("yl", T.DoubleType()),
    T.StructField("xr", T.DoubleType()), T.StructField("k", T.DoubleType()),
])
PROBE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


# --------------------------------------------------------------------------
# Boxes and counts


def all_x(parts: Column) -> Column:
    return F.flatten(F.transform(parts, lambda p: F.flatten(F.transform(p["rings"], lambda r: r["x"]))))


def all_y(parts: Column) -> Column:
    return F.flatten(F.transform(parts, lambda p: F.flatten(F.transform(p["rings"], lambda r: r["y"]))))


def bbox_cols(parts: Column, prefix: str = "") -> list[Column]:
    """xmin, ymin, xmax, ymax over every coordinate; null when empty."""
    xs, ys = all_x(parts), all_y(parts)
    return [
        F.array_min(xs).alias(prefix + "xmin"),
        F.array_min(ys).alias(prefix + "ymin"),
        F.array_max(xs).alias(prefix + "xmax"),
        F.array_max(ys).alias(prefix + "ymax"),
    ]


def vertex_count(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda a, p: a + F.aggregate(p["rings"], F.lit(0), lambda b, r: b + F.size(r["x"])))


def ring_count(parts: Column) -> Column:
    return F.aggregate(F.filter(parts, lambda p: p["kind"] == 3), F.lit(0), lambda a, p: a + F.size(p["rings"]))


# --------------------------------------------------------------------------
# Areas


def ring_signed_area(r: Column) -> Column:
    """Shoelace area of a closed ring, positive when counter-clockwise.

    Coordinates are shifted to the ring's first vertex first, which keeps
    full precision for small rings far from the origin.
    """
    x, y = r["x"], r["y"]
    n = F.size(x)
    x0, y0 = x[0], y[0]
    twice = F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0.0),
        lambda acc, i: acc + ((x[i] - x0) * (y[i + 1] - y0) - (x[i + 1] - x0) * (y[i] - y0)),
    )
    return F.when(n >= 3, twice / 2).otherwise(F.lit(0.0))


def polygon_area(rings: Column) -> Column:
    """Outer ring minus holes, independent of winding."""
    return F.aggregate(
        F.transform(rings, lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r))).otherwise(-F.abs(ring_signed_area(r)))),
        F.lit(0.0),
        lambda a, v: a + v,
    )


def area(parts: Column) -> Column:
    """Planar area: polygons summed, holes subtracted, zero for points and lines."""
    return F.aggregate(F.filter(parts, lambda p: p["kind"] == 3), F.lit(0.0), lambda a, p: a + polygon_area(p["rings"]))


def outer_clockwise(parts: Column) -> Column:
    """True when some polygon's outer ring has negative signed area."""
    return F.exists(
        F.filter(parts, lambda p: (p["kind"] == 3) & (F.size(p["rings"]) > 0)),
        lambda p: ring_signed_area(p["rings"][0]) < 0,
    )


# --------------------------------------------------------------------------
# Edges


def _ring_edges(r: Column, areal: bool, part: Column) -> Column:
    """Consecutive vertex pairs of one ring or line, in stored order."""
    x, y = r["x"], r["y"]
    n = F.size(x)
    a = F.lit(areal)
    seg = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.struct(
            x[i].alias("x0"), y[i].alias("y0"), x[i + 1].alias("x1"), y[i + 1].alias("y1"), a.alias("areal"),
            part.alias("part"),
        ),
    )
    return F.when(n >= 2, seg).otherwise(F.array().cast(T.ArrayType(EDGE)))


def _oriented_rings(rings: Column) -> Column:
    """Rings reversed where needed so outer rings run counter-clockwise and holes clockwise.

    The winding test runs once per ring: a first pass records it, a
    second pass reverses the coordinate arrays it marks.
    """
    marked = F.transform(
        rings,
        lambda r, i: F.struct(
            r["x"].alias("x"), r["y"].alias("y"),
            F.when(i == 0, ring_signed_area(r) < 0).otherwise(ring_signed_area(r) > 0).alias("flip"),
        ),
    )
    return F.transform(
        marked,
        lambda o: F.struct(
            F.when(o["flip"], F.reverse(o["x"])).otherwise(o["x"]).alias("x"),
            F.when(o["flip"], F.reverse(o["y"])).otherwise(o["y"]).alias("y"),
        ),
    )


def edges(parts: Column) -> Column:
    """Every segment, oriented so outer rings run counter-clockwise and holes clockwise.

    Points become zero-length segments; ``areal`` marks polygon edges and
    ``part`` numbers the part that an edge belongs to.
    """
    def part_edges(p, i):
        rings = p["rings"]
        poly = F.flatten(F.transform(_oriented_rings(rings), lambda r: _ring_edges(r, True, i)))
        line = F.flatten(F.transform(rings, lambda r: _ring_edges(r, False, i)))
        point = F.transform(
            rings,
            lambda r: F.struct(r["x"][0].alias("x0"), r["y"][0].alias("y0"), r["x"][0].alias("x1"),
                               r["y"][0].alias("y1"), F.lit(False).alias("areal"), i.alias("part")),
        )
        return F.when(p["kind"] == 3, poly).when(p["kind"] == 2, line).otherwise(point)

    return F.flatten(F.transform(parts, part_edges))


def probes(parts: Column) -> Column:
    """The first vertex of every ring, line and point."""
    return F.flatten(F.transform(
        parts,
        lambda p: F.transform(
            F.filter(p["rings"], lambda r: F.size(r["x"]) > 0),
            lambda r: F.struct(r["x"][0].alias("x"), r["y"][0].alias("y")),
        ),
    ))


def slope_edges(edge_arr: Column) -> Column:
    """Polygon edges that are not vertical, in the form the overlap sum uses."""
    return F.transform(
        F.filter(edge_arr, lambda e: e["areal"] & (e["x0"] != e["x1"])),
        lambda e: F.struct(
            F.signum(e["x1"] - e["x0"]).alias("s"),
            F.least(e["x0"], e["x1"]).alias("xl"),
            F.when(e["x0"] < e["x1"], e["y0"]).otherwise(e["y1"]).alias("yl"),
            F.greatest(e["x0"], e["x1"]).alias("xr"),
            ((e["y1"] - e["y0"]) / (e["x1"] - e["x0"])).alias("k"),
        ),
    )


def shape(parts: Column) -> Column:
    """Everything the pair predicates need, computed once per geometry."""
    e = edges(parts)
    return F.struct(
        e.alias("edges"),
        slope_edges(e).alias("slopes"),
        probes(parts).alias("probes"),
    )


# --------------------------------------------------------------------------
# Pair measures


def _pair_integral(e: Column, f: Column) -> Column:
    lo = F.greatest(e["xl"], f["xl"])
    hi = F.least(e["xr"], f["xr"])
    w = hi - lo
    dy = e["yl"] - f["yl"]
    d0 = dy + (lo - e["xl"]) * e["k"] - (lo - f["xl"]) * f["k"]
    d1 = dy + (hi - e["xl"]) * e["k"] - (hi - f["xl"]) * f["k"]
    same_side = w * F.abs(d0 + d1) / 2
    crossing = w * (d0 * d0 + d1 * d1) / (2 * F.abs(d0 - d1))
    return F.when(w <= 0, F.lit(0.0)).when(d0 * d1 >= 0, same_side).otherwise(crossing)


def _window(slopes: Column) -> Column:
    """The box of some edges, a little higher than they are, so that none reaches its top or bottom."""
    right = lambda e: e["yl"] + (e["xr"] - e["xl"]) * e["k"]
    low = F.array_min(F.transform(slopes, lambda e: F.least(e["yl"], right(e))))
    high = F.array_max(F.transform(slopes, lambda e: F.greatest(e["yl"], right(e))))
    return F.struct(
        F.array_min(F.transform(slopes, lambda e: e["xl"])).alias("x0"), F.array_max(F.transform(slopes, lambda e: e["xr"])).alias("x1"),
        (low - (high - low) / 16).alias("y0"), ((high - low) * 1.125).alias("height"),
    )


def _cut_to_window(e: Column, w: Column) -> Column:
    """An edge within the window's width, moved to its corner, and flattened where it leaves its height.

    What lies above or below the window cannot change an overlap inside it.
    """
    clamp = lambda v, low, high: F.least(F.greatest(v, low), high)
    zero = F.lit(0.0)
    xl, xr = F.greatest(e["xl"], w["x0"]), F.least(e["xr"], w["x1"])
    start = (e["yl"] - w["y0"]) + (xl - e["xl"]) * e["k"]
    ends = F.struct((xl - w["x0"]).alias("xl"), (xr - w["x0"]).alias("xr"), start.alias("yl"), (start + (xr - xl) * e["k"]).alias("yr"))

    def pieces(c: Column) -> Column:
        at = lambda y: F.coalesce(c["xl"] + F.try_divide(y - c["yl"], e["k"]), c["xl"])
        first = clamp(F.least(at(zero), at(w["height"])), c["xl"], c["xr"])
        last = clamp(F.greatest(at(zero), at(w["height"])), c["xl"], c["xr"])
        left, right = clamp(c["yl"], zero, w["height"]), clamp(c["yr"], zero, w["height"])
        piece = lambda a, b, y, k: F.struct(e["s"].alias("s"), a.alias("xl"), y.alias("yl"), b.alias("xr"), k.alias("k"))
        return F.array(piece(c["xl"], first, left, zero), piece(first, last, left, e["k"]), piece(last, c["xr"], right, zero))

    return let(ends, pieces)


def overlap_area(slopes_a: Column, slopes_b: Column) -> Column:
    """Planar area of the intersection of two polygonal geometries.

    The first geometry is cut to the second one's box, and both are moved
    there, before anything is summed.  The terms are then no larger than
    that box, so a large area leaves no rounding error behind when its many
    edges cancel out.
    """
    def within(w: Column) -> Column:
        near = F.filter(slopes_a, lambda e: (e["xr"] > w["x0"]) & (e["xl"] < w["x1"]))
        cut = F.filter(F.flatten(F.transform(near, lambda e: _cut_to_window(e, w))), lambda e: e["xr"] > e["xl"])
        moved = F.transform(slopes_b, lambda f: F.struct(
            f["s"].alias("s"), (f["xl"] - w["x0"]).alias("xl"), (f["yl"] - w["y0"]).alias("yl"), (f["xr"] - w["x0"]).alias("xr"), f["k"].alias("k")))
        return let(moved, lambda m: F.aggregate(cut, F.lit(0.0), lambda total, e: total + F.aggregate(
            F.filter(m, lambda f: (f["xr"] > e["xl"]) & (f["xl"] < e["xr"])),
            F.lit(0.0),
            lambda part, f: part + e["s"] * f["s"] * _pair_integral(e, f),
        )))

    return F.greatest(F.coalesce(let(_window(slopes_b), within), F.lit(0.0)) * -0.5, F.lit(0.0))


def positive_overlap(overlap: Column, area_a: Column, area_b: Column, rel: float = 1e-12) -> Column:
    """The overlap, or exactly 0 when it is not above ``rel`` times the smaller area."""
    return F.when(overlap > F.lit(rel) * F.least(area_a, area_b), overlap).otherwise(F.lit(0.0))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_box(px, py, s) -> Column:
    return (
        (px >= F.least(s["x0"], s["x1"])) & (px <= F.greatest(s["x0"], s["x1"]))
        & (py >= F.least(s["y0"], s["y1"])) & (py <= F.greatest(s["y0"], s["y1"]))
    )


def _segments_meet(e: Column, f: Column) -> Column:
    d1 = _orient(f["x0"], f["y0"], f["x1"], f["y1"], e["x0"], e["y0"])
    d2 = _orient(f["x0"], f["y0"], f["x1"], f["y1"], e["x1"], e["y1"])
    d3 = _orient(e["x0"], e["y0"], e["x1"], e["y1"], f["x0"], f["y0"])
    d4 = _orient(e["x0"], e["y0"], e["x1"], e["y1"], f["x1"], f["y1"])
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = (
        ((d1 == 0) & _on_box(e["x0"], e["y0"], f))
        | ((d2 == 0) & _on_box(e["x1"], e["y1"], f))
        | ((d3 == 0) & _on_box(f["x0"], f["y0"], e))
        | ((d4 == 0) & _on_box(f["x1"], f["y1"], e))
    )
    return proper | touch


def _boxes_meet(e: Column, f: Column) -> Column:
    return (
        (F.greatest(e["x0"], e["x1"]) >= F.least(f["x0"], f["x1"]))
        & (F.greatest(f["x0"], f["x1"]) >= F.least(e["x0"], e["x1"]))
        & (F.greatest(e["y0"], e["y1"]) >= F.least(f["y0"], f["y1"]))
        & (F.greatest(f["y0"], f["y1"]) >= F.least(e["y0"], e["y1"]))
    )


def point_inside(p: Column, edge_arr: Column) -> Column:
    """Whether a point lies in some polygon part, by the even-odd test of each part."""
    px, py = p["x"], p["y"]
    crossed = F.filter(
        edge_arr,
        lambda e: e["areal"] & ((e["y0"] > py) != (e["y1"] > py))
        & (px < e["x0"] + F.try_divide((py - e["y0"]) * (e["x1"] - e["x0"]), e["y1"] - e["y0"])),
    )
    parts = F.transform(crossed, lambda e: e["part"])
    return let(parts, lambda c: F.exists(F.array_distinct(c), lambda k: F.size(F.filter(c, lambda x: x == k)) % 2 == 1))


def edges_meet(edges_a: Column, edges_b: Column) -> Column:
    """Whether any two edges cross or touch."""
    return F.exists(edges_a, lambda e: F.exists(edges_b, lambda f: _boxes_meet(e, f) & _segments_meet(e, f)))


def intersects(a: Column, b: Column) -> Column:
    """True when two shapes, as closed point sets, share at least one point.

    Boundaries that cross or touch are found by a segment test; otherwise
    one lies inside the other only if a first vertex of some ring, line or
    point of one is inside the polygons of the other.
    """
    a_in_b = F.exists(a["probes"], lambda p: point_inside(p, b["edges"]))
    b_in_a = F.exists(b["probes"], lambda p: point_inside(p, a["edges"]))
    return edges_meet(a["edges"], b["edges"]) | a_in_b | b_in_a


def _point_distance(px: Column, py: Column, s: Column) -> Column:
    """Distance of a point from a segment, the same whichever way the segment runs."""
    dx, dy = s["x1"] - s["x0"], s["y1"] - s["y0"]
    along = (px - s["x0"]) * dx + (py - s["y0"]) * dy
    return (
        F.when(along <= 0, F.hypot(px - s["x0"], py - s["y0"]))
        .when(along >= dx * dx + dy * dy, F.hypot(px - s["x1"], py - s["y1"]))
        .otherwise(F.abs(_orient(s["x0"], s["y0"], s["x1"], s["y1"], px, py)) / F.hypot(dx, dy))
    )


def boundary_distance(edges_a: Column, edges_b: Column) -> Column:
    """Smallest distance between two boundaries that do not meet.

    Neighbouring shapes hold a common edge in opposite directions.  Each
    edge is turned to run from its lower end, so that both give equal
    distances and ties are seen as such.
    """
    def turned(edges: Column) -> Column:
        def turn(e: Column) -> Column:
            back = (e["x0"] > e["x1"]) | ((e["x0"] == e["x1"]) & (e["y0"] > e["y1"]))
            pick = lambda a, b: F.when(back, e[b]).otherwise(e[a]).alias(a)
            return F.struct(pick("x0", "x1"), pick("y0", "y1"), pick("x1", "x0"), pick("y1", "y0"))

        return F.transform(edges, turn)

    def apart(e: Column, f: Column) -> Column:
        return F.least(
            _point_distance(e["x0"], e["y0"], f), _point_distance(e["x1"], e["y1"], f),
            _point_distance(f["x0"], f["y0"], e), _point_distance(f["x1"], f["y1"], e),
        )

    far = F.lit(float("inf"))
    return let(turned(edges_b), lambda b: F.aggregate(
        turned(edges_a), far, lambda least, e: F.least(least, F.aggregate(b, far, lambda near, f: F.least(near, apart(e, f))))))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Predicates read shapes inside nested lambdas; binding a computed
    shape this way keeps Spark from evaluating it again per element.
    """
    return F.transform(F.array(value), body)[0]


def boxes_meet(a: tuple, b: tuple, strict: bool = False) -> Column:
    """Closed (or strict) test of two boxes given as (xmin, ymin, xmax, ymax) columns."""
    axmin, aymin, axmax, aymax = a
    bxmin, bymin, bxmax, bymax = b
    if strict:
        return (axmin < bxmax) & (bxmin < axmax) & (aymin < bymax) & (bymin < aymax)
    return (axmin <= bxmax) & (bxmin <= axmax) & (aymin <= bymax) & (bymin <= aymax)
