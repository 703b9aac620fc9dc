"""Jobs that relate areas of interest (AOIs) to current building footprints.

Both sides are decoded once and written to the shared checkpoint area
(``materialize``), so the box statistics the grid join needs, the join
itself and any later stage read compact columns instead of decoding WKB
again.  Pairs are measured tile by tile (``operators.tiles``), so no shape
is copied to every pair that it is part of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import wkb as wk
from ..functions import wkt as wt
from ..functions.udfs import parse_geojson, parse_wkt, shape_literal, wkb_to_geojson, wkb_to_wkt
from ..operators import aois as A
from ..operators import buildings as B
from ..operators import nearest as N
from ..operators import overlay as O
from ..operators import tiles
from ..operators.spatial_join import bbox_join
from ..session import materialize, prepare
from ..sources.tables import read_table

# Query polygon of the single-polygon filters, as WKT.
DEFAULT_POLYGON = (
    "POLYGON((176.37 -38.135, 176.39 -38.13, 176.392 -38.12, 176.38 -38.113, "
    "176.368 -38.122, 176.37 -38.135))"
)
# Attribute predicates of the combined spatial and attribute query.
EXCLUDED_SUBTYPES = ("outbuilding", "service")


def _aois(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "aois")


def _buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "buildings")


def prepared_sides(spark: SparkSession, tables_dir: str, building_cols: tuple[str, ...] = ("region",),
                   with_parts: bool = True):
    """Valid AOIs and current buildings with boxes, areas and (optionally) parts, written once."""
    a = materialize(spark, A.prepared_aois(_aois(spark, tables_dir), with_parts), "prepared_aois")
    b = materialize(spark, B.prepared_buildings(_buildings(spark, tables_dir), extra=building_cols,
                                                with_parts=with_parts), "prepared_buildings")
    return a, b


def aoi_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated polygon geometry of every AOI, with box and area, or a reason."""
    p = A.parse_aois(_aois(spark, tables_dir))
    return p.select("aoi_id", "valid", "geometry", "xmin", "ymin", "xmax", "ymax", "area", "error")


def bbox_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AOI and building whose boxes meet (closed test), each pair once."""
    a, b = prepared_sides(spark, tables_dir, with_parts=False)
    return tiles.near(a, b, strict=False)


def bbox_pairs_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AOI and building pairs whose boxes overlap with positive width and height."""
    a, b = prepared_sides(spark, tables_dir, with_parts=False)
    return tiles.near(a, b, strict=True)


def intersecting_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AOI and building pairs whose geometries share at least one point."""
    a, b = prepared_sides(spark, tables_dir)
    return O.intersecting(a, b)


def aoi_left_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid AOI with each building it intersects, or a single null partner."""
    a, b = prepared_sides(spark, tables_dir)
    hits = materialize(spark, O.intersecting(a, b), "intersecting_pairs")
    alone = a.select("aoi_id").join(hits.select("aoi_id").distinct(), "aoi_id", "left_anti")
    return hits.unionByName(alone.withColumn("building_id", F.lit(None).cast("string")))


def _alone(a: DataFrame, b: DataFrame) -> DataFrame:
    """AOIs that intersect no building."""
    return a.join(O.area_sums(a, b, overlap=False).where("intersecting > 0"), "aoi_id", "left_anti")


def aois_without_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid AOIs that intersect no current building."""
    a, b = prepared_sides(spark, tables_dir)
    return _alone(a, b).select("aoi_id", "label")


def aoi_nearest_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid AOI that intersects no building, the nearest one and its planar distance in degrees."""
    a, b = prepared_sides(spark, tables_dir)
    return N.nearest_buildings(spark, materialize(spark, _alone(a, b), "aois_alone"), b)


def buildings_in_aois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current buildings that intersect at least one AOI, with how many."""
    a, b = prepared_sides(spark, tables_dir)
    hits = O.building_sums(a, b).where("intersecting > 0")
    return hits.join(b.select("building_id", "region"), "building_id").select(
        F.col("building_id").alias("id"), "region", F.col("intersecting").alias("aoi_count"))


def overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersection area of every candidate AOI and building pair (0 when not positive)."""
    a, b = prepared_sides(spark, tables_dir)
    return O.related_pairs(a, b, O.with_overlap).select("aoi_id", "building_id", "overlap_area")


def aoi_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every AOI the building with the largest positive overlap, ties to the lowest id."""
    a, b = prepared_sides(spark, tables_dir)
    best = O.best_matches(a, b)
    return best.select(
        "aoi_id", "building_id", "overlap_area",
        (F.col("overlap_area") / F.col("a_area")).alias("aoi_fraction"),
        (F.col("overlap_area") / F.col("b_area")).alias("building_fraction"),
    )


def top_k_overlaps(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every AOI its ``k`` largest positive overlaps, ranked from 1."""
    a, b = prepared_sides(spark, tables_dir)
    return O.ranked_overlaps(a, b, k).select(
        "aoi_id", F.col("rank").cast("int"), "building_id", "overlap_area")


def aoi_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid AOI: buildings touching it, buildings overlapping it and covered area."""
    a, b = prepared_sides(spark, tables_dir)
    out = a.select("aoi_id", "a_area").join(O.area_sums(a, b), "aoi_id", "left")
    covered = F.coalesce(F.col("covered_area"), F.lit(0.0))
    return out.select(
        "aoi_id",
        F.coalesce(F.col("intersecting"), F.lit(0)).cast("bigint").alias("intersecting"),
        F.coalesce(F.col("overlapping"), F.lit(0)).cast("bigint").alias("overlapping"),
        covered.alias("covered_area"),
        F.try_divide(covered, F.col("a_area")).alias("coverage"),
    )


def aoi_best_match_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the candidate pairs to work through and the best matches found there."""
    a, b = prepared_sides(spark, tables_dir)
    region = b.select("building_id", "region")
    near = O.building_sums(a, b, intersects=False)
    candidates = near.join(region, "building_id").groupBy("region").agg(F.sum("near").alias("candidate_pairs"))
    matches = O.best_matches(a, b).join(region, "building_id").groupBy("region").agg(
        F.count("*").alias("matched_aois"), F.count_distinct("building_id").alias("matched_buildings"), F.sum("overlap_area").alias("overlap_area"))
    every = region.select("region").distinct().join(candidates, "region", "left").join(matches, "region", "left")
    return every.fillna(0, ["candidate_pairs", "matched_aois", "matched_buildings", "overlap_area"])


def overlapping_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different current buildings that overlap with positive area."""
    b = materialize(spark, B.prepared_buildings(_buildings(spark, tables_dir)), "prepared_buildings")
    boxes = b.select("building_id", *O.B_BOX)
    first = boxes.toDF("building_a", *O.A_BOX)
    pairs = bbox_join(first, boxes, O.A_BOX, O.B_BOX, strict=True).where("building_a < building_id").select("building_a", F.col("building_id").alias("building_b"))
    side = lambda s: b.select(F.col("building_id").alias(f"building_{s}"), F.col("b_area").alias(f"area_{s}"), F.col("b_parts").alias(f"parts_{s}"))
    shaped = pairs.join(side("a"), "building_a").join(side("b"), "building_b")
    overlap = G.let(G.shape(F.col("parts_a")), lambda x: G.let(G.shape(F.col("parts_b")), lambda y: G.overlap_area(x["slopes"], y["slopes"])))
    found = shaped.select("building_a", "building_b", "area_a", "area_b", overlap.alias("raw"))
    found = found.withColumn("overlap_area", G.positive_overlap(F.col("raw"), F.col("area_a"), F.col("area_b"))).where("overlap_area > 0")
    return found.select("building_a", "building_b", "overlap_area", F.least(F.lit(1.0), F.col("overlap_area") / F.least("area_a", "area_b")).alias("smaller_fraction"))


def built_up_grid(spark: SparkSession, tables_dir: str, size: float = 0.015625) -> DataFrame:
    """Per cell of a grid of ``size`` degrees, the buildings standing in it and the area they cover."""
    b = materialize(spark, B.prepared_buildings(_buildings(spark, tables_dir)), "prepared_buildings")
    cells = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / size).cast("int"), F.floor(F.col(high) / size).cast("int")))
    placed = b.where("b_area > 0").withColumn("cell_x", cells("b_xmin", "b_xmax")).withColumn("cell_y", cells("b_ymin", "b_ymax"))
    # A cell's two level edges are all that its overlap needs.
    edge = lambda s, y: F.struct(F.lit(s).alias("s"), (F.col("cell_x") * size).alias("xl"), (y * size).alias("yl"), ((F.col("cell_x") + 1) * size).alias("xr"), F.lit(0.0).alias("k"))
    cell = F.array(edge(1.0, F.col("cell_y")), edge(-1.0, F.col("cell_y") + 1))
    overlap = G.let(G.shape(F.col("b_parts")), lambda y: G.overlap_area(cell, y["slopes"]))
    part = placed.select("cell_x", "cell_y", "b_area", overlap.alias("raw")).select("cell_x", "cell_y", G.positive_overlap(F.col("raw"), F.lit(size * size), F.col("b_area")).alias("part"))
    return part.where("part > 0").groupBy("cell_x", "cell_y").agg(F.count("*").alias("buildings"), F.sum("part").alias("covered_area")).withColumn("coverage", F.col("covered_area") / (size * size))


def _box_of(polygon_wkt: str) -> tuple:
    g, _ = wt.parse(polygon_wkt)
    xs = [p[0] for _, _, pts in wk.iter_rings(g) for p in pts]
    ys = [p[1] for _, _, pts in wk.iter_rings(g) for p in pts]
    return tuple(F.lit(v) for v in (min(xs), min(ys), max(xs), max(ys)))


def polygon_filter(buildings: DataFrame, polygon_wkt: str) -> DataFrame:
    """Prepared buildings whose exact geometry shares a point with one polygon.

    The polygon's box and shape are constants of the plan: a box test
    first, then the exact predicate on the rows that pass.
    """
    g, _ = wt.parse(polygon_wkt)
    shape = shape_literal(buildings.sparkSession, g)
    near = buildings.where(G.boxes_meet(tuple(F.col(c) for c in O.B_BOX), _box_of(polygon_wkt)))
    near = materialize(buildings.sparkSession, near, "near_polygon")
    return near.where(G.let(G.shape(F.col("b_parts")), lambda b: G.intersects(b, shape)))


def _buildings_near(spark: SparkSession, tables_dir: str, polygon_wkt: str, index_dir: str | None) -> DataFrame:
    """Building rows to search: all of them, or those that an index of exact boxes finds near the polygon."""
    raw = _buildings(spark, tables_dir)
    return B.current_rows_near(raw, index_dir, _box_of(polygon_wkt)) if index_dir else raw


def intersects_filter(spark: SparkSession, tables_dir: str, polygon_wkt: str = DEFAULT_POLYGON, index_dir: str | None = None) -> DataFrame:
    """Current buildings whose geometry shares a point with the given polygon.

    With ``index_dir``, exact boxes are kept there between searches and only
    buildings near the polygon are decoded; each delivery is indexed once.
    """
    b = B.prepared_buildings(_buildings_near(spark, tables_dir, polygon_wkt, index_dir), extra=("region",))
    return polygon_filter(b, polygon_wkt).select(F.col("building_id").alias("id"), "region")


def aoi_attribute_query(spark: SparkSession, tables_dir: str, polygon_wkt: str = DEFAULT_POLYGON, where: F.Column | str | None = None,
                        columns: tuple[str, ...] = ("height", "num_floors", "subtype"), index_dir: str | None = None) -> DataFrame:
    """Current buildings that share a point with a polygon and meet a condition on their attributes.

    ``where`` is any condition on the snapshot's columns, with SQL null
    semantics; by default buildings of at least 10 m with floors that are
    no outbuilding or service building.  It is tested before any geometry
    is decoded.  ``columns`` are returned next to the id.  ``index_dir`` is
    that of ``intersects_filter``.
    """
    if where is None:
        where = (F.col("num_floors") > 0) & (F.col("height") >= 10) & ~F.col("subtype").isin(*EXCLUDED_SUBTYPES)
    raw = _buildings_near(spark, tables_dir, polygon_wkt, index_dir)
    b = B.prepared_buildings(raw, extra=columns, where=F.expr(where) if isinstance(where, str) else where)
    return polygon_filter(b, polygon_wkt).select(F.col("building_id").alias("id"), *columns)


def geometry_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid AOI as WKT, WKB and GeoJSON, with sizes and an exact round-trip check."""
    p = A.parse_aois(_aois(spark, tables_dir)).where("valid").select("aoi_id", "geometry")
    p = p.select(
        "aoi_id", "geometry",
        wkb_to_wkt(F.col("geometry")).alias("wkt"),
        wkb_to_geojson(F.col("geometry")).alias("geojson"),
    )
    back_from_wkt = parse_wkt(F.col("wkt"))["wkb"]
    back_from_json = parse_geojson(F.col("geojson"))["features"][0]["geometry"]
    ok = F.coalesce((back_from_wkt == F.col("geometry")) & (back_from_json == F.col("geometry")), F.lit(False))
    return p.select(
        "aoi_id", "wkt",
        F.lower(F.hex("geometry")).alias("wkb_hex"),
        F.octet_length("geojson").cast("bigint").alias("geojson_bytes"),
        F.octet_length("wkt").cast("bigint").alias("wkt_bytes"),
        F.octet_length("geometry").cast("bigint").alias("wkb_bytes"),
        ok.alias("roundtrip_ok"),
    )
