"""Areas of interest: GeoJSON text drawn in a map tool, parsed into polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.udfs import parse_polygon_geojson
from ..session import spread


def parse_aois(aois: DataFrame, with_parts: bool = False) -> DataFrame:
    """One row per AOI: validity, 2-D little-endian ISO WKB, box, area and error.

    The text may be a bare geometry, a Feature or a FeatureCollection with
    exactly one Feature, and the geometry must be a Polygon or MultiPolygon.
    One Arrow-batched parse per row yields the WKB and the working form.
    """
    parsed = spread(aois.select("aoi_id", "label", "geojson")).withColumn(
        "doc", parse_polygon_geojson(F.col("geojson")))
    parsed = parsed.select(
        "aoi_id", "label", F.col("doc.error").isNull().alias("valid"), F.col("doc.geometry").alias("geometry"),
        F.col("doc.parts").alias("parts"), F.col("doc.error").alias("error"),
    )
    p = F.col("parts")
    cols = [
        "aoi_id", "label", "valid", "geometry", *G.bbox_cols(p), G.area(p).alias("area"), "error",
    ]
    if with_parts:
        cols.append("parts")
    return parsed.select(*cols)


def prepared_aois(aois: DataFrame, with_parts: bool = True) -> DataFrame:
    """Valid AOIs with box, area and (``with_parts``) the edge form used by pair predicates."""
    parsed = parse_aois(aois, with_parts=True).where(F.col("valid"))
    return parsed.select(
        "aoi_id", "label",
        F.col("xmin").alias("a_xmin"), F.col("ymin").alias("a_ymin"),
        F.col("xmax").alias("a_xmax"), F.col("ymax").alias("a_ymax"),
        F.col("area").alias("a_area"),
        *([G.vertex_count(F.col("parts")).alias("a_vertices"), G.shape(F.col("parts")).alias("a_shape")] if with_parts else []),
    )
