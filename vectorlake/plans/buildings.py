"""Jobs over the building footprint table: snapshot, audits, measures, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.udfs import text_bytes, wkb_info, wkb_to_geojson
from ..operators import buildings as B
from ..session import materialize, prepare, run_folder
from ..sources.tables import read_table

# Query box used by the box filters: (xmin, ymin, xmax, ymax).
DEFAULT_BOX = (176.37, -38.135, 176.39, -38.115)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "buildings")


def current_with_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _ = B.current_buildings(_raw(spark, tables_dir), with_parts=True)
    return current


def building_current_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current building table and its quarantine; return the table.

    One row per id from its highest version; buildings whose current row
    has no usable polygon are quarantined with a reason.
    """
    decoded = materialize(spark, B.decoded_latest(_raw(spark, tables_dir)), "decoded_buildings")
    current, quarantine = B.split_decoded(decoded)
    out = out_dir or run_folder(spark, "building_current_snapshot")
    current.write.mode("overwrite").parquet(f"{out}/current")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/current")


def building_geometry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometry status, byte order and outer-ring winding of each distinct row."""
    return B.geometry_audit(_raw(spark, tables_dir)).select("id", "version", "status", "byte_order", "clockwise")


def building_bbox_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored float32 box against the exact extent: ok, narrow or missing."""
    return B.bbox_audit(_raw(spark, tables_dir))


def building_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried in several versions: version count, copies and time span."""
    return B.revision_summary(_raw(spark, tables_dir))


def geometry_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area, vertex, part and ring counts of every current footprint."""
    m = B.with_measures(current_with_parts(spark, tables_dir))
    return m.select("id", "area", "vertex_count", "part_count", "ring_count")


def building_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box over every point of every current footprint, with their count."""
    cur = current_with_parts(spark, tables_dir).select(*G.bbox_cols(F.col("parts")))
    return cur.agg(
        F.count(F.lit(1)).alias("buildings"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def region_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box of the current footprints in each region."""
    cur = current_with_parts(spark, tables_dir).select("region", *G.bbox_cols(F.col("parts")))
    return cur.groupBy("region").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def region_footprint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: current buildings, total planar area, heights and named buildings."""
    cur = current_with_parts(spark, tables_dir).select(
        "region", "height", "names_primary", G.area(F.col("parts")).alias("area")
    )
    return cur.groupBy("region").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum("area").alias("total_area"),
        F.count("height").alias("with_height"),
        F.avg("height").alias("mean_height"),
        F.count(F.when(F.col("names_primary").rlike(r"[^\s\p{Z}]"), 1)).alias("named"),
    )


def source_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each source dataset contributed to the current buildings, for licence notices and trust.

    Only the sources of a building's current row count.  A building counts
    once for each dataset that it names, with its whole area.
    """
    raw = _raw(spark, tables_dir)
    current = current_with_parts(spark, tables_dir).select("id", G.area(F.col("parts")).alias("area"))
    sources = B.latest_rows(raw.select("id", "version", "sources"), ["id", "version", "sources"]).select("id", "sources")
    named = F.filter("sources", lambda s: s["dataset"].isNotNull())
    entries = current.join(sources, "id").withColumn("entries", named).withColumn("names", F.array_distinct(F.transform("entries", lambda s: s["dataset"])))
    each = entries.select("area", "entries", (F.size("names") == 1).alias("sole"), F.explode("names").alias("dataset"))
    each = each.withColumn("own", F.filter("entries", lambda s: s["dataset"] == F.col("dataset")))
    confidence = F.filter(F.transform("own", lambda s: s["confidence"]), lambda c: c.isNotNull())
    summed = each.select(
        "dataset", "area", "sole", F.size(confidence).alias("n"), F.aggregate(confidence, F.lit(0.0), lambda a, c: a + c).alias("total"),
        F.array_max(F.transform("own", lambda s: s["update_time"])).alias("updated"))
    return summed.groupBy("dataset").agg(
        F.count("*").alias("buildings"), F.count_if("sole").alias("sole_source"), F.sum("area").alias("built_area"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_confidence"), F.max("updated").alias("latest_update"))


def bbox_filter(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX, strict: bool = False) -> DataFrame:
    """Raw rows whose box meets ``box``; the stored box, else the geometry's.

    Rows with a stored box are decided by four comparisons pushed into the
    Parquet scan; only rows without one are decoded.
    """
    raw = _raw(spark, tables_dir)
    bx = tuple(F.lit(float(v)) for v in box)
    stored = raw.where(F.col("bbox").isNotNull()).select(
        "id", "version",
        *[F.col(f"bbox.{c}").cast("double").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")],
    )
    stored = stored.where(G.boxes_meet(tuple(F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")), bx, strict))
    derived = (
        raw.where(F.col("bbox").isNull() & F.col("geometry").isNotNull())
        .select("id", "version", wkb_info(F.col("geometry"), True).alias("g"))
        .where(F.col("g.parsed") & ~F.col("g.nonfinite") & ~F.col("g.unclosed"))
        .select("id", "version", *G.bbox_cols(F.col("g.parts")))
        .where(F.col("xmin").isNotNull())
    )
    derived = derived.where(G.boxes_meet(tuple(F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")), bx, strict))
    return stored.unionByName(derived)


def nested_field_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the primary name and the four stored box leaves, for every raw row."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "id", "version",
        F.col("names.primary").alias("names_primary"),
        *[F.col(f"bbox.{c}").alias(f"bbox_{c}") for c in ("xmin", "ymin", "xmax", "ymax")],
    )


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The first ``n`` raw rows by id, then newest version and update time."""
    raw = _raw(spark, tables_dir)
    return (
        raw.select(
            "id", "version", "update_time",
            *[F.col(f"bbox.{c}").alias(f"bbox_{c}") for c in ("xmin", "ymin", "xmax", "ymax")],
        )
        .orderBy(F.col("id").asc(), F.col("version").desc(), F.col("update_time").desc())
        .limit(n)
    )


def geometry_to_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact GeoJSON geometry text of every current footprint, with its byte length."""
    current, _ = B.current_buildings(_raw(spark, tables_dir))
    gj = current.select("id", wkb_to_geojson(F.col("geometry")).alias("geojson"))
    return gj.select("id", "geojson", F.octet_length("geojson").cast("bigint").alias("bytes"))


def encoding_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: vertices and bytes of current footprints as GeoJSON, WKT and WKB.

    The text forms are produced where the row is, and only their lengths
    leave the Python worker.
    """
    cur = current_with_parts(spark, tables_dir)
    sized = cur.select("region", G.vertex_count(F.col("parts")).alias("v"), text_bytes("geometry").alias("text"), F.octet_length("geometry").alias("wb"))
    agg = sized.groupBy("region").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum("v").cast("bigint").alias("vertices"),
        F.sum("text.geojson").cast("bigint").alias("geojson_bytes"),
        F.sum("text.wkt").cast("bigint").alias("wkt_bytes"),
        F.sum("wb").cast("bigint").alias("wkb_bytes"),
    )
    return agg.select(
        "*",
        (F.col("wkt_bytes") / F.col("wkb_bytes")).alias("wkt_per_wkb"),
        (F.col("geojson_bytes") / F.col("wkb_bytes")).alias("geojson_per_wkb"),
        (F.col("wkb_bytes") / F.col("vertices")).alias("wkb_bytes_per_vertex"),
    )


# Reference SQL (DuckDB dialect) over a view named buildings, used by the
# tests to check the raw-table jobs above.
NESTED_FIELD_SELECT_SQL = """
SELECT id, version, names.primary AS names_primary,
       bbox.xmin AS bbox_xmin, bbox.ymin AS bbox_ymin, bbox.xmax AS bbox_xmax, bbox.ymax AS bbox_ymax
FROM buildings
"""

ORDERED_PREVIEW_SQL = """
SELECT id, version, update_time,
       bbox.xmin AS bbox_xmin, bbox.ymin AS bbox_ymin, bbox.xmax AS bbox_xmax, bbox.ymax AS bbox_ymax
FROM buildings
ORDER BY id, version DESC, update_time DESC
LIMIT 4
"""

REVISION_SUMMARY_SQL = """
WITH v AS (
  SELECT id, version, count(*) AS n, min(update_time) AS t0, max(update_time) AS t1
  FROM buildings GROUP BY id, version
)
SELECT id, CAST(count(*) AS INTEGER) AS versions, CAST(sum(n - 1) AS BIGINT) AS copies,
       min(version) AS min_version, max(version) AS max_version,
       min(t0) AS first_update, max(t1) AS last_update
FROM v GROUP BY id HAVING count(*) >= 2
"""
