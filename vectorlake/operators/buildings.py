"""Building footprints: the current snapshot, geometry audits and prepared shapes.

The raw table is a publisher's release: exact re-delivered copies,
several versions per building and dirty WKB.  ``latest_rows`` keeps one
row per id with a map-side partial aggregation (``max_by``), so a hot id
never lands whole in one task; the WKB decoder then runs only on the
surviving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.udfs import wkb_info
from ..sources import versions

SNAPSHOT_COLUMNS = [
    "id", "version", "update_time", "region", "geometry", "names_primary",
    "subtype", "class", "height", "num_floors",
]


def latest_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: the row with the largest version (copies count once)."""
    payload = [c for c in columns if c not in ("id", "version")]
    return (
        raw.groupBy("id")
        .agg(F.max_by(F.struct(F.col("version"), *[F.col(c) for c in payload]), F.col("version")).alias("r"))
        .select("id", "r.*")
    )


def polygon_status(info: str = "g") -> F.Column:
    """Why a decoded blob is not a usable polygon footprint, or null when it is."""
    g = F.col(info)
    return (
        F.when(g.isNull(), F.lit("null geometry"))
        .when(~g["parsed"], F.concat(F.lit("unreadable: "), F.coalesce(g["error"], F.lit("bad header"))))
        .when(~g["base_type"].isin(3, 6), F.concat(F.lit("not a polygon: "), g["geom_type"]))
        .when(g["nonfinite"], F.lit("non-finite ordinate"))
        .when(g["is_empty"], F.lit("empty geometry"))
        .when(g["unclosed"], F.lit("unclosed ring"))
    )


def decoded_latest(raw: DataFrame, with_parts: bool = False, where: F.Column | None = None) -> DataFrame:
    """The latest row of every building, its geometry decoded, with a reason when unusable.

    Rows that fail ``where``, a condition on attributes, are dropped before
    anything is decoded.
    """
    base = raw.select(
        "id", "version", "update_time", "region", "geometry",
        F.col("names.primary").alias("names_primary"),
        "subtype", "class", "height", "num_floors",
    )
    latest = latest_rows(base, SNAPSHOT_COLUMNS)
    if where is not None:
        latest = latest.where(where)
    return latest.withColumn("g", wkb_info(F.col("geometry"), with_parts)).withColumn("reason", polygon_status())


def current_buildings(raw: DataFrame, with_parts: bool = False, where: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the latest row of every building into (current, quarantine).

    Current rows carry geometry rewritten as little-endian ISO 2-D WKB with
    part, ring and point order and winding unchanged.  A building whose
    latest row is unusable is quarantined with a reason; an older version
    never stands in for it.
    """
    return split_decoded(decoded_latest(raw, with_parts, where), with_parts)


def split_decoded(decoded: DataFrame, with_parts: bool = False) -> tuple[DataFrame, DataFrame]:
    """(current, quarantine) from the output of ``decoded_latest``."""
    keep = [F.col(c) for c in SNAPSHOT_COLUMNS if c != "geometry"]
    current = decoded.where(F.col("reason").isNull()).select(
        *keep[:4], F.col("g.wkb2d").alias("geometry"), *keep[4:],
        *([F.col("g.parts").alias("parts")] if with_parts else []),
    ).select(*SNAPSHOT_COLUMNS, *(["parts"] if with_parts else []))
    quarantine = decoded.where(F.col("reason").isNotNull()).select("id", "version", "reason")
    return current, quarantine


def with_measures(df: DataFrame, parts: str = "parts") -> DataFrame:
    """Add box, area, vertex, part and ring counts from the parts column."""
    p = F.col(parts)
    return df.select(
        "*",
        *G.bbox_cols(p),
        G.area(p).alias("area"),
        G.vertex_count(p).alias("vertex_count"),
        F.size(p).alias("part_count"),
        G.ring_count(p).alias("ring_count"),
    )


def prepared_buildings(raw: DataFrame, extra: tuple[str, ...] = (), with_parts: bool = True, where: F.Column | None = None) -> DataFrame:
    """Current buildings with box, area and (``with_parts``) their parts.

    Pair predicates build the edge form from the parts per candidate pair,
    which keeps the written table to about two doubles per vertex.
    """
    current, _ = current_buildings(raw, with_parts=True, where=where)
    p = F.col("parts")
    return current.select(
        F.col("id").alias("building_id"),
        *[F.col(c) for c in extra],
        *G.bbox_cols(p, "b_"),
        G.area(p).alias("b_area"),
        *([p.alias("b_parts")] if with_parts else []),
    )


def known_extents(raw: DataFrame, index: str) -> DataFrame:
    """Exact box of every version of a building, kept in the folder ``index`` between runs.

    Only versions that ``index`` lacks are decoded, so a new delivery costs
    what it adds.  Versions without a usable polygon have a null box.
    """
    key = ["id", "version"]

    def measure(new: DataFrame) -> DataFrame:
        rows = latest_rows_per_version(raw.join(new, key, "left_semi")).withColumn("g", wkb_info(F.col("geometry"), True))
        parts = F.when(polygon_status().isNull(), F.col("g.parts"))
        return rows.select(*key, parts.alias("parts")).select(*key, *G.bbox_cols(F.col("parts")))

    return versions.compute_once(raw.sparkSession, index, raw.select(key).where("id is not null and version is not null").distinct(), key, measure)


def current_rows_near(raw: DataFrame, index: str, box: tuple) -> DataFrame:
    """The raw rows of current buildings whose exact box meets ``box``, found without decoding any."""
    extents = known_extents(raw, index)
    newest = raw.groupBy("id").agg(F.max("version").alias("version"))
    near = extents.where(G.boxes_meet(tuple(F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")), box)).select("id", "version")
    return raw.join(near.join(newest, ["id", "version"]), ["id", "version"], "left_semi")


def geometry_audit(raw: DataFrame) -> DataFrame:
    """Status of every distinct (id, version) row's geometry.

    The first that applies: null, unreadable, empty, unclosed, ok.
    """
    rows = latest_rows_per_version(raw)
    g = F.col("g")
    status = (
        F.when(F.col("geometry").isNull(), "null")
        .when(~g["parsed"] | ~g["base_type"].isin(3, 6) | g["nonfinite"], "unreadable")
        .when(g["is_empty"], "empty")
        .when(g["unclosed"], "unclosed")
        .otherwise("ok")
    )
    audited = rows.withColumn("g", wkb_info(F.col("geometry"), True)).withColumn("status", status)
    return audited.select(
        "id", "version", "status",
        F.when(~F.col("status").isin("null", "unreadable"), g["byte_order"]).alias("byte_order"),
        F.when(F.col("status") == "ok", G.outer_clockwise(g["parts"])).alias("clockwise"),
        "g", "bbox",
    )


def latest_rows_per_version(raw: DataFrame) -> DataFrame:
    """One row per (id, version); copies are identical, so any one stands."""
    return (
        raw.groupBy("id", "version")
        .agg(F.first(F.struct("geometry", "bbox")).alias("r"))
        .select("id", "version", "r.*")
    )


def bbox_audit(raw: DataFrame) -> DataFrame:
    """Compare each stored float32 box with the exact extent of its geometry."""
    audited = geometry_audit(raw).where(F.col("status").isin("ok", "unclosed"))
    parts = F.col("g.parts")
    ex = audited.select("id", "version", "bbox", *G.bbox_cols(parts, "ex_"))
    b = F.col("bbox")
    status = (
        F.when(b.isNull(), "missing")
        .when(
            (b["xmin"].cast("double") > F.col("ex_xmin")) | (b["ymin"].cast("double") > F.col("ex_ymin"))
            | (b["xmax"].cast("double") < F.col("ex_xmax")) | (b["ymax"].cast("double") < F.col("ex_ymax")),
            "narrow",
        )
        .otherwise("ok")
    )
    return ex.select("id", "version", status.alias("status"), "ex_xmin", "ex_ymin", "ex_xmax", "ex_ymax")


def revision_summary(raw: DataFrame) -> DataFrame:
    """Ids with more than one distinct version: counts, copies and time span."""
    per_version = raw.groupBy("id", "version").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("update_time").alias("t0"),
        F.max("update_time").alias("t1"),
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.sum(F.col("n") - 1).cast("bigint").alias("copies"),
            F.min("version").alias("min_version"),
            F.max("version").alias("max_version"),
            F.min("t0").alias("first_update"),
            F.max("t1").alias("last_update"),
        )
        .where(F.col("versions") >= 2)
    )
