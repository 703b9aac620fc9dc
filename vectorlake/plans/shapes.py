"""Conversion jobs over geometry exports: WKB blobs, WKT text and vertex rows.

Every job is a narrow projection (one Arrow-batched decode per row) except
``vertices_to_wkb``, which groups vertex rows into geometries with two
partial-aggregating shuffles keyed by feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.udfs import pack_wkb, parse_wkt, readable_wkt, wkb_info
from ..session import prepare, run_folder
from ..sources.tables import read_table


def _shapes(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def readable(info: F.Column) -> F.Column:
    """A blob parsed completely, with finite ordinates and closed rings."""
    return info["parsed"] & ~info["nonfinite"] & ~info["unclosed"]


def normalize_wkb(df: DataFrame, col: str = "wkb", keys: tuple[str, ...] = ("shape_id",)) -> DataFrame:
    """Little-endian ISO WKB with Z and M kept and the SRID in its own column."""
    info = wkb_info(F.col(col), with_parts=False)
    d = df.select(*keys, info.alias("i"))
    i = F.col("i")
    ok = F.coalesce(readable(i), F.lit(False))
    return d.select(
        *keys,
        ok.alias("valid"),
        F.when(ok, i["wkb"]).alias("wkb"),
        F.when(ok, i["srid"]).alias("srid"),
        F.when(ok, i["has_z"]).alias("has_z"),
        F.when(ok, i["has_m"]).alias("has_m"),
        F.when(~ok, F.coalesce(i["error"], F.lit("null blob"))).alias("error"),
    )


def wkb_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite mixed-producer WKB as little-endian ISO WKB; SRID split out, Z and M kept."""
    return normalize_wkb(_shapes(spark, tables_dir, "wkb_shapes"))


def _uint32(hexcol: F.Column, byte_pos: int, little: F.Column) -> F.Column:
    """The uint32 at a zero-based byte offset of a hex string, in either byte order."""
    start = 2 * byte_pos + 1
    b = [F.substring(hexcol, start + 2 * k, 2) for k in range(4)]
    le = F.concat(b[3], b[2], b[1], b[0])
    be = F.concat(b[0], b[1], b[2], b[3])
    return F.conv(F.when(little, le).otherwise(be), 16, 10).cast("bigint")


def profile_wkb(df: DataFrame, col: str = "wkb", keys: tuple[str, ...] = ("shape_id",)) -> DataFrame:
    """Header facts of each blob from plain string and binary functions.

    Stays inside the JVM: hex, length, byte order, type code and the first
    count (after a 4-byte SRID when flagged); nothing beyond the header.
    """
    h = F.lower(F.hex(F.col(col)))
    n = F.octet_length(F.col(col))
    d = df.where(F.col(col).isNotNull()).select(*keys, h.alias("hex"), n.alias("byte_length"))
    hx, ln = F.col("hex"), F.col("byte_length")
    bo = F.when(ln >= 1, F.conv(F.substring(hx, 1, 2), 16, 10).cast("int"))
    d = d.withColumn("byte_order", bo)
    little = F.col("byte_order") == 1
    tc = F.when(F.col("byte_order").isin(0, 1) & (ln >= 5), _uint32(hx, 1, little))
    d = d.withColumn("type_code", tc)
    srid_flag = (F.col("type_code").bitwiseAND(F.lit(0x20000000)) != 0)
    base = F.col("type_code").bitwiseAND(F.lit(0x0FFFFFFF)) % 1000
    first = (
        F.when(F.col("type_code").isNull() | (base == 1), F.lit(None).cast("bigint"))
        .when(srid_flag & (ln >= 13), _uint32(hx, 9, little))
        .when(~srid_flag & (ln >= 9), _uint32(hx, 5, little))
    )
    return d.select(*keys, "hex", F.col("byte_length").cast("int").alias("byte_length"), "byte_order",
                    "type_code", first.alias("first_count"))


def wkb_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit view of a WKB column: hex, length, byte order, type code, first count."""
    return profile_wkb(_shapes(spark, tables_dir, "wkb_shapes"))


def geometry_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKT text, exact to the last bit, for every readable blob (one decode per row)."""
    d = _shapes(spark, tables_dir, "wkb_shapes").select("shape_id", readable_wkt(F.col("wkb")).alias("wkt"))
    return d.where(F.col("wkt").isNotNull())


def parse_wkt_table(df: DataFrame, text: str = "wkt", srid_col: str | None = "srid",
                    keys: tuple[str, ...] = ("shape_id",)) -> DataFrame:
    """Validated WKT as little-endian ISO WKB; invalid rows carry a reason."""
    p = parse_wkt(F.col(text))
    d = df.select(*keys, *([srid_col] if srid_col else []), p.alias("p"))
    srid = F.col("p.srid")
    if srid_col:
        srid = F.coalesce(srid, F.col(srid_col))
    ok = F.col("p.valid")
    return d.select(
        *keys,
        ok.alias("valid"),
        F.when(ok, F.col("p.geom_type")).alias("geom_type"),
        F.when(ok, F.col("p.wkb")).alias("geometry"),
        F.when(ok, srid).cast("int").alias("srid"),
        F.when(~ok, F.col("p.error")).alias("error"),
    )


def wkt_to_wkb(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse exported WKT; write the geometry table and a quarantine of bad rows.

    Returns the written table (valid and invalid rows, one per shape).
    """
    parsed = parse_wkt_table(_shapes(spark, tables_dir, "wkt_shapes"))
    out = out_dir or run_folder(spark, "wkt_to_wkb")
    parsed.write.mode("overwrite").parquet(f"{out}/all")
    table = spark.read.parquet(f"{out}/all")
    table.where("valid").write.mode("overwrite").parquet(f"{out}/geometry")
    table.where("not valid").select("shape_id", F.col("error").alias("reason")).write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    return table


def assemble_vertices(vertices: DataFrame, byte_order: str = "little") -> DataFrame:
    """One WKB geometry per feature from vertex rows; invalid features flagged.

    Copies are removed by a partial aggregation on the vertex key; the
    distinct vertices are then shuffled once by feature, and points are
    gathered per ring, rings per part and parts per feature without
    further exchanges.  A group never holds more than one geometry.
    """
    v = vertices.select("feature_key", "geom_type", "part", "ring", "seq", "x", "y", "z")
    # Copies are removed first, with a map-side partial aggregation, so a
    # feature re-sent many times does not land whole in one task; one
    # shuffle on the feature then serves all three groupings below.
    v = v.dropDuplicates(["feature_key", "part", "ring", "seq"]).repartition("feature_key")
    pt = F.struct("seq", "x", "y", "z")
    rings = v.groupBy("feature_key", "part", "ring").agg(
        F.sort_array(F.collect_list(pt)).alias("pts"),
        F.min("seq").alias("smin"), F.max("seq").alias("smax"), F.count(F.lit(1)).alias("n"),
        F.min("geom_type").alias("t0"), F.max("geom_type").alias("t1"),
        F.count(F.when(F.col("x").isNull() | F.col("y").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("z").isNull(), 1)).alias("zless"),
    )
    p = F.col("pts")
    ring_ok = (F.col("smin") == 0) & (F.col("smax") == F.col("n") - 1)
    closed = (F.col("n") >= 4) & (p[0]["x"] == p[F.col("n") - 1]["x"]) & (p[0]["y"] == p[F.col("n") - 1]["y"])
    rings = rings.select(
        "feature_key", "part", "ring", "n", "t0", "t1", "nulls", "zless",
        ring_ok.alias("seq_ok"), closed.alias("closed"),
        F.struct(
            F.transform(p, lambda q: q["x"]).alias("x"),
            F.transform(p, lambda q: q["y"]).alias("y"),
            F.transform(p, lambda q: q["z"]).alias("z"),
        ).alias("r"),
    )
    # Rings of a part must be numbered 0..k-1: smallest 0, largest k-1.
    parts = rings.groupBy("feature_key", "part").agg(
        F.min("ring").alias("rmin"), F.max("ring").alias("rmax_p"), F.count(F.lit(1)).alias("nr"),
        F.sort_array(F.collect_list(F.struct("ring", "r"))).alias("rings"),
        F.sum("n").alias("n"), F.min("t0").alias("t0"), F.max("t1").alias("t1"),
        F.sum("nulls").alias("nulls"), F.sum("zless").alias("zless"),
        F.bool_and("seq_ok").alias("seq_ok"), F.bool_and("closed").alias("closed"),
        F.max("n").alias("nmax"), F.min("n").alias("nmin"),
    )
    parts = parts.withColumn("ring_ok", (F.col("rmin") == 0) & (F.col("rmax_p") == F.col("nr") - 1))
    feats = parts.groupBy("feature_key").agg(
        F.sort_array(F.collect_list(F.struct("part", "rings"))).alias("parts"),
        F.sum("n").alias("vertex_count"),
        F.min("t0").alias("t0"), F.max("t1").alias("t1"),
        F.sum("nulls").alias("nulls"), F.sum("zless").alias("zless"),
        F.bool_and("seq_ok").alias("seq_ok"),
        F.bool_and("closed").alias("all_closed"),
        F.bool_and("ring_ok").alias("rings_ok"),
        F.max("part").alias("pmax"),
        F.count(F.lit(1)).alias("np"),
        F.min("part").alias("pmin"),
        F.max("nmax").alias("nmax"), F.min("nmin").alias("nmin"),
        F.max("rmax_p").alias("rmax"),
    )
    rs = F.col("parts")
    ring_gap = ~F.col("rings_ok")
    t = F.col("t0")
    single = t.isin("Point", "LineString", "Polygon")
    error = (
        F.when(F.col("nulls") > 0, F.lit("null ordinate"))
        .when(F.col("t0") != F.col("t1"), F.lit("geometry type differs within the feature"))
        .when(~t.isin("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon"),
              F.concat(F.lit("unsupported type "), t))
        .when((F.col("pmin") != 0) | (F.col("pmax") != F.col("np") - 1), F.lit("part numbers have gaps"))
        .when(~F.col("seq_ok"), F.lit("vertex sequence has gaps"))
        .when(ring_gap, F.lit("ring numbers have gaps"))
        .when(single & (F.col("pmax") > 0), F.lit("single geometry with several parts"))
        .when(t.isin("Point", "MultiPoint") & ((F.col("rmax") > 0) | (F.col("nmax") > 1)),
              F.lit("point with several vertices"))
        .when(t.isin("LineString", "MultiLineString") & (F.col("rmax") > 0), F.lit("line with several rings"))
        .when(t.isin("LineString", "MultiLineString") & (F.col("nmin") < 2), F.lit("line with fewer than two points"))
        .when(t.isin("Polygon", "MultiPolygon") & ~F.col("all_closed"),
              F.lit("polygon ring not closed or fewer than four points"))
    )
    has_z = F.col("zless") == 0
    d = feats.withColumn("error", error)
    ok = F.col("error").isNull()
    d = d.select("feature_key", "t0", "vertex_count", "error", ok.alias("valid"),
                 F.when(ok, rs).alias("nested"), has_z.alias("has_z"))
    # The packer gets null parts for invalid features and returns null.
    return d.select(
        "feature_key",
        F.col("t0").alias("geom_type"),
        "valid",
        pack_wkb(F.col("t0"), F.col("nested"), F.col("has_z"), F.lit(byte_order == "big")).alias("geometry"),
        F.col("vertex_count").cast("int").alias("vertex_count"),
        "error",
    )


def vertices_to_wkb(spark: SparkSession, tables_dir: str, byte_order: str = "little") -> DataFrame:
    """Assemble vertex rows into ISO WKB, one geometry per feature."""
    return assemble_vertices(_shapes(spark, tables_dir, "vertices"), byte_order)


def explode_vertices(df: DataFrame, col: str = "wkb", keys: tuple[str, ...] = ("shape_id",)) -> DataFrame:
    """One row per stored point of each readable geometry (collections flattened)."""
    info = wkb_info(F.col(col), with_parts=True)
    d = df.select(*keys, info.alias("i")).where(F.coalesce(readable(F.col("i")), F.lit(False)))
    d = d.select(*keys, F.col("i.geom_type").alias("geom_type"), F.posexplode("i.parts").alias("part", "p"))
    d = d.select(*keys, "geom_type", "part", F.col("p.kind").alias("kind"),
                 F.posexplode("p.rings").alias("ring", "r"))
    z = F.coalesce(F.col("r.z"), F.array_repeat(F.lit(None).cast("double"), F.size("r.x")))
    d = d.select(*keys, "geom_type", "part", "ring",
                 F.posexplode(F.arrays_zip(F.col("r.x").alias("x"), F.col("r.y").alias("y"), z.alias("z")))
                 .alias("seq", "v"))
    return d.select(*keys, "geom_type", F.col("part").cast("int"), F.col("ring").cast("int"),
                    F.col("seq").cast("int"), F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                    F.col("v.z").alias("z"))


def wkb_to_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode readable WKB into a vertex table, one row per stored point."""
    return explode_vertices(_shapes(spark, tables_dir, "wkb_shapes"))


def geometry_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box of every readable geometry over all parts, rings and members."""
    info = wkb_info(F.col("wkb"), with_parts=True)
    d = _shapes(spark, tables_dir, "wkb_shapes").select("shape_id", info.alias("i"))
    d = d.where(F.coalesce(readable(F.col("i")), F.lit(False)))
    return d.select("shape_id", *G.bbox_cols(F.col("i.parts")))


def wkb_source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: blobs by flavour and readability."""
    info = wkb_info(F.col("wkb"), with_parts=False)
    d = _shapes(spark, tables_dir, "wkb_shapes").select("source", "wkb", info.alias("i"))
    ok = F.coalesce(readable(F.col("i")), F.lit(False))
    d = d.withColumn("ok", ok)

    def cnt(cond):
        return F.count(F.when(cond, 1))

    return d.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        cnt(F.col("wkb").isNull()).alias("null_blobs"),
        cnt(F.col("ok")).alias("readable"),
        cnt(F.col("wkb").isNotNull() & ~F.col("ok")).alias("unreadable"),
        cnt(F.col("ok") & (F.col("i.byte_order") == 0)).alias("big_endian"),
        cnt(F.col("ok") & F.col("i.extended")).alias("extended"),
        cnt(F.col("ok") & F.col("i.has_z")).alias("with_z"),
        cnt(F.col("ok") & F.col("i.is_empty")).alias("empty"),
    )


# Reference SQL (DuckDB dialect) over a view named wkb_shapes, used by the
# tests to check wkb_profile: header fields read from the hex text.
WKB_PROFILE_SQL = """
WITH b AS (
  SELECT shape_id, lower(hex(wkb)) AS h, octet_length(wkb) AS n FROM wkb_shapes WHERE wkb IS NOT NULL
), o AS (
  SELECT *, CASE WHEN n >= 1 THEN CAST('0x' || substr(h, 1, 2) AS INTEGER) END AS bo FROM b
), t AS (
  SELECT *,
    CASE WHEN bo IN (0, 1) AND n >= 5 THEN CAST('0x' || CASE WHEN bo = 1
        THEN substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2)
        ELSE substr(h, 3, 8) END AS BIGINT) END AS tc
  FROM o
), f AS (
  SELECT *, (tc & 536870912) <> 0 AS has_srid, ((tc & 268435455) % 1000) = 1 AS is_point FROM t
)
SELECT shape_id, h AS hex, CAST(n AS INTEGER) AS byte_length, bo AS byte_order, tc AS type_code,
  CASE
    WHEN tc IS NULL OR is_point THEN NULL
    WHEN has_srid AND n >= 13 THEN CAST('0x' || CASE WHEN bo = 1
        THEN substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2)
        ELSE substr(h, 19, 8) END AS BIGINT)
    WHEN NOT has_srid AND n >= 9 THEN CAST('0x' || CASE WHEN bo = 1
        THEN substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2)
        ELSE substr(h, 11, 8) END AS BIGINT)
  END AS first_count
FROM f
"""
