"""Spark wrappers around the per-value codecs.

Each wrapper is an Arrow-batched Python UDF: Spark ships column batches
to a Python worker, the codec handles one value at a time, and the
result comes back as a typed Spark struct.  Only parsing and byte
packing live here; measurements and predicates are Spark expressions
(see ``geometry.py``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from . import geojson as gj
from . import wkb as wk
from . import wkt as wt

RING = T.StructType([
    T.StructField("x", T.ArrayType(T.DoubleType())),
    T.StructField("y", T.ArrayType(T.DoubleType())),
    T.StructField("z", T.ArrayType(T.DoubleType())),
    T.StructField("m", T.ArrayType(T.DoubleType())),
])
# One primitive part: kind 1 point, 2 line, 3 polygon; a point has one
# ring of one coordinate (none when empty), a line one ring.
PART = T.StructType([
    T.StructField("kind", T.IntegerType()),
    T.StructField("rings", T.ArrayType(RING)),
])
PARTS = T.ArrayType(PART)

# How a little-endian 2-D polygon of one ring begins, up to the ring's number of points.
_PLAIN = b"\x01\x03\x00\x00\x00\x01\x00\x00\x00"

WKB_INFO = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("byte_order", T.IntegerType()),
    T.StructField("type_code", T.LongType()),
    T.StructField("base_type", T.IntegerType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("has_z", T.BooleanType()),
    T.StructField("has_m", T.BooleanType()),
    T.StructField("extended", T.BooleanType()),
    T.StructField("is_empty", T.BooleanType()),
    T.StructField("unclosed", T.BooleanType()),
    T.StructField("nonfinite", T.BooleanType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("wkb", T.BinaryType()),
    T.StructField("wkb2d", T.BinaryType()),
    T.StructField("parts", PARTS),
])


def parts_of(g: wk.Geom) -> list:
    """The Spark working form of a decoded geometry."""
    out = []
    for p in wk.primitive_parts(g):
        if p.code == 1:
            seqs = [] if p.items is None else [[p.items]]
        elif p.code == 2:
            seqs = [p.items]
        else:
            seqs = p.items
        rings = []
        for pts in seqs:
            zi = 2 if p.has_z else None
            mi = (3 if p.has_z else 2) if p.has_m else None
            rings.append({
                "x": [q[0] for q in pts],
                "y": [q[1] for q in pts],
                "z": [q[zi] for q in pts] if zi is not None else None,
                "m": [q[mi] for q in pts] if mi is not None else None,
            })
        out.append({"kind": p.code, "rings": rings})
    return out


def wkb_info_value(blob, with_parts: bool = True) -> dict | None:
    if blob is None:
        return None
    blob = bytes(blob)
    res = {"parsed": False, "byte_order": blob[0] if blob else None}
    try:
        h = wk.peek_header(blob)
        res.update(type_code=h.raw_code, base_type=h.code, geom_type=wk.TYPE_NAMES[h.code],
                   srid=h.srid, has_z=h.has_z, has_m=h.has_m, extended=h.extended)
    except wk.WkbError:
        pass
    try:
        d = wk.decode(blob)
    except wk.WkbError as e:
        res["error"] = str(e)
        return res
    g = d.geom
    npts = wk.point_count(g)
    res.update(
        parsed=True,
        is_empty=npts == 0,
        unclosed=wk.has_unclosed_ring(g),
        nonfinite=d.nonfinite,
        points=npts,
        wkb=wk.encode(g, keep_zm=True),
        wkb2d=wk.encode(g, keep_zm=False),
    )
    if d.nonfinite:
        res["error"] = "non-finite ordinate"
    elif res["unclosed"]:
        res["error"] = "polygon ring not closed or fewer than four points"
    if with_parts:
        res["parts"] = parts_of(g)
    return res


def _plain_polygons(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which blobs are little-endian 2-D polygons of one sound ring: (row numbers, points of each, coordinates)."""
    start, end = (lambda o: (o[:-1], o[1:]))(np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset:blobs.offset + len(blobs) + 1].astype(np.int64))
    count = (end - start - len(_PLAIN) - 4) // 16
    rows = np.flatnonzero(blobs.is_valid().to_numpy(False) & (count >= 4) & (end - start == len(_PLAIN) + 4 + 16 * count))
    if not len(rows):
        return rows, count[rows], np.zeros((0, 2))
    data = np.frombuffer(blobs.buffers()[2], np.uint8)
    head = data[start[rows, None] + np.arange(len(_PLAIN) + 4)]
    said = np.ascontiguousarray(head[:, len(_PLAIN):]).view("<u4")[:, 0]
    rows = rows[(head[:, :len(_PLAIN)] == np.frombuffer(_PLAIN, np.uint8)).all(1) & (said == count[rows])]

    def points(rows: np.ndarray) -> np.ndarray:
        size = 16 * count[rows]
        return data[np.repeat(end[rows] - np.cumsum(size), size) + np.arange(size.sum())].view("<f8").reshape(-1, 2)

    xy, last = points(rows), np.cumsum(count[rows])
    odd = np.zeros(len(rows), bool)
    odd[np.searchsorted(last, np.flatnonzero(~np.isfinite(xy).all(1)), "right")] = True
    odd |= (xy[last - count[rows]] != xy[last - 1]).any(1)
    if odd.any():
        rows = rows[~odd]
        xy = points(rows)
    return rows, count[rows], xy


def _plain_info(blobs: pa.Array, count: np.ndarray, xy: np.ndarray, with_parts: bool, kind: pa.StructType) -> pa.StructArray:
    """What ``wkb_info_value`` gives for plain polygons."""
    n = len(blobs)
    known = {"parsed": True, "byte_order": 1, "type_code": 3, "base_type": 3, "geom_type": wk.TYPE_NAMES[3], "has_z": False, "has_m": False,
             "extended": False, "is_empty": False, "unclosed": False, "nonfinite": False}
    arrays = {f.name: pa.repeat(pa.scalar(known.get(f.name), f.type), n) for f in kind}
    arrays |= {"points": pa.array(count.astype(np.int32)), "wkb": blobs, "wkb2d": blobs}
    if with_parts:
        part = kind.field("parts").type.value_type
        ring = part.field("rings").type.value_type
        ends = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
        axes = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(v)), type=ring.field(c).type) for c, v in zip("xy", xy.T, strict=True)]
        rings = pa.StructArray.from_arrays([*axes, *[pa.nulls(n, ring.field(c).type) for c in "zm"]], fields=list(ring))
        one = pa.array(np.arange(n + 1, dtype=np.int32))
        parts = pa.StructArray.from_arrays([pa.repeat(pa.scalar(3, pa.int32()), n), pa.ListArray.from_arrays(one, rings, type=part.field("rings").type)], fields=list(part))
        arrays["parts"] = pa.ListArray.from_arrays(one, parts, type=kind.field("parts").type)
    return pa.StructArray.from_arrays([arrays[f.name] for f in kind], fields=list(kind))


def wkb_info_batch(blobs: pa.Array, with_parts: bool = True) -> pa.Array:
    """``wkb_info_value`` of many blobs; plain polygons, by far the most, are decoded together."""
    kind = to_arrow_type(WKB_INFO)
    blobs = blobs.cast(pa.binary())
    rows, count, xy = _plain_polygons(blobs)
    rest = np.setdiff1d(np.arange(len(blobs)), rows)
    others = pa.array([wkb_info_value(b, with_parts) for b in blobs.take(pa.array(rest)).to_pylist()], kind)
    if not len(rows):
        return others
    plain = _plain_info(blobs.take(pa.array(rows)), count, xy, with_parts, kind)
    return pa.concat_arrays([plain, others]).take(pa.array(np.argsort(np.concatenate([rows, rest]))))


def _with_parts(blobs: pa.Array) -> pa.Array:
    return wkb_info_batch(blobs, True)


def _without_parts(blobs: pa.Array) -> pa.Array:
    return wkb_info_batch(blobs, False)


# The decoders are pure, but marked nondeterministic so that the optimizer
# never copies a decode into a pushed-down filter and runs it twice.
_wkb_info_parts = F.arrow_udf(_with_parts, WKB_INFO).asNondeterministic()
_wkb_info_noparts = F.arrow_udf(_without_parts, WKB_INFO).asNondeterministic()


def wkb_info(col: Column | str, with_parts: bool = True) -> Column:
    """Decode a WKB column into header facts, validity flags, ISO WKB and parts."""
    return (_wkb_info_parts if with_parts else _wkb_info_noparts)(col)


def _decoded_or_none(blob):
    if blob is None:
        return None
    try:
        return wk.decode(bytes(blob)).geom
    except wk.WkbError:
        return None


@F.udf(T.StringType(), useArrow=True)
def wkb_to_wkt(blob):
    """Canonical WKT of a readable blob, Z and M kept; null otherwise."""
    g = _decoded_or_none(blob)
    return None if g is None else wt.format_wkt(g)


def _readable_wkt(blob):
    if blob is None:
        return None
    try:
        d = wk.decode(bytes(blob))
    except wk.WkbError:
        return None
    if d.nonfinite or wk.has_unclosed_ring(d.geom):
        return None
    return wt.format_wkt(d.geom)


# WKT of blobs that are readable (complete, finite, closed rings), else null.
readable_wkt = F.udf(_readable_wkt, T.StringType(), useArrow=True).asNondeterministic()


def geojson_text(blob) -> str | None:
    """Compact GeoJSON geometry text of a readable blob; null otherwise."""
    g = _decoded_or_none(blob)
    return None if g is None else gj.format_geojson(g)


wkb_to_geojson = F.udf(geojson_text, T.StringType(), useArrow=True)


@F.udf(T.StructType([T.StructField("geojson", T.LongType()), T.StructField("wkt", T.LongType())]), useArrow=True)
def text_bytes(blob):
    """Bytes that a readable blob takes as GeoJSON and as WKT; null otherwise."""
    g = _decoded_or_none(blob)
    return None if g is None else {"geojson": len(gj.format_geojson(g).encode()), "wkt": len(wt.format_wkt(g).encode())}


WKT_PARSED = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("wkb", T.BinaryType()),
    T.StructField("srid", T.IntegerType()),
])


def _parse_wkt(text):
    """Parse WKT to little-endian ISO WKB with the SRID of a prefix."""
    if text is None:
        return {"valid": False, "error": "null text"}
    try:
        g, srid = wt.parse(text)
    except wt.WktError as e:
        return {"valid": False, "error": str(e)}
    return {"valid": True, "geom_type": wk.TYPE_NAMES[g.code], "wkb": wk.encode(g), "srid": srid}


FEATURE = T.StructType([
    T.StructField("feature_id", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
    T.StructField("geometry_json", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])
GEOJSON_DOC = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("root_type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])


def parse_geojson_value(text) -> dict:
    try:
        doc = gj.parse_document(text)
    except gj.GeoJsonError as e:
        return {"valid": False, "error": gj.well_formed(str(e)), "root_type": gj.root_type(text)}
    feats = []
    for f in doc.features:
        g = f.geometry
        xs = [p[0] for _, _, pts in wk.iter_rings(g) for p in pts] if g is not None else []
        ys = [p[1] for _, _, pts in wk.iter_rings(g) for p in pts] if g is not None else []
        box = (min(xs), min(ys), max(xs), max(ys)) if xs else (None,) * 4
        feats.append({
            "xmin": box[0], "ymin": box[1], "xmax": box[2], "ymax": box[3],
            "feature_id": f.feature_id,
            "properties": f.properties,
            "geom_type": None if g is None else wk.TYPE_NAMES[g.code],
            "geometry": None if g is None else wk.encode(g, keep_zm=False),
            "geometry_json": f.geometry_json,
            "points": 0 if g is None else wk.point_count(g),
        })
    return {"valid": True, "root_type": doc.root_type, "features": feats}


def _parse_geojson(text):
    """Validate one GeoJSON document and return its features with WKB geometry."""
    return parse_geojson_value(text)


POLYGON_PARSED = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
    T.StructField("parts", PARTS),
])


def parse_polygon_value(text) -> dict:
    """One polygonal geometry from a bare geometry, a Feature or a one-feature collection."""
    if text is None:
        return {"error": "null text"}
    try:
        doc = gj.parse_document(text)
    except gj.GeoJsonError as e:
        return {"error": gj.well_formed(str(e))}
    if len(doc.features) != 1:
        return {"error": "collection must hold exactly one feature"}
    g = doc.features[0].geometry
    if g is None:
        return {"error": "null geometry"}
    if g.code not in (3, 6):
        return {"error": "not a polygon: " + wk.TYPE_NAMES[g.code]}
    return {"geometry": wk.encode(g, keep_zm=False), "parts": parts_of(g)}


parse_wkt = F.udf(_parse_wkt, WKT_PARSED, useArrow=True).asNondeterministic()
parse_polygon_geojson = F.udf(parse_polygon_value, POLYGON_PARSED, useArrow=True).asNondeterministic()
parse_geojson = F.udf(_parse_geojson, GEOJSON_DOC, useArrow=True).asNondeterministic()


@F.udf(T.BinaryType(), useArrow=True)
def pack_wkb(geom_type, parts, has_z, big_endian):
    """Pack assembled parts as ISO WKB.

    ``parts`` is an array of ``(part, rings)`` structs sorted by part, each
    ``rings`` an array of ``(ring, r)`` sorted by ring with ``r`` holding
    ``x``, ``y`` and ``z`` arrays; null gives null.
    """
    if parts is None or geom_type is None:
        return None
    code = {v: k for k, v in wk.TYPE_NAMES.items()}[geom_type]
    single = {4: 1, 5: 2, 6: 3}

    def prim(kind, part_rings):
        pts_rings = []
        for item in part_rings:
            r = item["r"]
            xs, ys, zs = r["x"], r["y"], r["z"]
            zs = zs if zs is not None else [None] * len(xs)
            pts_rings.append([(x, y, z) if has_z else (x, y) for x, y, z in zip(xs, ys, zs)])
        if kind == 1:
            return wk.Geom(1, has_z, False, pts_rings[0][0] if pts_rings and pts_rings[0] else None)
        if kind == 2:
            return wk.Geom(2, has_z, False, pts_rings[0] if pts_rings else [])
        return wk.Geom(3, has_z, False, pts_rings)

    if code in (1, 2, 3):
        g = prim(code, parts[0]["rings"] if parts else [])
    else:
        g = wk.Geom(code, has_z, False, [prim(single[code], p["rings"]) for p in parts])
    return wk.encode(g, keep_zm=True, byte_order=">" if big_endian else "<")


def parts_literal(g: wk.Geom) -> Column:
    """A constant Spark column holding a geometry in the working form.

    Used for query polygons given as parameters: the pair predicates then
    compare every row with a constant, with no join and no UDF call per row.
    """
    def arr(vals):
        return F.array(*[F.lit(float(v)) for v in vals]).cast(T.ArrayType(T.DoubleType()))

    parts = []
    for p in parts_of(g):
        rings = [
            F.struct(arr(r["x"]).alias("x"), arr(r["y"]).alias("y"),
                     F.lit(None).cast(T.ArrayType(T.DoubleType())).alias("z"),
                     F.lit(None).cast(T.ArrayType(T.DoubleType())).alias("m"))
            for r in p["rings"]
        ]
        parts.append(F.struct(F.lit(p["kind"]).alias("kind"), F.array(*rings).cast(T.ArrayType(RING)).alias("rings")))
    return F.array(*parts).cast(PARTS)


def literal_column(value, dtype: T.DataType) -> Column:
    """A constant column equal to a collected Spark value of type ``dtype``."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[literal_column(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.array(*[literal_column(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def shape_literal(spark, g: wk.Geom) -> Column:
    """The edge form of one geometry as a constant column.

    Computed once with the same expressions as for table rows, then
    inlined as literals, so predicates against a fixed query polygon do
    not rebuild it for every row.
    """
    from .geometry import shape

    df = spark.range(1).select(shape(parts_literal(g)).alias("s"))
    row = df.first()
    return literal_column(row["s"], df.schema["s"].dataType)
