"""Jobs end to end on the small table sets: laws, brute-force checks and SQL references."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from vectorlake.plans import buildings as pb
from vectorlake.plans import geojson as pj
from vectorlake.plans import geoparquet as pg
from vectorlake.plans import objects as pob
from vectorlake.plans import overlay as po
from vectorlake.plans import shapes as ps


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _duck(folder, table, sql, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return sorted((tuple(_norm(r[c]) for c in cols) for r in out), key=repr)


@pytest.mark.parametrize("job,sql,table", [
    (pob.published_parts_listing, pob.PUBLISHED_PARTS_SQL, "dataset_objects"),
    (pob.object_https_urls, pob.HTTPS_URLS_SQL, "dataset_objects"),
    (pob.release_inventory_totals, pob.INVENTORY_TOTALS_SQL, "dataset_objects"),
    (pb.nested_field_select, pb.NESTED_FIELD_SELECT_SQL, "buildings"),
    (pb.ordered_preview, pb.ORDERED_PREVIEW_SQL, "buildings"),
    (pb.building_revision_summary, pb.REVISION_SUMMARY_SQL, "buildings"),
    (ps.wkb_profile, ps.WKB_PROFILE_SQL, "wkb_shapes"),
])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_against_reference_sql(spark, data_dir, job, sql, table, which):
    folder = os.path.join(data_dir, which)
    df = job(spark, folder)
    assert _rows(df, df.columns) == _duck(folder, table, sql, df.columns)


def test_best_match_laws_and_agreement(spark, tiny):
    best = po.aoi_best_match(spark, tiny).collect()
    assert best, "the small set has overlapping AOIs"
    for r in best:
        assert 0 < r.aoi_fraction <= 1 + 1e-9 and 0 < r.building_fraction <= 1 + 1e-9
    top = po.top_k_overlaps(spark, tiny).where("rank = 1").collect()
    assert {(r.aoi_id, r.building_id) for r in top} == {(r.aoi_id, r.building_id) for r in best}
    pruned = pg.aoi_pruned_batch_search(spark, tiny).collect()
    assert {(r.aoi_id, r.building_id, round(r.overlap_area, 15)) for r in pruned} == \
        {(r.aoi_id, r.building_id, round(r.overlap_area, 15)) for r in best}
    one = pg.best_overlap_search(spark, tiny).collect()
    by_aoi = {r.aoi_id: r for r in best}
    for r in one:
        assert by_aoi[r.aoi_id].building_id == r.building_id
    named = max(by_aoi)
    got = pg.best_overlap_search(spark, tiny, aoi_id=named).collect()
    assert [(r.aoi_id, r.building_id) for r in got] == [(named, by_aoi[named].building_id)]


def test_pair_queries_nest(spark, tiny):
    closed = set(map(tuple, po.bbox_pairs(spark, tiny).collect()))
    strict = set(map(tuple, po.bbox_pairs_strict(spark, tiny).collect()))
    hits = set(map(tuple, po.intersecting_pairs(spark, tiny).collect()))
    overlap = {(r.aoi_id, r.building_id) for r in po.overlap_pairs(spark, tiny).collect() if r.overlap_area > 0}
    assert strict <= closed and hits <= closed and overlap <= strict and overlap <= hits
    valid = {r.aoi_id for r in po.aoi_geometry(spark, tiny).where("valid").collect()}
    without = {r.aoi_id for r in po.aois_without_buildings(spark, tiny).collect()}
    assert without | {a for a, _ in hits} == valid and not (without & {a for a, _ in hits})
    left = po.aoi_left_matches(spark, tiny).collect()
    assert {r.aoi_id for r in left} == valid


def test_box_search_laws(spark, tiny):
    located = pg.row_locate(spark, tiny).collect()
    for r in located:
        assert r.row_index >= r.row_in_group
    fetched = pg.row_fetch(spark, tiny).collect()
    assert len(fetched) == len(located)
    got = pg.geoparquet_read_bbox(spark, tiny)
    full = pg.current_for_publish(spark, tiny)
    box = pg.DEFAULT_BOX
    want = full.where((F.col("bbox.xmin") <= box[2]) & (F.col("bbox.xmax") >= box[0])
                      & (F.col("bbox.ymin") <= box[3]) & (F.col("bbox.ymax") >= box[1]))
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())


def test_wkt_round_trip_law(spark, tiny):
    wkt = ps.geometry_to_wkt(spark, tiny)
    norm = ps.wkb_normalize(spark, tiny).where("valid").select("shape_id", "wkb")
    back = ps.parse_wkt_table(wkt.withColumn("srid", F.lit(None).cast("int")), text="wkt")
    joined = back.join(norm, "shape_id").collect()
    assert joined and all(r.valid and bytes(r.geometry) == bytes(r.wkb) for r in joined)


def test_vertices_round_trip(spark, tiny):
    verts = ps.wkb_to_vertices(spark, tiny).withColumnRenamed("shape_id", "feature_key")
    flat = verts.where(F.col("geom_type") != "GeometryCollection")
    rebuilt = ps.assemble_vertices(flat).where("valid").select("feature_key", "geometry")
    norm = ps.wkb_normalize(spark, tiny).where("valid and not has_m").select(
        F.col("shape_id").alias("feature_key"), "wkb")
    rows = rebuilt.join(norm, "feature_key").collect()
    assert rows and all(bytes(r.geometry) == bytes(r.wkb) for r in rows)


def test_stream_equals_batch_across_batches_and_restart(spark, tiny, tmp_path):
    from vectorlake.streaming import seq_stream as st

    lines = spark.read.parquet(os.path.join(tiny, "geojson_lines.parquet"))
    src = str(tmp_path / "landing")
    ordered = lines.orderBy("received_at").withColumn("slot", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    for k in (1, 2):
        ordered.where(F.col("slot") == k).drop("slot").coalesce(1).write.parquet(f"{src}/part{k}")
    out = str(tmp_path / "out")
    st.ingest_stream(spark, f"{src}/*", out, files_per_batch=1)
    for k in (3, 4):
        ordered.where(F.col("slot") == k).drop("slot").coalesce(1).write.parquet(f"{src}/part{k}")
    streamed = st.features_of(st.ingest_stream(spark, f"{src}/*", out, files_per_batch=1))
    batch = pj.geojson_seq_ingest(spark, tiny)
    cols = ["line_id", "feature_id", "geometry", "xmin"]
    assert _rows(streamed, cols) == _rows(batch, cols)


@pytest.mark.parametrize("job", [
    ps.wkb_normalize, ps.wkt_to_wkb, ps.vertices_to_wkb, ps.wkb_source_quality,
    pb.region_footprint_summary, pb.building_bbox_audit, po.aoi_coverage,
    pj.geojson_upload_ingest, pj.geojson_seq_ingest, pj.geojson_collection_write,
])
def test_odd_rows_run(spark, odd, job):
    df = job(spark, odd)
    df.collect()


def test_minify_matches_python(spark, tiny):
    from vectorlake.functions import geojson as gj

    got = pj.geojson_minify(spark, tiny).join(
        spark.read.parquet(os.path.join(tiny, "geojson_docs.parquet")).select("doc_id", "body"), "doc_id").collect()
    assert got and all(r.compact == gj.minify(r.body) for r in got)


def test_overlap_reports_agree(spark, tiny):
    overlap = [r for r in po.overlap_pairs(spark, tiny).collect()]
    hits = set(map(tuple, po.intersecting_pairs(spark, tiny).collect()))
    by_aoi = {}
    for r in overlap:
        if r.overlap_area > 0:
            by_aoi.setdefault(r.aoi_id, []).append((-r.overlap_area, r.building_id))
    want = {(a, i + 1, b) for a, lst in by_aoi.items() for i, (_, b) in enumerate(sorted(lst)[:3])}
    got = {(r.aoi_id, r.rank, r.building_id) for r in po.top_k_overlaps(spark, tiny).collect()}
    assert got == want
    cov = {r.aoi_id: r for r in po.aoi_coverage(spark, tiny).collect()}
    for a, r in cov.items():
        assert r.intersecting == sum(1 for x, _ in hits if x == a)
        assert r.overlapping == len(by_aoi.get(a, []))
        assert r.covered_area == pytest.approx(-sum(v for v, _ in by_aoi.get(a, [])), abs=1e-15)
    counts = {}
    for _, b in hits:
        counts[b] = counts.get(b, 0) + 1
    assert {r.id: r.aoi_count for r in po.buildings_in_aois(spark, tiny).collect()} == counts
