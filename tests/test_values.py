"""Values of building reports and dataset metadata, recomputed without the library's codecs.

WKB is read with ``struct`` and footers with pyarrow.
"""

from __future__ import annotations

import json
import os
import struct

import pyarrow.parquet as pq
import pytest

from vectorlake.plans import buildings as pb
from vectorlake.plans import geojson as pj
from vectorlake.plans import geoparquet as pg
from vectorlake.plans import overlay as po
from vectorlake.plans import shapes as ps

SIDES = ("xmin", "ymin", "xmax", "ymax")


def read_polygons(blob) -> list[list[list[tuple[float, float]]]]:
    """The polygons of little-endian two-dimensional WKB, as rings of points."""
    at = 0

    def take(form):
        nonlocal at
        values = struct.unpack_from("<" + form, blob, at)
        at += struct.calcsize("<" + form)
        return values

    def polygon():
        return [[take("dd") for _ in range(take("I")[0])] for _ in range(take("I")[0])]

    _, kind = take("BI")
    if kind == 3:
        return [polygon()]
    return [polygon() for _ in range(take("I")[0]) if take("BI")]


def box_of(points) -> tuple:
    xs, ys = zip(*points, strict=True)
    return min(xs), min(ys), max(xs), max(ys)


def union(boxes) -> tuple:
    low_x, low_y, high_x, high_y = zip(*boxes, strict=True)
    return min(low_x), min(low_y), max(high_x), max(high_y)


def meet(a, b, strict=False) -> bool:
    if strict:
        return a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3]
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def current(spark, tables):
    rows = pb.building_current_snapshot(spark, tables).collect()
    return [(r, read_polygons(bytes(r.geometry))) for r in rows]


def points_of(polygons) -> list:
    return [p for polygon in polygons for ring in polygon for p in ring]


def test_extents(spark, tables, current):
    boxes = {}
    for row, polygons in current:
        boxes.setdefault(row.region, []).append(box_of(points_of(polygons)))
    found = {r.region: tuple(r[c] for c in SIDES) for r in pb.region_extent(spark, tables).collect()}
    assert found == {region: union(b) for region, b in boxes.items()}
    whole = pb.building_extent(spark, tables).collect()
    assert [tuple(r) for r in whole] == [(len(current), *union(union(b) for b in boxes.values()))]


def test_region_reports(spark, tables, current):
    """Heights, names and encoded sizes; texts are measured on the jobs that return them."""
    as_geojson = {r.id: r.bytes for r in pb.geometry_to_geojson(spark, tables).collect()}
    area = {r.id: r.area for r in pb.geometry_area(spark, tables).collect()}
    regions = {}
    for row, polygons in current:
        regions.setdefault(row.region, []).append((row, polygons))
    sizes = {r.region: r for r in pb.encoding_size_report(spark, tables).collect()}
    summary = {r.region: r for r in pb.region_footprint_summary(spark, tables).collect()}
    assert set(sizes) == set(summary) == set(regions)
    for region, members in regions.items():
        s, t = sizes[region], summary[region]
        assert (s.buildings, s.vertices) == (len(members), sum(len(points_of(p)) for _, p in members))
        assert s.geojson_bytes == sum(as_geojson[r.id] for r, _ in members)
        assert s.wkb_bytes == sum(len(r.geometry) for r, _ in members)
        assert s.wkt_per_wkb == pytest.approx(s.wkt_bytes / s.wkb_bytes) and s.wkb_bytes_per_vertex == pytest.approx(s.wkb_bytes / s.vertices)
        heights = [r.height for r, _ in members if r.height is not None]
        assert t.total_area == pytest.approx(sum(area[r.id] for r, _ in members))
        assert t.with_height == len(heights) and t.mean_height == (pytest.approx(sum(heights) / len(heights)) if heights else None)
        assert t.named == sum(bool(r.names_primary and r.names_primary.strip()) for r, _ in members)


def test_stored_boxes(spark, tables, current):
    """The box filter, closed and strict, and the audit of stored boxes against exact ones."""
    raw = spark.read.parquet(f"{tables}/buildings.parquet").collect()
    stored = [(r.id, r.version, *(r.bbox[c] for c in SIDES)) for r in raw if r.bbox is not None]
    missing = {(r.id, r.version) for r in raw if r.bbox is None}
    box = stored[len(stored) // 2][2:]
    for strict in (False, True):
        found = [tuple(r) for r in pb.bbox_filter(spark, tables, box, strict).collect()]
        assert sorted(r for r in found if r[:2] not in missing) == sorted(r for r in stored if meet(r[2:], box, strict)) and found
    audit = {(r.id, r.version): r for r in pb.building_bbox_audit(spark, tables).collect()}
    by_key = {(r.id, r.version): r.bbox for r in raw}
    for row, polygons in current:
        exact, kept = box_of(points_of(polygons)), by_key[row.id, row.version]
        found = audit[row.id, row.version]
        assert tuple(found[f"ex_{c}"] for c in SIDES) == exact
        holds = kept is not None and kept.xmin <= exact[0] and kept.ymin <= exact[1] and kept.xmax >= exact[2] and kept.ymax >= exact[3]
        assert found.status == ("missing" if kept is None else "ok" if holds else "narrow")


def test_shapes(spark, tables):
    """Boxes from the vertex table, and blobs counted per source from their first bytes."""
    points = {}
    for r in ps.wkb_to_vertices(spark, tables).collect():
        points.setdefault(r.shape_id, []).append((r.x, r.y))
    found = {r.shape_id: tuple(r[c] for c in SIDES) for r in ps.geometry_bbox(spark, tables).collect()}
    assert {k: v for k, v in found.items() if v[0] is not None} == {k: box_of(p) for k, p in points.items()}
    raw = spark.read.parquet(f"{tables}/wkb_shapes.parquet").collect()
    valid = {r.shape_id for r in ps.wkb_normalize(spark, tables).where("valid").collect()}
    report = {r.source: r for r in ps.wkb_source_quality(spark, tables).collect()}
    assert set(report) == {r.source for r in raw} and set(found) == valid
    for source, r in report.items():
        blobs = [(x.shape_id, x.wkb) for x in raw if x.source == source]
        good = [bytes(b) for i, b in blobs if i in valid]
        code = lambda b: int.from_bytes(b[1:5], "big" if b[0] == 0 else "little")
        assert (r.rows, r.null_blobs, r.readable) == (len(blobs), sum(b is None for _, b in blobs), len(good))
        assert r.rows == r.null_blobs + r.readable + r.unreadable
        assert (r.big_endian, r.extended) == (sum(b[0] == 0 for b in good), sum(code(b) >= 0x20000000 for b in good))
        assert r.empty == sum(found[i][0] is None for i, _ in blobs if i in valid)


def test_polygon_queries(spark, tables, current):
    """The attribute query around one building, and geometry carried through every format."""
    tall = next((r, p) for r, p in sorted(current, key=lambda x: x[0].id) if r.height is not None)
    x0, y0, x1, y1 = box_of(points_of(tall[1]))
    polygon = f"POLYGON(({x0 - 1} {y0 - 1}, {x1 + 1} {y0 - 1}, {x1 + 1} {y1 + 1}, {x0 - 1} {y1 + 1}, {x0 - 1} {y0 - 1}))"
    near = {r.id for r in po.intersects_filter(spark, tables, polygon).collect()}
    expected = {
        (r.id, r.height, r.num_floors, r.subtype) for r, _ in current
        if r.id in near and (r.num_floors or 0) > 0 and (r.height or 0) >= 10 and r.subtype not in (None, "outbuilding", "service")}
    assert tall[0].id in near and {tuple(r) for r in po.aoi_attribute_query(spark, tables, polygon).collect()} == expected
    trips = po.geometry_format_roundtrip(spark, tables).collect()
    assert trips and all(r.roundtrip_ok and r.wkb_bytes * 2 == len(r.wkb_hex) and r.wkt_bytes == len(r.wkt) for r in trips)


def test_features_read_back(spark, tables):
    columns = ["doc_id", "feature_index", "feature_id", "properties", "geom_type", "geometry", *SIDES]
    rows = lambda df: sorted((tuple(r) for r in df.select(columns).collect()), key=repr)
    assert rows(pj.geojson_to_geoparquet(spark, tables)) == rows(pj.geojson_upload_ingest(spark, tables))


@pytest.fixture(scope="module")
def dataset(spark, tables, tmp_path_factory):
    """A dataset of many small files and row groups, with its footers as pyarrow reads them."""
    folder, summary = pg.publish(spark, tables, str(tmp_path_factory.mktemp("values") / "dataset"), rows_per_file=60, rows_per_group=20)
    names = [r.file_name for r in summary.collect()]
    return folder, {name: pq.ParquetFile(os.path.join(folder.removeprefix("file:"), name)) for name in names}


def named(df) -> dict:
    """Rows by file name and, where there is one, row group."""
    return {(os.path.basename(r.path), r.row_group) if "row_group" in df.columns else os.path.basename(r.path): r for r in df.collect()}


def stored_boxes(file, group) -> list[tuple]:
    return [tuple(b[c] for c in SIDES) for b in file.read_row_group(group, columns=["bbox"]).column("bbox").to_pylist()]


def test_footer_tables(spark, tables, dataset):
    folder, files = dataset
    schema = {(os.path.basename(r.path), r.column_path): (r.leaf_index, r.physical_type) for r in pg.schema_catalog(spark, tables, folder).collect()}
    leaves = {name: [f.schema.column(i) for i in range(len(f.schema))] for name, f in files.items()}
    assert schema == {(name, c.path): (i, c.physical_type) for name, cs in leaves.items() for i, c in enumerate(cs)}

    stats = {(os.path.basename(r.path), r.row_group, r.column_path): r for r in pg.column_chunk_stats(spark, tables, folder).collect()}
    layout = {name: json.loads(r.layout) for name, r in named(pg.layout_export(spark, tables, dataset_dir=folder)).items()}
    audit = named(pg.geoparquet_audit(spark, tables, folder))
    assert len(stats) == sum(f.metadata.num_row_groups * f.metadata.num_columns for f in files.values()) and set(layout) == set(audit) == set(files)
    for name, f in files.items():
        verdict = audit[name]
        assert (verdict.row_count, verdict.row_group_count) == (f.metadata.num_rows, f.metadata.num_row_groups)
        assert verdict.has_geo and verdict.stats_complete and verdict.extent_ok
        geo = json.loads(f.metadata.metadata[b"geo"])
        assert tuple(geo["columns"]["geometry"]["bbox"]) == union(b for g in range(f.num_row_groups) for b in stored_boxes(f, g))
        assert [g["num_rows"] for g in layout[name]["row_groups"]] == [f.metadata.row_group(g).num_rows for g in range(f.num_row_groups)]
        for g in range(f.num_row_groups):
            for i in range(f.metadata.num_columns):
                chunk = f.metadata.row_group(g).column(i)
                found, exported = stats[name, g, chunk.path_in_schema], layout[name]["row_groups"][g]["columns"][i]
                assert (found.num_values, found.compressed_size, found.null_count) == (chunk.num_values, chunk.total_compressed_size, chunk.statistics.null_count)
                assert (exported["column_path"], exported["num_values"], exported["min"]) == (found.column_path, found.num_values, found.min_value)
                if chunk.physical_type == "DOUBLE" and chunk.statistics.has_min_max:
                    assert (found.min_double, found.max_double) == (chunk.statistics.min, chunk.statistics.max)


def test_pruning(spark, tables, dataset):
    """Files, row groups and rows kept for one box, and the same counts for every area of interest."""
    folder, files = dataset
    rows = {(name, g): stored_boxes(f, g) for name, f in files.items() for g in range(f.num_row_groups)}
    groups = {k: union(b) for k, b in rows.items()}
    extents = {name: union(b for (n, _), b in groups.items() if n == name) for name in files}
    box = rows[min(rows)][0]
    assert set(named(pg.file_prune(spark, tables, box, dataset_dir=folder))) == {n for n, e in extents.items() if meet(e, box)}
    assert set(named(pg.row_group_prune(spark, tables, box, dataset_dir=folder))) == {k for k, e in groups.items() if meet(e, box)}
    matches = {k: (r.rows, r.match_count) for k, r in named(pg.row_group_matches(spark, tables, box, dataset_dir=folder)).items()}
    inside = {k: [i for i, b in enumerate(bs) if meet(b, box)] for k, bs in rows.items()}
    assert matches == {k: (i, len(i)) for k, i in inside.items() if i} and matches

    touching, overlapping = {}, {}
    for r in po.intersecting_pairs(spark, tables).collect():
        touching[r.aoi_id] = touching.get(r.aoi_id, 0) + 1
    for r in po.overlap_pairs(spark, tables).where("overlap_area > 0").collect():
        overlapping[r.aoi_id] = overlapping.get(r.aoi_id, 0) + 1
    report = {r.aoi_id: tuple(r)[1:] for r in pg.pruning_report(spark, tables, folder).collect()}
    every = [b for bs in rows.values() for b in bs]
    expected = {}
    for r in po.aoi_geometry(spark, tables).where("valid").collect():
        own = tuple(r[c] for c in SIDES)
        kept = lambda boxes: sum(meet(b, own) for b in boxes)
        expected[r.aoi_id] = (len(files), kept(extents.values()), len(groups), kept(groups.values()), len(every), kept(every), touching.get(r.aoi_id, 0), overlapping.get(r.aoi_id, 0))
    assert report == expected
