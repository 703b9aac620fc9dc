"""Footer catalog on a hand-made folder: odd geo metadata and an unreadable file."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vectorlake.operators import catalog as C


def _write(path, geo: str | None, rows: int = 3, groups: int = 1):
    t = pa.table({
        "id": [f"r{i}" for i in range(rows)],
        "bbox": pa.array([{"xmin": float(i), "ymin": 0.0, "xmax": i + 1.0, "ymax": 1.0} for i in range(rows)]),
    })
    meta = {b"geo": geo.encode()} if geo is not None else None
    pq.write_table(t.replace_schema_metadata(meta), path, row_group_size=max(1, rows // groups))


@pytest.fixture()
def folder(tmp_path):
    d = tmp_path / "ds"
    d.mkdir()
    four = {"version": "1.1.0", "primary_column": "geometry",
            "columns": {"geometry": {"encoding": "WKB", "geometry_types": ["Polygon", "MultiPolygon"],
                                     "bbox": [0, 0, 3, 1]}}}
    six = {"version": "1.1.0", "primary_column": "geometry",
           "columns": {"geometry": {"encoding": "WKB", "geometry_types": [], "bbox": [0, 0, -5, 3, 1, 5],
                                    "crs": {"id": {"authority": "EPSG", "code": 4326}}}}}
    wrapped = {"version": "1.1.0", "primary_column": "geometry",
               "columns": {"geometry": {"encoding": "WKB", "geometry_types": [], "bbox": [170, 0, -170, 1]}}}
    _write(str(d / "a.parquet"), json.dumps(four), rows=6, groups=3)
    _write(str(d / "b.parquet"), json.dumps(six))
    _write(str(d / "c.parquet"), json.dumps(wrapped))
    _write(str(d / "d.parquet"), "{not json")
    _write(str(d / "e.parquet"), None)
    # Made-up bytes standing in for a damaged upload.
    (d / "f.parquet").write_bytes(b"PAR1 this is not a parquet file")
    (d / "_ignored.parquet").write_bytes(b"x")
    return str(d)


def test_catalog_and_geo_metadata(spark, folder):
    footers = C.read_footers(C.list_files(spark, folder), tasks=2).cache()
    cat = {r.path.rsplit("/", 1)[1]: r for r in C.file_catalog(footers).collect()}
    assert set(cat) == {"a.parquet", "b.parquet", "c.parquet", "d.parquet", "e.parquet", "f.parquet"}
    assert cat["f.parquet"].error and cat["f.parquet"].row_count is None
    assert cat["a.parquet"].row_count == 6 and cat["a.parquet"].row_group_count == 3
    assert cat["a.parquet"].has_geo and not cat["e.parquet"].has_geo
    assert cat["a.parquet"].metadata_keys == sorted(cat["a.parquet"].metadata_keys)

    geo = {r.path.rsplit("/", 1)[1]: r for r in C.geo_metadata(footers).collect()}
    a, b, c = geo["a.parquet"], geo["b.parquet"], geo["c.parquet"]
    assert (a.xmin, a.ymin, a.xmax, a.ymax) == (0, 0, 3, 1) and a.geometry_types == "MultiPolygon,Polygon"
    assert (b.xmin, b.ymin, b.xmax, b.ymax) == (0, 0, 3, 1) and b.geometry_types == ""
    assert json.loads(b.crs) == {"id": {"authority": "EPSG", "code": 4326}}
    assert c.xmin is None and c.geo_valid
    assert not geo["d.parquet"].geo_valid and geo["d.parquet"].column_name is None
    assert not geo["e.parquet"].geo_valid

    totals = C.dataset_totals(C.file_catalog(footers)).first()
    assert totals.file_count == 5 and totals.bad_files == 1 and totals.total_rows == 6 + 3 * 4

    ext = {(r.path.rsplit("/", 1)[1], r.row_group): r for r in C.row_group_extents(footers).collect()}
    assert ext[("a.parquet", 1)].first_row == 2 and ext[("a.parquet", 1)].xmin == 2.0
    assert ext[("a.parquet", 2)].xmax == 6.0


def test_crs_text_and_primary_column(spark):
    """A string CRS keeps its quotes, and without a named primary column none is primary."""
    import json

    from vectorlake.operators.catalog import geo_metadata

    columns = {"a": {"encoding": "WKB", "crs": "EPSG:2193"}, "b": {"encoding": "WKB", "crs": None}, "c": {"encoding": "WKB", "crs": {"id": 1}}}
    rows = [("named", [("geo", json.dumps({"primary_column": "a", "columns": columns}))], None), ("unnamed", [("geo", json.dumps({"columns": columns}))], None)]
    footers = spark.createDataFrame(rows, "path string, kv array<struct<key:string,value:string>>, error string")
    found = {(r.path, r.column_name): (r.crs, r.is_primary) for r in geo_metadata(footers).collect()}
    assert [found["named", c] for c in "abc"] == [('"EPSG:2193"', True), (None, False), ('{"id":1}', False)]
    assert not any(found["unnamed", c][1] for c in "abc")


def test_geo_must_be_one_json_value(spark):
    """Text after the value makes it invalid; a value without columns is valid all the same."""
    whole = json.dumps({"primary_column": "a", "columns": {"a": {"encoding": "WKB"}}})
    valid = {"plain": whole, "spaced": f" {whole}\n", "no columns": '{"version":"1.1.0"}', "empty": '{"columns":{}}', "number": "5"}
    broken = {"comma": whole + "," + whole, "word": whole + " x", "cut": whole[:-1], "blank": "", "bracket": whole + "]", "pair": "1,2", "closed early": whole + "],[1"}
    rows = [(name, [("geo", text)], None) for name, text in (valid | broken).items()] + [("missing", [("other", "{}")], None)]
    footers = spark.createDataFrame(rows, "path string, kv array<struct<key:string,value:string>>, error string")
    found = C.geo_metadata(footers).collect()
    assert len(found) == len(rows)
    assert {r.path for r in found if r.geo_valid} == set(valid)
    assert {r.path for r in found if r.column_name} == {"plain", "spaced"}
    assert all(r.is_primary is None and r.geometry_types is None for r in found if not r.column_name)
