"""Stream jobs give the same result in one run and across batches, a restart and a replay."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vectorlake.plans import geojson as pj
from vectorlake.sources import versions
from vectorlake.streaming import seq_stream as st


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The lines in four files, the latest ones first, as if the others had come late."""
    folder = tmp_path_factory.mktemp("landing")
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "geojson_lines.parquet"))
    cuts = lines.approxQuantile("line_id", [0.25, 0.5, 0.75], 0)
    part = sum((F.col("line_id") > c).cast("int") for c in cuts)
    for k in range(4):
        lines.where(part == 3 - k).coalesce(1).write.parquet(f"{folder}/later/part{k}")
    return folder


def in_two_runs(landing, name, run):
    """Run over half the files, let the rest arrive, and run again."""
    source = landing / name
    source.mkdir()
    for k in (0, 1):
        os.symlink(landing / "later" / f"part{k}", source / f"part{k}")
    run(f"{source}/*", str(landing / f"{name}-out"))
    for k in (2, 3):
        os.symlink(landing / "later" / f"part{k}", source / f"part{k}")
    return run(f"{source}/*", str(landing / f"{name}-out"))


def test_features_and_quarantine(spark, data_dir, landing):
    """However often the stream is started, the table as a whole equals one ingest of all lines."""
    tables, out = os.path.join(data_dir, "sf0.01"), str(landing / "features-out")
    found = in_two_runs(landing, "features", lambda source, out: st.ingest_stream(spark, source, out, files_per_batch=1))
    raw = spark.read.parquet(f"{tables}/geojson_lines.parquet")
    want = pj.geojson_seq_ingest(spark, tables)
    bad = pj.seq_quarantine(pj.seq_lines(raw.select("line_id", "source", "line_no", "received_at", "text")))
    for lines in (found, st.read_lines(spark, out), st.ingest_stream(spark, f"{landing}/features/*", out)):
        assert sorted(map(tuple, st.features_of(lines).select(want.columns).collect())) == sorted(map(tuple, want.collect()))
        assert sorted(r.line_id for r in lines.where("not valid").collect()) == sorted(r.line_id for r in bad.collect())


def made_up_lines(spark, rows):
    """Feature lines from (line_id, source, line_no, minute); equal sources and numbers are re-sent copies."""
    text = '{"type":"Feature","geometry":null,"properties":{}}'
    at = lambda minute: datetime(2024, 1, 1, 0, minute)
    return st.parse_lines(spark.createDataFrame([(i, s, n, at(m), text) for i, s, n, m in rows], st.LINE_SCHEMA))


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = str(tmp_path / "lines")
    assert st.read_lines(spark, table).count() == 0
    merge = lambda rows: st.merge_lines(spark, table, made_up_lines(spark, rows), buckets=64)
    first = merge([(i, f"file{i % 20}", i, 30) for i in range(200)])
    before = versions.latest(spark, table)[1]["folders"]
    late = merge([(900, "file3", 3, 10), (901, "file3", 23, 50), (902, "file3", 1003, 50)])
    after = versions.latest(spark, table)[1]["folders"]
    assert len(first) > 5 and len(late) == 1
    assert {b for b in after if after[b] != before.get(b)} == {str(b) for b in late}
    lines = {(r.source, r.line_no): r.line_id for r in st.read_lines(spark, table).collect()}
    assert len(lines) == st.read_lines(spark, table).count() == 201
    assert lines["file3", 3] == 900 and lines["file3", 23] == 23 and lines["file3", 1003] == 902
    assert merge([(900, "file3", 3, 10)]) == late and st.read_lines(spark, table).count() == 201


def test_a_slower_writer_gets_an_error(spark, tmp_path):
    table = str(tmp_path / "table")
    assert versions.commit(spark, table, 0, {"folder": "_data/a"}) == 1
    with pytest.raises(PySparkException):
        versions.commit(spark, table, 0, {"folder": "_data/b"})
    assert versions.latest(spark, table) == (1, {"folder": "_data/a"})


def test_box_filter(spark, data_dir, landing):
    batch = pj.geojson_seq_ingest(spark, os.path.join(data_dir, "sf0.01")).where("xmin is not null").collect()
    middle = sorted(batch, key=lambda r: r.xmin)[len(batch) // 2]
    box = (middle.xmin - 0.5, middle.ymin - 0.5, middle.xmin + 0.5, middle.ymin + 0.5)
    found = in_two_runs(landing, "box", lambda source, out: st.box_filter_stream(spark, source, out, box, files_per_batch=1))
    inside = {r.line_id for r in batch if r.xmin <= box[2] and r.xmax >= box[0] and r.ymin <= box[3] and r.ymax >= box[1]}
    assert sorted(r.line_id for r in found.collect()) == sorted(inside) and middle.line_id in inside


def test_aoi_hits(spark, data_dir, landing):
    tables = os.path.join(data_dir, "sf0.01")
    aois = spark.read.parquet(f"{tables}/aois.parquet")
    found = in_two_runs(landing, "hits", lambda source, out: st.aoi_hits_stream(spark, source, aois, out, files_per_batch=1))
    once = st.stream_aoi_hits(spark, tables)
    pairs = sorted((r.line_id, r.aoi_id) for r in found.collect())
    assert pairs and pairs == sorted((r.line_id, r.aoi_id) for r in once.collect()) and len(set(pairs)) == len(pairs)
