"""Jobs without reference SQL, checked against plain-Python recomputation or round trips."""

from __future__ import annotations

import math
import os

import pytest
from vectorlake.plans import buildings as pb
from vectorlake.plans import geojson as pj


def _raw_buildings(spark, folder):
    return spark.read.parquet(os.path.join(folder, "buildings.parquet")).collect()


def _ring_area(r):
    x0, y0 = r[0][0], r[0][1]
    return 0.5 * sum((r[i][0] - x0) * (r[i + 1][1] - y0) - (r[i + 1][0] - x0) * (r[i][1] - y0)
                     for i in range(len(r) - 1))


def _orient(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _on(p, a, b):
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _cross(s, t):
    (a, b), (c, d) = s, t
    d1, d2, d3, d4 = _orient(c, d, a), _orient(c, d, b), _orient(a, b, c), _orient(a, b, d)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return (d1 == 0 and _on(a, c, d)) or (d2 == 0 and _on(b, c, d)) or (d3 == 0 and _on(c, a, b)) or \
        (d4 == 0 and _on(d, a, b))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_source_attribution_matches_python(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    version = {r.id: r.version for r in pb.building_current_snapshot(spark, folder).collect()}
    area = {r.id: r.area for r in pb.geometry_area(spark, folder).collect()}
    sources = {r.id: r.sources for r in _raw_buildings(spark, folder) if version.get(r.id) == r.version}
    want = {}
    for i, entries in sources.items():
        entries = [e for e in entries or [] if e and e.dataset is not None]
        for name in {e.dataset for e in entries}:
            own = [e for e in entries if e.dataset == name]
            w = want.setdefault(name, [0, 0, 0.0, [], []])
            w[0] += 1
            w[1] += len(own) == len(entries)
            w[2] += area[i]
            w[3] += [e.confidence for e in own if e.confidence is not None]
            w[4] += [e.update_time for e in own if e.update_time is not None]
    got = {r.dataset: r for r in pb.source_attribution(spark, folder).collect()}
    assert set(got) == set(want) and want
    for name, (n, sole, size, confidence, updated) in want.items():
        r = got[name]
        assert (r.buildings, r.sole_source, r.latest_update) == (n, sole, max(updated, default=None))
        assert r.built_area == pytest.approx(size)
        assert r.mean_confidence == (pytest.approx(sum(confidence) / len(confidence)) if confidence else None)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_collection_parts_join_to_the_document(spark, data_dir, tmp_path, which):
    folder, out = os.path.join(data_dir, which), tmp_path / "parts"
    files = pj.geojson_collection_parts(spark, folder, str(out), features_per_part=30).collect()
    documents = {r.region: r.document for r in pj.geojson_collection_write(spark, folder).collect()}
    texts = {}
    for f in sorted(files, key=lambda f: f.file_name):
        path = out / f"region={f.region}" / f.file_name
        assert path.stat().st_size == f.size_bytes
        texts[f.region] = texts.get(f.region, "") + path.read_text(encoding="utf-8").replace("\n", "")
    assert texts == documents
    assert max(sum(f.region == region for f in files) for region in documents) > 1
