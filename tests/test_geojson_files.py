"""GeoJSON files give the same features and verdicts whole and cut into ranges."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vectorlake.plans import geojson as pj


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up files whose strings hold brackets, quotes, backslashes and names of keys."""
    out = tmp_path_factory.mktemp("files")
    odd = ['"features":[{', "]}]}", "\\", '\\"', "a\nb", "é𝒳", "{" * 9, '"' * 5, "\\" * 300 + '"']
    feature = lambda i: {"type": "Feature", "id": i, "properties": {"name": odd[i % len(odd)], "deep": [{"a": [odd[(i + 1) % len(odd)]]}]}, "geometry": {"type": "Point", "coordinates": [i, -i]}}
    collection = lambda n, **more: {"type": "FeatureCollection", "features": [feature(i) for i in range(n)]} | more
    texts = {
        "compact": json.dumps(collection(40), separators=(",", ":"), ensure_ascii=False), "indented": json.dumps(collection(40), indent=3),
        "key last": json.dumps({"links": [{"features": [1]}, {"a": 2}], "other": {"features": {"b": {}}}} | collection(9)),
        "key first": json.dumps({"features": collection(9)["features"], "links": [{"type": "Feature"}], "type": "FeatureCollection"}),
        "single": json.dumps(feature(3)), "bare": json.dumps({"type": "GeometryCollection", "geometries": [feature(i)["geometry"] for i in range(30)]}), "empty list": json.dumps(collection(0, note="x" * 500)),
        "blank": "", "spaces": " \n ", "surrounded": "\n\n " + json.dumps(collection(5)) + " \n",
    }
    good = texts["compact"]
    texts |= {
        "cut": good[:-1], "cut within": good[: len(good) // 2], "text after": good + " x", "twice": good + good, "no comma": good.replace("},{\"type\":\"Feature\"", "}{\"type\":\"Feature\"", 1),
        "comma after": good[:-2] + ",]}", "two commas": good.replace("},{\"type\":\"Feature\"", "},,{\"type\":\"Feature\"", 1), "other type": json.dumps(collection(30)).replace('"FeatureCollection"', '"Features"'),
        "number within": good[:-2] + ",5]}", "bad at the end": good[:-2] + ',{"type":"Feture"}]}', "not closed": good[:-2] + ',{"type":"Feature"',
    }
    for name, text in texts.items():
        (out / f"{name}.geojson").write_text(text, encoding="utf-8", newline="")
    (out / "bytes.geojson").write_bytes(b'{"type":"Feature","geometry":null,"properties":{"a":"\xff' + b"x" * 900 + b'"}}')
    return str(out)


def loaded(spark, folder, size):
    features, rejected = pj.read_geojson_files(spark, folder, size)
    return sorted(map(str, features.orderBy("path", "feature_index").collect())), sorted(r.path for r in rejected.collect())


def test_ranges_of_any_size_agree(spark, folder):
    features, rejected = loaded(spark, folder, 1 << 20)
    assert len(features) == 40 * 2 + 9 * 2 + 1 + 1 + 5
    assert len(rejected) == len(os.listdir(folder)) - 8
    for size in (331, 1000):
        found, bad = loaded(spark, folder, size)
        assert bad == rejected
        assert found == features


def test_one_large_file_takes_many_tasks(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "geojson_docs.parquet"))
    for row in docs.where("body is not null").collect():
        (tmp_path / f"{row.doc_id}.geojson").write_text(row.body, encoding="utf-8", newline="")
    want = pj.geojson_upload_ingest(spark, os.path.join(data_dir, "sf0.01")).selectExpr("concat(doc_id, '.geojson') as file", "* except (doc_id)")
    found = pj.geojson_folder_ingest(spark, str(tmp_path), range_bytes=20_000)
    assert found.columns == want.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_features_of_one_file_stay_spread(spark, tmp_path):
    """Made-up features; tables count as too large to send to all tasks, as they are with much data."""
    texts = [json.dumps({"type": "Feature", "id": i, "properties": {"note": "x" * 200}, "geometry": None}) for i in range(400)]
    (tmp_path / "all.geojson").write_text('{"type":"FeatureCollection","features":[' + ",".join(texts) + "]}")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        features, _ = pj.read_geojson_files(spark, str(tmp_path), 5_000)
        rows = features.select("feature_index", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted(r.feature_index for r in rows) == list(range(400))
    assert len({r.task for r in rows}) > 1
