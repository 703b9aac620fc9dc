"""Text and blobs that once ended a job or were read wrongly.  All of it is made up for the tests."""

from __future__ import annotations

import struct

import pytest
from vectorlake.functions import wkt as wt
from vectorlake.functions.udfs import parse_geojson, parse_polygon_geojson, parse_wkt

POINT = '{"type":"Feature","id":%s,"properties":%s,"geometry":{"type":"Point","coordinates":[%s,2]}}'


def test_documents_are_rejected_with_a_reason(spark):
    deep = "[" * 200_000 + "]" * 200_000
    nested = '{"type":"GeometryCollection","geometries":[' * 300 + "]}" * 300
    texts = [POINT % (1, '{"a":%s}' % deep, 1), POINT % (1, "null", "1" * 400), POINT % (1, "null", "1" * 5000), nested, '{"type":"\\ud800"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select(parse_geojson("t").alias("d"), parse_polygon_geojson("t").alias("p")).collect():
        assert r.d["valid"] is False and r.d["error"] and r.p["error"]


def test_lone_surrogate_in_an_id(spark):
    row = spark.createDataFrame([(POINT % ('"x\\ud800"', "null", 1),)], "t string").select(parse_geojson("t").alias("d")).first()
    assert row.d["valid"] and row.d["features"][0]["feature_id"] == "x?"


@pytest.mark.parametrize("text", ["POINTZ(1 2 3)", "point zm (1 2 3 4)", "LineStringM(0 0 1,1 1 2)", "POLYGON Z((0 0 1,1 0 1,1 1 1,0 0 2))"])
def test_wkt_spellings(text):
    geometry, _ = wt.parse(text)
    assert wt.parse(wt.format_wkt(geometry))[0] == geometry


@pytest.mark.parametrize("text", ["POINT(1-2)", "POINT(1.2.3)", "POINT(1 2a)", "SRID=99999999999;POINT(1 2)", "GEOMETRYCOLLECTION(" * 2000 + ")" * 2000])
def test_misspelt_wkt(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_wkt("t").alias("p")).first()
    assert row.p["valid"] is False and row.p["error"]
