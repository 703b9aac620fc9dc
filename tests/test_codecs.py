"""Per-value codecs: WKB, WKT and GeoJSON text, and number spelling."""

from __future__ import annotations

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from vectorlake.functions import geojson as gj
from vectorlake.functions import wkt as wt
from vectorlake.functions.numbers import json_number, wkt_number


def test_wkt_forms_of_textbook_geometries():
    cases = {
        "POINT(53 5)": "POINT(53 5)",
        "LINESTRING (30 10, 10 30, 40 40)": "LINESTRING(30 10, 10 30, 40 40)",
        "polygon((0 0,4 0,4 4,0 0),(1 1,2 1,1 2,1 1))": "POLYGON((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 1 2, 1 1))",
        "MULTIPOINT((1 2),(3 4))": "MULTIPOINT(1 2, 3 4)",
        "MULTIPOINT(1 2, 3 4)": "MULTIPOINT(1 2, 3 4)",
        "POINT Z (1 2 3)": "POINT Z(1 2 3)",
        "LINESTRING EMPTY": "LINESTRING EMPTY",
    }
    for text, expected in cases.items():
        g, _ = wt.parse(text)
        assert wt.format_wkt(g) == expected


def test_wkt_srid_prefix_and_rejections():
    g, srid = wt.parse("SRID=4326;POINT(1 2)")
    assert srid == 4326 and g.code == 1
    for bad in ["POINT(1 2", "POLYGN((0 0, 1 0, 1 1, 0 0))", "POLYGON((0 0, 1 0, 1 1, 0 1))",
                "LINESTRING(1 2)", "POINT(1 2) x", "LINESTRING(1 2, 3 4 5)"]:
        with pytest.raises(wt.WktError):
            wt.parse(bad)


coord = st.floats(allow_nan=False, allow_infinity=False, width=64)


def test_number_spelling():
    assert wkt_number(53.0) == "53" and wkt_number(-0.0) == "0" and wkt_number(1e-7) == "0.0000001"
    assert json_number(53.0) == "53.0" and json_number(1e21) == "1000000000000000000000.0"


FEATURE = '{"type":"Feature","id":7,"properties":{"a":"x ] y"},"geometry":{"type":"Point","coordinates":[1,2]}}'


def test_geojson_document_rules():
    doc = gj.parse_document("  \n" + FEATURE + "\n")
    assert doc.root_type == "Feature" and doc.features[0].feature_id == "7"
    assert doc.features[0].properties == '{"a":"x ] y"}'
    with pytest.raises(gj.GeoJsonError):
        gj.parse_document(FEATURE + ",{}")
    with pytest.raises(gj.GeoJsonError):
        gj.parse_document('{"type":"feature","geometry":null,"properties":null}')
    # Every proper prefix that is not just the text minus trailing space is invalid.
    for i in range(1, len(FEATURE)):
        with pytest.raises(gj.GeoJsonError):
            gj.parse_document(FEATURE[:i])


def test_minify_keeps_strings():
    text = '{ "a" : "b  c" ,\n "d":[1, 2]}'
    assert gj.minify(text) == '{"a":"b  c","d":[1,2]}'
    assert gj.minify(gj.minify(text)) == gj.minify(text)
