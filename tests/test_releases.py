"""Extracts of the footprint table, and releases that later deliveries bring up to date."""

from __future__ import annotations

import json
import os
import struct

import pytest
from pyspark.sql import functions as F

from vectorlake.plans import buildings as pb
from vectorlake.plans import releases as pr


def _square(x: float, y: float, size: float = 0.001) -> bytes:
    points = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", *p) for p in points)


def _rows(spark, schema, rows):
    """Building rows from (id, version, geometry, height); other columns are null."""
    given = spark.createDataFrame(rows, "id string, version int, geometry binary, height double")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


@pytest.fixture(scope="module")
def schema(spark, tiny):
    return spark.read.parquet(f"{tiny}/buildings.parquet").schema


def test_update_changes_what_is_new(spark, schema):
    """Every way in which a delivered row can relate to what is published."""
    base = _rows(spark, schema, [
        ("same", 1, _square(1, 1), 1.0), ("newer", 1, _square(2, 2), 1.0), ("gone", 1, _square(3, 3), 1.0),
        ("late", 5, _square(4, 4), 1.0), ("broken", 3, b"\x01", 1.0), ("mended", 3, b"\x01", 1.0),
    ])
    delivery = _rows(spark, schema, [
        ("same", 1, _square(1, 1), 1.0), ("newer", 2, _square(2, 2.5), 2.0), ("newer", 3, _square(2, 2.6), 3.0), ("gone", 2, None, 1.0),
        ("late", 4, _square(4, 5), 1.0), ("broken", 2, _square(5, 5), 1.0), ("mended", 4, _square(6, 6), 1.0),
        ("first", 1, _square(7, 7), 1.0), ("useless", 1, b"", 1.0),
    ])
    release = pr.start_release(spark, base)
    updated, changes = pr.update_release(spark, release, delivery)
    assert {tuple(r) for r in changes.collect()} == {
        ("newer", "updated", 1, 3), ("gone", "removed", 1, None), ("mended", "added", None, 4), ("first", "added", None, 1)}
    stored = sorted((r.id, r.version, r.height) for r in spark.read.parquet(updated).collect())
    assert stored == [("first", 1, 1.0), ("late", 5, 1.0), ("mended", 4, 1.0), ("newer", 3, 3.0), ("same", 1, 1.0)]
    again, none = pr.update_release(spark, updated, delivery)
    assert none.collect() == [] and spark.read.parquet(again).count() == len(stored)
    older = _rows(spark, schema, [("gone", 1, _square(3, 3), 1.0)])
    assert pr.update_release(spark, again, older)[1].collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_updated_release_is_the_snapshot(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    raw = spark.read.parquet(f"{tables}/buildings.parquet")
    early = F.col("update_time") < F.lit("2025-06-01 00:00:00+00:00").cast("timestamp")
    release = pr.start_release(spark, raw.where(early))
    updated, changes = pr.update_release(spark, release, raw.where(~early))
    content = lambda df: sorted((r.id, r.version, bytes(r.geometry)) for r in df.select("id", "version", "geometry").collect())
    assert content(spark.read.parquet(updated)) == content(pb.building_current_snapshot(spark, tables))
    before = {r.id: r.version for r in spark.read.parquet(release).collect()}
    after = {r.id: r.version for r in spark.read.parquet(updated).collect()}
    expected = {(i, before.get(i), after.get(i)) for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    assert {(r.id, r.old_version, r.new_version) for r in changes.collect()} == expected and expected
