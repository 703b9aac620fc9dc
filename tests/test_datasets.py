"""Jobs on existing datasets, and reports on matches, overlaps and density: checked by laws and plain joins."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vectorlake.plans import buildings as pb
from vectorlake.plans import geojson as pj
from vectorlake.plans import geoparquet as pg
from vectorlake.plans import overlay as po
from vectorlake.sources import versions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_regions_add_up(spark, tables):
    rows = po.aoi_best_match_by_region(spark, tables).collect()
    assert sum(r.candidate_pairs for r in rows) == po.bbox_pairs(spark, tables).count()
    best = po.aoi_best_match(spark, tables).collect()
    assert sum(r.matched_aois for r in rows) == len(best)
    assert sum(r.overlap_area for r in rows) == pytest.approx(sum(r.overlap_area for r in best))
    assert len(rows) == pb.building_current_snapshot(spark, tables).select("region").distinct().count()


def test_grid_covers_all_buildings(spark, tables):
    covered = po.built_up_grid(spark, tables).agg(F.sum("covered_area")).first()[0]
    assert covered == pytest.approx(pb.geometry_area(spark, tables).agg(F.sum("area")).first()[0], rel=1e-9)


def test_overlapping_buildings(spark, tmp_path, data_dir):
    """A building, its copy under another id and a neighbour that only touches it."""
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "buildings.parquet"))
    ids = [r.id for r in pb.building_current_snapshot(spark, os.path.join(data_dir, "sf0.001")).orderBy("id").limit(3).collect()]
    some = source.where(F.col("id").isin(ids))
    some.union(some.where(F.col("id") == ids[0]).withColumn("id", F.lit("0-copy"))).write.parquet(f"{tmp_path}/buildings.parquet")
    found = po.overlapping_buildings(spark, str(tmp_path)).collect()
    pair = next(r for r in found if r.building_a == "0-copy" and r.building_b == ids[0])
    assert pair.smaller_fraction == pytest.approx(1)
    assert all(r.building_a < r.building_b and 0 < r.smaller_fraction <= 1 for r in found)


def test_publishing_again_replaces_the_dataset(spark, tiny, odd, tmp_path):
    """The same folder holds exactly the rows of the last run, and readers of the one before keep theirs."""
    out = str(tmp_path / "footprints")
    first, _ = pg.publish(spark, tiny, out)
    reader = spark.read.parquet(first)
    before = reader.count()
    summary = pg.geoparquet_publish(spark, odd, out)
    rows = lambda: pg.dataset_totals(spark, tiny, dataset_dir=out).first().total_rows
    assert rows() == summary.agg({"row_count": "sum"}).first()[0] == pg.current_for_publish(spark, odd).count() != before
    assert reader.count() == before
    assert [f.removeprefix("file:") for f in versions.superseded(spark, out)] == [first.removeprefix("file:")]

    features = str(tmp_path / "features")
    pj.geojson_to_geoparquet(spark, tiny, features)
    again = pj.geojson_to_geoparquet(spark, odd, features)
    assert again.count() == pj.geojson_to_geoparquet(spark, odd).count()


def test_a_failed_run_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    versions.replace(spark, table, lambda folder: spark.range(3).write.parquet(folder))

    def fail(folder):
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped half-way")

    with pytest.raises(RuntimeError):
        versions.replace(spark, table, fail)
    assert spark.read.parquet(versions.data_folder(spark, table)).count() == 3
