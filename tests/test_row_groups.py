"""Searches of an existing dataset read only row groups that can match, and write no copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vectorlake.operators import catalog as C
from vectorlake.plans import geoparquet as pg
from vectorlake.plans import overlay as po


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def dataset(spark, tables, tmp_path_factory):
    folder, _ = pg.publish(spark, tables, str(tmp_path_factory.mktemp("footprints") / "dataset"), rows_per_file=400, rows_per_group=40)
    return folder


def test_scattered_boxes_skip_row_groups(spark, dataset):
    f = pg.footers(spark, dataset)
    extents = C.row_group_extents(f)
    boxes = [r for r in extents.where("xmin is not null").orderBy("path", "row_group").collect()][::4]
    points = [(i, r.xmin, r.ymin, r.xmin, r.ymin) for i, r in enumerate(boxes * 5)]
    left = spark.createDataFrame(points, "aoi_id bigint, a_xmin double, a_ymin double, a_xmax double, a_ymax double")
    found = {(r.path, r.row_group) for r in pg.matching_groups(left, f, strict=False).collect()}
    meets = lambda r, p: r.xmin <= p[1] <= r.xmax and r.ymin <= p[2] <= r.ymax
    every = extents.collect()
    assert found == {(r.path, r.row_group) for r in every if r.xmin is None or any(meets(r, p) for p in points)}
    assert len(found) < len(every) and len(every) > 64


def test_batch_search_equals_the_plain_join(spark, tables, dataset):
    found = {r.aoi_id: (r.building_id, r.overlap_area) for r in pg.aoi_pruned_batch_search(spark, tables, dataset).collect()}
    plain = {r.aoi_id: (r.building_id, r.overlap_area) for r in po.aoi_best_match(spark, tables).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in plain.items()} and len(found) > 5
    assert all(found[k][1] == pytest.approx(plain[k][1], rel=1e-9) for k in plain)


def test_catalog_of_a_given_folder_writes_no_data(spark, tables, dataset):
    listed = lambda: sorted(os.listdir(dataset.removeprefix("file:")))
    before = listed()
    assert pg.file_catalog(spark, tables, dataset).agg(F.sum("row_count")).first()[0] == spark.read.parquet(dataset).count()
    assert listed() == before
