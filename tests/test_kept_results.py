"""Footers and exact boxes that are kept between runs: only what is new is computed."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from vectorlake.operators import buildings as B
from vectorlake.operators import catalog as C
from vectorlake.plans import geoparquet as pg
from vectorlake.plans import overlay as po
from vectorlake.sources import versions


def test_only_new_footers_are_read(spark, tmp_path, monkeypatch):
    data, catalog = f"{tmp_path}/data", f"{tmp_path}/catalog"
    spark.range(40).repartition(4).write.parquet(data)
    asked = []
    read = C.read_footers
    monkeypatch.setattr(C, "read_footers", lambda files: asked.append(files.count()) or read(files))
    audit = lambda: sorted((r.path, r.row_count) for r in pg.audit(spark, data, catalog_dir=catalog).collect())
    first = audit()
    assert len(first) == 4 and audit() == first and asked == [4]

    spark.range(5).coalesce(1).write.mode("append").parquet(data)
    changed = first[0][0].removeprefix("file:")
    os.utime(changed, (time.time() + 60,) * 2)
    assert sum(n for _, n in audit()) == 45 and asked == [4, 2]
    plain = sorted((r.path, r.row_count) for r in pg.audit(spark, data).collect())
    assert audit() == plain and asked == [4, 2, 5]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_indexed_search_finds_the_same_buildings(spark, data_dir, tmp_path, table):
    tables, index = os.path.join(data_dir, table), str(tmp_path / "index")
    raw = spark.read.parquet(f"{tables}/buildings.parquet")
    B.known_extents(raw.where("version = 1"), index)
    for polygon in (po.DEFAULT_POLYGON, "POLYGON((176 -38.5, 177 -38.5, 176.4 -37.5, 176 -38.5))"):
        found = po.intersects_filter(spark, tables, polygon, index)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, po.intersects_filter(spark, tables, polygon).collect()))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(po.aoi_attribute_query(spark, tables, index_dir=index)) == rows(po.aoi_attribute_query(spark, tables))
    assert versions.latest(spark, index)[0] == 2  # the first delivery, and what came later

    # Stored boxes that are too small lose no building: only the exact ones count.
    box = tuple(F.lit(v) for v in (176.0, -38.5, 177.0, -37.5))
    exact = B.current_buildings(raw, with_parts=True)[0]
    near = B.current_rows_near(raw.withColumn("bbox", F.lit(None)), index, box)
    inside = B.with_measures(exact).where("xmin <= 177 and xmax >= 176 and ymin <= -37.5 and ymax >= -38.5")
    assert {r.id for r in near.collect()} == {r.id for r in inside.collect()}
