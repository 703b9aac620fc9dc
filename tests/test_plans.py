"""Physical plans: pushdown into the Parquet scan and single decoding."""

from __future__ import annotations

from vectorlake.operators import buildings as B
from vectorlake.plans import geojson as pj
from vectorlake.plans import geoparquet as pg
from vectorlake.sources.tables import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_search_pushes_all_four_leaves(spark, tiny):
    plan = _plan(pg.geoparquet_read_bbox(spark, tiny))
    for leaf in ("bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax"):
        assert f"Equal({leaf}," in plan.split("PushedFilters")[1].split("]")[0]


def test_row_locate_reads_only_box_and_id(spark, tiny):
    plan = _plan(pg.row_locate(spark, tiny))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "geometry" not in schema and "names" not in schema and "bbox" in schema


def test_snapshot_decodes_once(spark, tiny):
    current, _ = B.current_buildings(read_table(spark, tiny, "buildings"))
    assert _plan(current).count("ArrowEvalPython") == 1


def test_feature_lines_take_two_python_steps(spark, tiny):
    """One decodes and one writes; each keeps a Python process of its own for every task."""
    assert _plan(pj.building_lines(spark, tiny)).count("ArrowEvalPython") == 2


def test_collections_take_no_further_python_step(spark, tiny):
    """Regions are joined up by Spark itself, whatever their size."""
    assert _plan(pj.collections_by_region(pj.building_lines(spark, tiny))).count("ArrowEvalPython") == 2
