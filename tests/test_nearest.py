"""The nearest building of every unmatched area, against distances to all buildings."""

from __future__ import annotations

import os

import numpy as np
import pytest
from vectorlake.plans import overlay as po


def _to_edges(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Distance of each point to each edge."""
    start, run = edges[None, :, :2], edges[None, :, 2:] - edges[None, :, :2]
    length = (run**2).sum(-1)
    at = ((points[:, None] - start) * run).sum(-1) / np.where(length > 0, length, 1)
    return np.linalg.norm(points[:, None] - start - np.clip(at, 0, 1)[..., None] * run, axis=-1)


def test_no_buildings(spark, tmp_path, tiny):
    spark.read.parquet(f"{tiny}/buildings.parquet").where("false").write.parquet(f"{tmp_path}/buildings.parquet")
    spark.read.parquet(f"{tiny}/aois.parquet").write.parquet(f"{tmp_path}/aois.parquet")
    assert po.aoi_nearest_building(spark, str(tmp_path)).collect() == []
