"""The grid range join returns exactly the pairs a brute-force loop finds."""

from __future__ import annotations

import random

from vectorlake.operators.spatial_join import bbox_join


def _boxes(rng, n, scale, hot=None):
    out = []
    for i in range(n):
        if hot and rng.random() < 0.4:
            cx, cy = hot
            cx += rng.uniform(-0.01, 0.01)
            cy += rng.uniform(-0.01, 0.01)
        else:
            cx, cy = rng.uniform(-180, 180), rng.uniform(-60, 60)
        w = scale * rng.choice([0.1, 1, 1, 5, 500])
        h = scale * rng.choice([0.1, 1, 2])
        if rng.random() < 0.05:
            w = h = 0.0
        out.append((i, cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2))
    # Boxes that touch exactly: edge and corner contact.
    out.append((n, 10.0, 10.0, 11.0, 11.0))
    out.append((n + 1, 11.0, 11.0, 12.0, 12.0))
    return out


def _brute(left, right, strict):
    pairs = set()
    for a in left:
        for b in right:
            if strict:
                ok = a[1] < b[3] and b[1] < a[3] and a[2] < b[4] and b[2] < a[4]
            else:
                ok = a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
            if ok:
                pairs.add((a[0], b[0]))
    return pairs


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(3)
    left = _boxes(rng, 300, 0.05, hot=(176.38, -38.12))
    left.append((999, -170.0, -80.0, 170.0, 80.0))  # one box covering most of the map
    right = _boxes(rng, 600, 0.002, hot=(176.38, -38.12))
    lschema = "lid int, lx0 double, ly0 double, lx1 double, ly1 double"
    rschema = "rid int, rx0 double, ry0 double, rx1 double, ry1 double"
    ldf = spark.createDataFrame(left, lschema)
    rdf = spark.createDataFrame(right, rschema)
    for strict in (False, True):
        got = bbox_join(ldf, rdf, ("lx0", "ly0", "lx1", "ly1"), ("rx0", "ry0", "rx1", "ry1"), strict=strict)
        rows = [(r.lid, r.rid) for r in got.select("lid", "rid").collect()]
        assert len(rows) == len(set(rows)), "a pair was emitted twice"
        assert set(rows) == _brute(left, right, strict)


def test_grid_join_plan_has_no_nested_loop(spark):
    rng = random.Random(5)
    ldf = spark.createDataFrame(_boxes(rng, 50, 0.05), "lid int, lx0 double, ly0 double, lx1 double, ly1 double")
    rdf = spark.createDataFrame(_boxes(rng, 50, 0.05), "rid int, rx0 double, ry0 double, rx1 double, ry1 double")
    j = bbox_join(ldf, rdf, ("lx0", "ly0", "lx1", "ly1"), ("rx0", "ry0", "rx1", "ry1"))
    plan = j._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
