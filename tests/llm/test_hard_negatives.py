"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, id int"


def brute_force(rows: list[tuple], step: int) -> set[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, v, y in usable)
        for less, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            fits = [(i, -s) for s, i, y in scored if y != label and 30 * -less <= 100 * -s <= 90 * -less]
            out |= {(anchor, positive, rank, i, -less, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


def mined(spark, rows: list[tuple], step: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % step == 0).collect()))


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(900):
        vector = centres[i % 6] * (1 if i % 5 else rng.uniform(0, 4)) + rng.normal(size=8) * 0.7
        rows.append((i, [float(x) for x in np.round(vector, 1 if i % 3 else 6)], int(i % 4)))
    found = mined(spark, rows, 20)
    assert len(found) > 1000 and len(found) == len(set(found)) and set(found) == brute_force(rows, 20)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.5], 2), (4, [0.5, 0.4], 3), (5, None, 2), (6, [0.6, None], 2),
        (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [0.6, 0.1], None), (None, [0.6, 0.1], 2), (10, [0.0, 0.0], 2), (11, [0.7], 2),
        (12, [], 2), (20, [-1.0, 0.0], 4), (13, [1.0, 0.0], 4), (40, [0.0, 0.0], 5), (14, [0.0, 0.3], 5), (60, [1e7, 0.0], 6), (15, [1e7, 1.0], 6),
    ]
    assert set(mined(spark, rows, 20)) == brute_force(rows, 20)
    assert mined(spark, rows[5:9], 1) == [] and mined(spark, [], 1) == []


def test_candidates_hold_all_rows_in_range_and_leave_out_others():
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(3000, 4)) * 100)
    bucket = hard_negatives.Bucket(np.arange(3000), np.zeros(3000), vectors)
    asked = 0
    for q in np.round(rng.normal(size=(200, 4)) * 100):
        scores, length = vectors @ q, float(np.sqrt((q**2).sum()))
        low, high = sorted(rng.choice(scores, 2).tolist())
        rows = bucket.candidates(q, length, low, high)
        assert set(np.flatnonzero((scores >= low) & (scores <= high))) <= set(rows.tolist())
        high = scores.max()
        asked += len(bucket.candidates(q, length, int(0.9 * high), int(high)))
    assert asked < 0.3 * 200 * 3000
