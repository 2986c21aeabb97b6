"""Hard negatives equal a search through all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlift.llm import hard_negatives as hard
from tests.conftest import data_dir


def expected(rows, every, positives=5, negatives=5):
    fine = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and fine(v)}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in whole.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [(i, -n) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            out += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fit, 1)]
    return sorted(out)


def found(df, every):
    return sorted(map(tuple, hard.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("block_bits, part_rows", [(13, 1 << 13), (4, 7)])
def test_equals_search_through_all_vectors(spark, monkeypatch, block_bits, part_rows):
    monkeypatch.setattr(hard, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(hard, "PART_ROWS", part_rows)
    df = spark.read.parquet(data_dir("odd") + "/embeddings.parquet")
    want = expected([(r.vec_id, r.label, r.embedding) for r in df.collect()], 20)
    assert len(want) > 100
    assert found(df, 20) == want


def test_clusters_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_BITS", 3)
    rng = np.random.default_rng(3)
    rows = []
    for c in range(6):
        centre = rng.normal(size=8)
        rows += [(len(rows) + k, int(rng.integers(3)), [float(x) for x in np.round(centre + 0.1 * rng.normal(size=8), 1)]) for k in range(30)]
    rows += [(200 + k, k % 2, [0.5] * 8) for k in range(25)]  # ties
    rows += [(300, None, [0.5] * 8), (310, 1, None), (320, 1, []), (330, 1, [None] * 8), (340, 1, [math.nan] * 8), (None, 1, [0.5] * 8)]
    rows += [(350, 1, [0.5, 0.5]), (360, 1, [0.5, 0.25]), (370, 0, [0.5, 0.2]), (380, 2, [1e9] * 8)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, label int, embedding array<double>, block int")
    assert found(df, 10) == expected(rows, 10)


def test_curve_visits_neighbours_one_after_another():
    at = np.array([[x, y, z] for x in range(4) for y in range(4) for z in range(4)], float)
    # Directions can't fill a cube, so the curve is checked on the levels themselves.
    keys = {k: tuple(p) for k, p in zip(hard.keys_of_levels(at.astype(np.uint8), 2), at)}
    path = [keys[k] for k in sorted(keys)]
    assert len(path) == 64
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-300, 300, (5, 12)).astype(float), rng.integers(-300, 300, (40, 12)).astype(float)
    low, high = hard.score_bounds(anchors, rows.min(axis=0, keepdims=True), rows.max(axis=0, keepdims=True))
    scores = anchors @ rows.T
    assert (scores >= low).all() and (scores <= high).all()


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>"), 10) == []


def test_zone_maps_shut_out_far_clusters(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_BITS", 4)
    rng = np.random.default_rng(9)
    rows = [(16 * c + k, k % 2, [float(x) for x in centre + 0.02 * rng.normal(size=16)]) for c, centre in enumerate(np.eye(16)) for k in range(16)]
    kind = np.dtype("<f8")
    whole = hard.whole_numbers(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>"), kind)
    blocks = hard.written_blocks(whole)
    anchors = blocks.where("vec_id % 16 = 0").select("vec_id", "vector", F.lit(30_000.0).alias("least"), F.lit(80_000.0).alias("most"))
    chosen, every = hard.blocks_to_read(anchors, hard.zone_maps(blocks, kind), kind).count(), 16 * blocks.select("block").distinct().count()
    assert 16 <= chosen < every / 3
