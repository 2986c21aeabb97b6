"""Groups of near embeddings equal a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlift.llm import near_vectors as near
from tests.conftest import data_dir
from tests.llm.test_duplicates import groups_of


def expected(rows, cosine=0.95):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    linked = lambda a, b: len(a) == len(b) and a @ b >= cosine * math.sqrt(a @ a) * math.sqrt(b @ b)
    links = [(i, j) for k, i in enumerate(ids) for j in ids[k + 1 :] if linked(usable[i], usable[j])]
    groups = groups_of([i for i, _ in rows if i is not None], links)
    count = {i: sum(i in link for link in links) for i in groups}
    return sorted(((str(i), count.get(i, 0), groups.get(i), i is None or groups[i] == i) for i, _ in rows), key=str)


def result(df):
    return sorted(((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in df.collect()), key=str)


def clusters(seed: int, sizes: list[int], dims: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = [c + spread * rng.normal(size=dims) / math.sqrt(dims) for n in sizes for c in [rng.normal(size=dims) / math.sqrt(dims)] for _ in range(n)]
    return [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("dims", [1, 3, 20, 64])
def test_groups_equal_comparison_of_all_pairs(spark, dims):
    # Spread so that many pairs lie on either side of the threshold.
    rows = clusters(dims, [1] * 100 + [2] * 20 + [5] * 10 + [60], dims, 0.23)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert result(near.near_vectors(df)) == expected(rows)


def test_crowded_cells_are_divided(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_ROWS", 40)
    rows = clusters(7, [1] * 60 + [90], 16, 0.22)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert result(near.near_vectors(df)) == expected(rows)


def test_odd_vectors(spark):
    one = [0.6, 0.8, 0.0]
    rows = [(1, one), (2, one), (3, [6.0, 8.0, 0.0]), (4, None), (5, []), (6, [0.0] * 3), (7, [0.6, None, 0.0]), (8, [math.nan, 1.0, 0.0])]
    rows += [(9, [math.inf, 1.0, 0.0]), (None, one), (10, [0.6, 0.8]), (11, [1e200, 1e200, 0.0]), (12, [1e-200, 1e-200, 0.0]), (13, [-0.6, -0.8, 0.0]), (2, one)]
    wide = [(*r, "x", 5) for r in rows]
    df = spark.createDataFrame(wide, "vec_id bigint, embedding array<double>, node string, links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near.near_vectors(df).collect() if r.vec_id}
    # 1, 2 and 3 point the same way; 11 and 12 point the same way, and within the threshold of them.
    assert {i: got[i][:2] for i in (1, 2, 3, 11, 12)} == {i: (4, 1) for i in (1, 2, 3, 11, 12)}
    assert all(got[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 10, 13))
    assert near.near_vectors(df).count() == len(rows)


def test_empty_table_and_supplied_vectors(spark):
    assert near.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
    df = spark.read.parquet(data_dir("odd") + "/embeddings.parquet")
    assert result(near.near_vectors(df)) == expected([(r.vec_id, r.embedding) for r in df.collect()])
