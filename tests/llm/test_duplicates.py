from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from eventlift.llm import near_duplicates as near
from eventlift.llm.components import connected_components
from eventlift.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from tests.llm.corpus import WHITE, documents, odd_rows, prose, shingles, similarity


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_groups(rows):
    """Groups by comparing all pairs of texts."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * similarity(sets[a], sets[b]) >= 75]
    return groups_of(sets, links)


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(k, k + 1) for k in range(100, 130)]
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == groups_of({x for link in links for x in link}, links)


def test_exact_duplicates_of_odd_rows(spark):
    rows = odd_rows()
    key = lambda t: re.sub(WHITE, " ", t or "")
    expected = []
    for i, t in rows:
        same = [j for j, u in rows if key(u) == key(t)]
        keep = min((j for j in same if j is not None), default=None)
        expected.append((str(i), str(keep), len(same), i == keep, hashlib.sha256(key(t).encode()).hexdigest()))
    got = exact_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got) == sorted(expected)


def test_filtering_keeps_columns_and_one_text_of_each(spark):
    docs = documents(spark, odd_rows())
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [1, 3, 4, 6, 7, 8, 9, 9, 10, 11]


def test_near_duplicates_of_odd_rows(spark):
    rows = odd_rows()
    expected = near_groups(rows)
    for r in near.near_duplicates(documents(spark, rows)).collect():
        text = [t for i, t in rows if i == r.doc_id]
        assert r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)
        assert r.doc_id is None or r.n_shingles == len(shingles(text[0]))


@pytest.mark.parametrize("block", [8, 512])
def test_large_families_are_linked_across_blocks(spark, monkeypatch, block):
    """Copies with so many changes that only some pairs are near enough, as one block and as many."""
    monkeypatch.setattr(near, "BLOCK", block)
    rng, base, rows = random.Random(3), prose(4, 150), []
    for k in range(90):
        own = list(base)
        for at in rng.sample(range(150), rng.randint(0, 7)):
            own[at] = f"new{k}x{at}"
        rows.append((k, " ".join(own)))
    got = {r.doc_id: r.component_id for r in near.near_duplicates(documents(spark, rows)).collect()}
    assert got == near_groups(rows)


def test_estimates_are_close_to_true_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(1, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(pool[a : a + 1000]) for a in (0, 100, 300, 2000)]
    bits = near.packed_bits(near.minima(sets))
    for k, true in ((1, 900 / 1100), (2, 700 / 1300), (3, 0.0)):
        assert abs(near.estimated_similarity(bits[0], bits[k : k + 1])[0] - true) < 0.15


def test_empty_tables(spark):
    none = documents(spark, odd_rows()).limit(0)
    assert exact_duplicates(none).count() == 0
    assert near.near_duplicates(none).count() == 0
