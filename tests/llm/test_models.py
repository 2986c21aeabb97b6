from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from eventlift.llm import labelled as labelled_documents
from eventlift.llm import language_model, quality, toxicity
from tests.llm.corpus import documents, odd_rows, prose, words


def labelled(n):
    """Texts made up for the test: toxic ones hold one of a few invented insults, bad ones are in capitals with marks."""
    rng, rows, labels = random.Random(9), [], []
    for k in range(n):
        text, toxic, good = prose(k, rng.randint(10, 80)), k % 3 == 0, k % 4 != 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["zgrumpo", "zgrumpig", "vexwort", "vexworts"])
        rows.append((k, " ".join(text if good else [f"{w.upper()}!!" for w in text])))
        labels.append((k, int(good), int(toxic)))
    return rows, labels


def test_toxicity_on_held_out_and_misspelt_words(spark):
    rows, labels = labelled(800)
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = toxicity.toxicity_scores(documents(spark, rows), known).collect()
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {k for k, _ in rows if zlib.crc32(str(k).encode()) % 5 == 0}
    assert np.mean([r.predicted == labels[r.doc_id][2] for r in held]) > 0.9
    model = toxicity.train([t for _, t in rows], [t for _, _, t in labels])
    unseen = documents(spark, [(1, "lorem zgrumpos ipsum"), (2, "lorem dolor ipsum")])
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(unseen, model).collect()} == {1: 1, 2: 0}


def test_toxicity_learns_long_texts_in_the_same_memory(spark):
    """The driver holds the model, whatever the length of the texts that it is learnt from."""
    known = spark.createDataFrame([(k, 1, k % 2) for k in range(60)], "doc_id bigint, quality int, toxic int")
    peaks = []
    for n_words in (100, 20_000):
        texts = spark.range(60).selectExpr("id AS doc_id", f"concat_ws(' ', transform(sequence(1, {n_words}), x -> hex(xxhash64(id, x % 300)))) AS text")
        tracemalloc.start()
        toxicity.toxicity_scores(texts, known)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.1 * peaks[0]


def test_toxicity_learns_alike_from_one_and_many_partitions(spark, monkeypatch):
    rows, labels = labelled(300)
    docs, known = documents(spark, rows + rows[:50]), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    monkeypatch.setattr(labelled_documents, "PARTITION_BYTES", 20_000)
    for per_class in (400, 90):  # with 90, repeated rows come to more than twice that number
        texts, marks = labelled_documents.labelled_texts(docs, known, "toxic", per_class)
        spread = labelled_documents.spread_texts(docs, known, "toxic", per_class)
        assert spread.getNumPartitions() > 2
        assert sorted(map(tuple, spread.collect())) == sorted(zip(texts, marks, strict=True))
        one, many = toxicity.train(texts, marks), toxicity.train_spread(spread)
        assert np.allclose(one.values, many.values, atol=1e-3) and math.isclose(one.offset, many.offset, abs_tol=1e-3)


def test_quality_on_held_out_texts(spark):
    rows, labels = labelled(400)
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    held = [r for r in quality.quality_scores(documents(spark, rows), known).collect() if r.held_out]
    assert {r.doc_id for r in held} == {k for k, _ in rows if zlib.crc32(str(k).encode()) % 3 == 1}
    assert np.mean([r.predicted == labels[r.doc_id][1] for r in held]) > 0.95


@pytest.mark.parametrize("scores", [toxicity.toxicity_scores, quality.quality_scores])
def test_classifiers_score_odd_rows_and_unlabelled_tables(spark, scores):
    docs = documents(spark, odd_rows())
    for labels in ([(1, 1, 0), (3, 0, 1), (None, 1, 1), (7, None, None)], []):
        got = scores(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
        assert len(got) == len(odd_rows())
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)


def test_good_documents_keep_all_columns(spark):
    rows, labels = labelled(200)
    docs = documents(spark, rows)
    kept = quality.good_documents(docs, quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")))
    assert kept.schema == docs.schema
    assert abs(kept.count() - 150) <= 6


def test_quality_scores_do_not_move_with_the_texts_read(spark):
    """Made-up texts that tell little: the classes differ only in how often a text has capitals."""
    rng, rows, labels = random.Random(4), [], []
    for k in range(1200):
        good = k % 6 != 0
        text = " ".join(prose(k, 40))
        rows.append((k, text.upper() if rng.random() < (0.3 if good else 0.7) else text))
        labels.append((k, int(good), 0))
    docs, known = documents(spark, rows), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    means = [np.mean([r.score for r in quality.score_quality(docs, quality.fit_quality(docs, known, n)).collect()]) for n in (1200, 200)]
    assert all(abs(m - 5 / 6) < 0.05 for m in means)


def test_base_probabilities_are_exact(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", 5000)
    rows = odd_rows() + [(100 + k, " ".join(prose(k % 7, 50))) for k in range(40)]
    counts = Counter()
    for i, t in rows:
        if i is None or zlib.crc32(str(i).encode()) % 10:
            counts.update([*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, t in rows:
        tokens = [*words(t), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        expected.append((i or -1, len(tokens), sum(counts[w] > 0 for w in tokens), total, base))
    got = language_model.text_probabilities(documents(spark, rows)).collect()
    for g, e in zip(sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), sorted(expected), strict=True):
        assert g[:4] == e[:4] and math.isclose(g[4], e[4], rel_tol=1e-9)
    copies = [r for r in got if r.held_out and (r.doc_id or 0) >= 100]
    assert copies and all(r.score > r.base_score for r in copies)


def test_pair_filter_returns_quantised_counts(spark):
    rows = [(k, "red fox" if k < 40 else "blue fish") for k in range(45)]
    docs = documents(spark, rows).selectExpr("doc_id", "doc_id = 44 AS held_out", "text")
    blocks = language_model.saved(language_model.blocks_of(docs))
    found = Counter()
    for r in language_model.pair_levels(blocks, 2).collect():
        found.update(language_model.unsqueezed(r.levels, np.uint8).tolist())
    # In blocks with foxes, three pairs of count 40; in blocks with fish, three of count 4.
    assert set(found) == {6, 3}
    pair = lambda text: language_model.pair_hashes(language_model.word_hashes(language_model.pa.array([text]))[0], None)[1:] & np.uint64(2**40 - 1)
    kept = language_model.PairFilter(np.concatenate([pair("red fox"), pair("blue fish")]), np.array([40, 5]))
    assert [int(kept.levels(pair(t))[0]) for t in ("red fox", "blue fish", "red fish")] == [6, 3, 0]


def test_rare_pairs_count_in_a_large_corpus(spark):
    """18 million tokens, and one text whose words stand nowhere else."""
    rows = spark.range(36).selectExpr("id AS doc_id", "CASE WHEN id = 1 THEN 'zig zag' ELSE repeat('a b ', 280000) END AS text")
    got = language_model.text_probabilities(rows, held_out_fold=-1).where("doc_id = 1").first()
    assert got.train_tokens > 1 << 24
    assert got.score > got.base_score + 10


def test_probabilities_of_an_empty_table(spark):
    assert language_model.text_probabilities(documents(spark, odd_rows()).limit(0)).count() == 0
