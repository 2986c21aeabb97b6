"""Collocations agree with a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from eventlift.llm import phrases
from tests.conftest import data_dir


def plain_collocations(docs, least, longest, best):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    often = {k: n for k, n in counts.items() if n >= least}
    inside = {
        (lang, words[i : i + k]): n
        for (lang, words), n in sorted(often.items(), key=lambda x: x[1])
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
    }
    found = {}
    for (lang, words), a in often.items():
        if len(words) < 2 or inside.get((lang, words), 0) >= a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1)
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collocations_equal_plain_count(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet")
    expected = plain_collocations(docs.select("text", "lang").collect(), 20, 5, 50)
    assert len(expected) > 50
    assert sorted(map(tuple, phrases.collocations(docs, least=20, best=50).collect())) == expected


def test_odd_texts_in_many_shards(spark):
    # Made-up texts: tabs, double spaces, breaks, words of other scripts, NULLs and repeated rows.
    texts = [
        ("New  York\tcity is big. New York, new york", "en"),
        ("große Straße! große Straße\nGROßE straße", "de"),
        ("a a a a a a", None),
        ("", "en"),
        (None, "en"),
        (None, None),
        ("  \t ", "fr"),
        ("x" * 30_000 + " new york " + "y " * 12_000, "en"),
        ("new york", "en"),
    ] * 4
    docs = spark.createDataFrame([(i, t, l, "clash", 0) for i, (t, l) in enumerate(texts)], "doc_id int, text string, lang string, phrase string, n int")
    expected = plain_collocations(texts, 4, 3, 10)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(3), least=4, longest=3, best=10, shard_phrases=10).collect())) == expected


def test_shards_of_any_size_lose_no_phrase(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").repartition(20)
    expected = plain_collocations(docs.select("text", "lang").collect(), 20, 5, 50)
    assert sorted(map(tuple, phrases.collocations(docs, least=20, best=50, shard_phrases=5_000).collect())) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string")
    assert phrases.collocations(docs).collect() == []
