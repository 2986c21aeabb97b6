"""Phrases whose words stand together far more often than chance would have it.

Counting every phrase of a corpus exactly would shuffle several times the corpus itself.  Instead:

1. The texts are mined in shards that fit into a task's memory.  A shard reports the phrases that reach
   its share of the wanted count, lowered once more so that all that goes unreported adds up to half of
   that count at most.  Phrases whose reports add up to the other half are candidates: none is lost.
2. Single words and pairs come first.  Longer phrases are only mined where all of their pairs are candidates.
3. The candidates are marked in a bitmap of fixed size, whatever the size of the corpus.  The texts are
   read again, and every marked phrase is counted exactly, by its words.  Phrases that share a bit with
   a candidate are counted as well and fall out by their count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlift.llm.saved import saved
from eventlift.llm.word_hashes import chunks, hash_spans, mix, text_bytes, word_spans

#: Occurrences that a phrase needs, words of the longest phrases, and phrases returned for each language.
LEAST, LONGEST, BEST = 100, 5, 2000
UNKNOWN_LANGUAGE = "und"
#: Text handled at once, and distinct phrases that a shard holds (12 bytes each) before the next one begins.
CHUNK_BYTES, SHARD_PHRASES = 8 << 20, 24_000_000
#: The bitmap of phrases worth counting has 2^BITMAP_BITS bits (32 MB) and is packed in parts of 2^PART_BITS.
BITMAP_BITS, PART_BITS = 28, 20
#: Shards report phrases by so many bits of their hashes.
KEY_BITS = 40

_U64 = np.uint64
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True


class Words(NamedTuple):
    """The words of some texts; phrases lie within one ``piece``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    #: Index of each word's language in ``languages``.
    language: np.ndarray
    languages: list[str]


def words_of(texts: pa.Array, languages: pa.Array) -> Words:
    data, rows = text_bytes(texts)
    breaks = np.flatnonzero(_BREAKS[data])
    data = data.copy()
    data[breaks] = 32
    starts, ends, first = word_spans(data, rows)
    coded = languages.dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(
        data,
        starts,
        ends,
        hash_spans(data, starts, ends),
        np.searchsorted(breaks, starts) + row,  # both parts only grow, so equal sums mean the same piece
        coded.indices.to_numpy()[row],
        coded.dictionary.to_pylist(),
    )


def phrase_hashes(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length in words: the first word of every phrase, and a hash of its language and words."""
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in words.languages], _U64)
    rolled = mix(words.hashes + seeds[words.language]) if len(words.hashes) else words.hashes
    for size in range(1, longest + 1):
        if size > 1:
            rolled = mix(rolled[:-1] + words.hashes[size - 1 :])
        first = np.flatnonzero(words.piece[: len(rolled)] == words.piece[size - 1 :])
        yield size, first, rolled[first]


def phrase_texts(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The words of phrases, in lower case and joined by single spaces."""
    at = first[:, None] + np.arange(size)
    length = words.ends[at] - words.starts[at] + 1
    length[:, -1] -= 1
    flat = length.ravel()
    stops = np.cumsum(flat)
    source = np.repeat(words.starts[at].ravel() - stops + flat, flat) + np.arange(flat.sum())
    out = words.data[source] if len(source) else np.zeros(0, np.uint8)
    out[(out >= 65) & (out <= 90)] += 32
    out[stops.reshape(-1, size)[:, :-1].ravel() - 1] = 32
    offsets = np.concatenate([[0], stops[size - 1 :: size]]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Words]]:
    """The words of a partition, some texts at a time, with the bytes of these texts."""
    for batch in batches:
        for start, stop in chunks(batch["text"], CHUNK_BYTES):
            some = batch.slice(start, stop - start)
            yield pc.sum(pc.binary_length(some["text"])).as_py(), words_of(some["text"], some["lang"])


def is_marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> _U64(64 - BITMAP_BITS)
    return (bits[slots >> _U64(3)] >> (7 - (slots & _U64(7))).astype(np.uint8)) & 1 == 1


def reported(docs: DataFrame, total_bytes: int, least: int, sizes: range, pairs: Broadcast | None, shard_phrases: int) -> DataFrame:
    """``key, n``: phrases of the given sizes in words that reach their lowered share of ``least`` in a shard.

    With ``pairs``, a bitmap, longer phrases are mined only where all of their pairs are marked.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = {n: [] for n in sizes}, 0, 0

        def frequent() -> Iterator[pa.RecordBatch]:
            # One missed occurrence in each shard that has two hundredths of the texts, of a wanted hundred.
            missed = 1 if least * size >= 2 * total_bytes else 0
            for found in counts.values():
                hashes, n = (np.concatenate(x) for x in zip(*found))
                found.clear()
                order = np.argsort(hashes, kind="stable")
                hashes, n = hashes[order], n[order]
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                sums = np.add.reduceat(n, first) if len(first) else n
                often = sums > missed
                yield pa.RecordBatch.from_arrays([pa.array((hashes[first[often]] >> _U64(64 - KEY_BITS)).astype(np.int64)), pa.array(sums[often], pa.int64())], ["key", "n"])

        for text_size, words in read_words(batches):
            run = common = np.ones(len(words.hashes), bool)
            for length, first, hashes in phrase_hashes(words, sizes[-1]):
                if pairs is not None and length == 2:
                    common = np.zeros(len(words.hashes), bool)
                    common[first] = is_marked(pairs.value, hashes)
                    run = common
                elif length > 2:
                    run = run[:-1] & common[length - 2 :]
                if length in counts:
                    found, n = np.unique(hashes[run[first]], return_counts=True)
                    counts[length].append((found, n.astype(np.int32)))
                    held += len(found)
            size += text_size
            if held > shard_phrases:
                yield from frequent()
                held, size = 0, 0
        if counts[sizes[0]]:
            yield from frequent()

    return docs.mapInArrow(mine, "key bigint, n bigint")


def candidates(docs: DataFrame, total_bytes: int, least: int, longest: int, shard_phrases: int) -> np.ndarray:
    """A bitmap that marks every phrase that can occur ``least`` times."""
    found, pairs = np.zeros(0, np.uint8), None
    for sizes in (range(1, 3), range(3, longest + 1)):
        if sizes:
            sums = reported(docs, total_bytes, least, sizes, pairs, shard_phrases).groupBy("key").agg(F.sum("n").alias("n"))
            often = sums.where(F.col("n") >= least - least // 2)
            marked = bitmap(often.select(F.shiftright("key", KEY_BITS - BITMAP_BITS).alias("slot")))
            found = marked | found if len(found) else marked
            pairs = docs.sparkSession.sparkContext.broadcast(marked)
    return found


def bitmap(slots: DataFrame) -> np.ndarray:
    """The slots as a bitmap; its size is fixed, so it may pass through the driver."""

    def pack(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[table["slot"].to_numpy() & ((1 << PART_BITS) - 1)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    parts = slots.withColumn("part", F.shiftright("slot", PART_BITS)).groupBy("part").applyInArrow(pack, "part bigint, bits binary")
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    width = 1 << (PART_BITS - 3)
    for part, bits in parts.toLocalIterator():
        out[part * width : (part + 1) * width] = np.frombuffer(bits, np.uint8)
    return out


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shard_phrases: int = SHARD_PHRASES) -> DataFrame:
    """``lang, phrase, words, n``: every phrase that occurs ``least`` times or more in a language, counted exactly.

    A row with 0 ``words`` and a NULL ``phrase`` has the number of all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marked = spark.sparkContext.broadcast(candidates(texts, total, least, longest, shard_phrases))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(language: np.ndarray, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
            named = pa.array(words.languages, pa.string()).take(pa.array(language))
            return pa.RecordBatch.from_arrays([named, phrases, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "words", "n"])

        for _, words in read_words(batches):
            all_words = np.bincount(words.language, minlength=len(words.languages))
            yield rows(np.arange(len(all_words)), pa.nulls(len(all_words), pa.string()), 0, all_words)
            for size, first, hashes in phrase_hashes(words, longest):
                picked = np.flatnonzero(is_marked(marked.value, hashes))
                _, at, n = np.unique(hashes[picked], return_index=True, return_counts=True)
                first = first[picked[at]]
                yield rows(words.language[first], phrase_texts(words, first, size), size, n)

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST, shard_phrases: int = SHARD_PHRASES) -> DataFrame:
    """The ``best`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; words are what spaces and tabs
    separate.  A phrase has 2 to ``longest`` words and occurs ``a`` times, ``least`` at least, counting
    overlaps.  Of the ways to cut it in two, the one with the smallest ``1000 * a * n / (l * r)``
    counts, rounded down: ``l`` and ``r`` are the counts of its parts, ``n`` all words of the language.
    A phrase that never occurs outside a longer one is left to that one.

    A NULL text is empty, a NULL language is ``und``, and repeated rows count each time.  Texts without
    words add nothing; an empty table gives no rows.
    """
    counts = saved(phrase_counts(docs, least, longest, shard_phrases))
    phrases = counts.where("words > 0")
    long = phrases.where("words > 1")
    # A phrase with one word more and the same count; those with more words follow from it.
    inner = F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"))
    covered = long.where("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).distinct()
    free = long.withColumnRenamed("n", "a").join(covered, ["lang", "phrase", "a"], "left_anti")

    cuts = free.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")}
    )
    part = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    other = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    all_words = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    wide = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r", "all_words")}
    scored = cuts.join(part, ["lang", "left"]).join(other, ["lang", "right"]).join(all_words, "lang").withColumns(wide)
    scored = scored.withColumn("score", F.expr("(1000 * a * all_words) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    numbers = [F.col(c).cast("bigint").alias(c.removeprefix("least.")) for c in ("a", "least.l", "least.r", "n", "least.score")]
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", *numbers)
