"""Near-duplicate documents from b-bit MinHash signatures.

1. Each document's set of word shingles gives a signature of minima.  The low bits of the minima are
   packed; the full minima only form band keys.
2. Documents that share a band key are candidates.  Candidates that hang together form a family.
3. Within a family, signatures are compared by counting equal low bits, corrected for chance
   collisions, and pairs that look alike are confirmed on their full shingle sets.  Pairs whose
   documents are already linked through others need no comparison, so a family of copies costs
   about one comparison a document.

Families of any size are split into blocks.  Every block is first linked within itself and with the
family's first block; then the documents that are still outside the family's largest group are
held against all of its blocks.  No pair of different texts that share a band key goes untested
unless it is already linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.components import connected_components
from eventlift.llm.saved import saved
from eventlift.llm.word_hashes import SHINGLE_WORDS, chunks, mix, shingle_hashes, word_hashes

BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Low bits kept of each minimum.
BITS = 4
THRESHOLD_PERCENT = 75
#: Estimates this far under the threshold are still confirmed on the full sets: five standard deviations.
SLACK = 0.2
#: Documents of a family that are compared in one block.
BLOCK = 512

_U64 = np.uint64
_ODD = mix(np.arange(1, HASHES + 1, dtype=_U64)) | _U64(1)
_ADD = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=_U64))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, in batches with the batch's first row."""
    for start, stop in chunks(texts):
        hashes, at = shingle_hashes(*word_hashes(texts.slice(start, stop - start)), size)
        yield start, [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of every hash function over each non-empty set."""
    flat = np.concatenate(sets) if sets else np.zeros(0, _U64)
    sizes = np.array([len(s) for s in sets], np.int64)
    first = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), HASHES), _U64)
    for k in range(HASHES if len(sets) else 0):
        out[:, k] = np.minimum.reduceat(flat * _ODD[k] + _ADD[k], first)
    return mix(out)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low ``BITS`` of each minimum, packed into 64-bit words."""
    per_word = 64 // BITS
    low = (least & _U64((1 << BITS) - 1)).reshape(len(least), -1, per_word)
    return np.bitwise_or.reduce(low << (np.arange(per_word, dtype=_U64) * _U64(BITS)), axis=2)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for minima that agree by chance."""
    differ = one ^ many
    for shift in (1, 2):  # any differing bit of a minimum shows in its lowest bit
        differ |= differ >> _U64(shift)
    unequal = np.bitwise_count(differ & _U64(0x1111111111111111)).sum(axis=1)
    chance = 1 / (1 << BITS)
    return ((HASHES - unequal) / HASHES - chance) / (1 - chance)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and band keys of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch["text"], shingle_words):
                filled = np.flatnonzero([len(s) > 0 for s in sets])
                least = minima([sets[i] for i in filled]).reshape(-1, BANDS, BAND_ROWS)
                bands = np.full((len(filled), BANDS), _U64(0))
                for k in range(BAND_ROWS):
                    bands = mix(bands + least[:, :, k] + np.arange(BANDS, dtype=_U64))
                keys, places = [None] * len(sets), iter(bands.view(np.int64))
                for i in filled:
                    keys[i] = next(places)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def links_within(ids: np.ndarray, sets: list[np.ndarray], linked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected by similar pairs; ``linked`` numbers what is joined already."""
    bits, sizes = packed_bits(minima(sets)), np.array([len(s) for s in sets])
    group = np.unique(linked, return_inverse=True)[1]
    out = []
    for i in range(1, len(sets)):
        open_ = np.flatnonzero(group[:i] != group[i])
        guess = estimated_similarity(bits[i], bits[open_])
        fit = (guess >= percent / 100 - SLACK) & (100 * np.minimum(sizes[open_], sizes[i]) >= percent * np.maximum(sizes[open_], sizes[i]))
        for j in open_[fit][np.argsort(-guess[fit], kind="stable")]:
            if group[i] == group[j]:
                continue
            place = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            both = int((sets[j][place] == sets[i]).sum())
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                out.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
    return out


def confirmed_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found among the documents of each ``family`` and ``part``."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        found = links_within(
            table["node"].to_numpy(), [np.frombuffer(x.as_py(), _U64) for x in table["shingles"]], table["linked"].to_numpy(), percent
        )
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return members.join(sets, "node").groupBy("family", "part").applyInArrow(link, "a bigint, b bigint")


def similar_sets(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that join all similar documents among those that stand for different shingle sets (``node``, ``set_key``, ``bands``)."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = keys.join(shared, "key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    families = connected_components(candidates).withColumnRenamed("component", "family")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    families = saved(families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))

    # The full sets of the documents in families, and of no others.
    wanted = families.select("node").join(classes.select("node", "set_key"), "node")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in shingle_sets(batch["text"], shingle_words):
                own = zip(batch["set_key"].slice(first, len(found)).to_pylist(), found)
                mine = [i for i, (key, s) in enumerate(own) if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == key]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(first, len(found)).take(pa.array(mine, pa.int64())), pa.array([found[i].tobytes() for i in mine], pa.binary())], ["node", "shingles"]
                )

    sets = saved(texts.mapInArrow(cut, "node bigint, shingles binary").dropDuplicates(["node"]))

    # Each block with the family's first one.
    first = families.withColumn("part", F.explode(F.expr("if(block = 0, sequence(least(1, blocks - 1), blocks - 1), array(block))")))
    links = saved(confirmed_links(first.select("family", "part", "node", F.col("node").alias("linked")), sets, percent))

    # Then what is still outside a split family's largest group, in blocks of its own, with every block.
    stars = connected_components(links)
    groups = families.where("blocks > 1").join(stars, "node", "left").withColumn("linked", F.coalesce("component", "node"))
    counts = groups.groupBy("family", "linked").count()
    largest = counts.groupBy("family").agg(F.max_by("linked", F.struct("count", "linked")).alias("largest"))
    groups = saved(groups.join(largest, "family"))
    outside = groups.where("linked <> largest")
    rest = outside.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("rest_blocks"))
    groups = groups.join(rest, "family")
    every = groups.withColumn("rest", F.explode(F.expr("sequence(0, rest_blocks - 1)")))
    own = groups.where("linked <> largest").withColumn("rest", F.pmod(F.xxhash64("node"), "rest_blocks")).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    part = (F.col("rest") * F.col("blocks") + F.col("block")).alias("part")
    pairs = every.unionByName(own).select("family", part, "node", "linked").distinct()
    return stars.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(confirmed_links(pairs, sets, percent))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """For every row its group of near duplicates: ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of distinct ``shingle_words``-word shingles share at
    least ``percent`` % of their union; ``component_id`` is the smallest ``doc_id`` that links lead
    to, and that document is ``kept``.  Texts with fewer words have their whole word sequence as one
    shingle.  Texts without words, NULL ones included, have none and are linked with nothing.  Rows
    that repeat a ``doc_id`` are one document.  Rows without a ``doc_id`` can't be linked: their
    ``component_id`` is NULL and they are kept.
    """
    signed = saved(signatures(docs, shingle_words))
    known = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    links = similar_sets(docs, saved(classes), shingle_words, percent)
    same = known.join(classes.select("set_key", "node"), "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(same))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, signed.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; columns are unchanged."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
