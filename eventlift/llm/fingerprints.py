"""Fixed-size fingerprints of documents from one-permutation MinHash.

Each shingle is hashed once.  The hash chooses one of ``BINS`` bins, and every bin keeps its least
value.  An empty bin borrows from a filled one, chosen by a hash of the bin and the attempt alone, so
two texts that share a filled bin borrow alike.  Only the low bits of each bin are stored; the
likeness of two fingerprints is corrected for bins that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.word_hashes import SHINGLE_WORDS, mix, shingle_hashes, word_hashes

BINS, BITS = 512, 4
#: Texts fingerprinted together, at most.
BATCH_TEXTS, BATCH_CHARS = 500, 2 << 20

_U64 = np.uint64
_EMPTY = _U64(2**64 - 1)


def fingerprints(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The low ``BITS`` of each bin, a row of ``BINS`` for each text; texts without words give 255 throughout."""
    hashes, at = shingle_hashes(*word_hashes(pa.array(texts, pa.large_string())), shingle_words)
    bins = np.full((len(texts), BINS), _EMPTY)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    spread = mix(hashes)
    np.minimum.at(bins.reshape(-1), row * BINS + (spread & _U64(BINS - 1)).astype(np.int64), spread >> _U64(9))
    empty = bins == _EMPTY
    texts_left = np.flatnonzero(np.diff(at) > 0)
    filled, attempt = ~empty, 0
    todo_row, todo_bin = np.nonzero(empty[texts_left])
    todo_row = texts_left[todo_row]
    while len(todo_row):
        attempt += 1
        donor = (mix(todo_bin.astype(_U64) * _U64(1 << 20) + _U64(attempt)) & _U64(BINS - 1)).astype(np.int64)
        found = filled[todo_row, donor]
        bins[todo_row[found], todo_bin[found]] = bins[todo_row[found], donor[found]]
        todo_row, todo_bin = todo_row[~found], todo_bin[~found]
    # Mixed with the bin's number, a value that many bins borrowed gives each other bits.
    low = (mix(bins + mix(np.arange(BINS, dtype=_U64))) & _U64((1 << BITS) - 1)).astype(np.uint8)
    low[np.diff(at) == 0] = 255
    return low


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity (0 to 1) of the shingle sets behind each pair of rows.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    chance = np.where((one[:, 0] == 255) | (other[:, 0] == 255), 0.0, 1 / (1 << BITS))
    return np.clip(((one == other).mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)


def packed(low: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, one digit for each bin; empty for texts without words."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[low & 15]
    return ["" if row[0] == 255 else text.tobytes().decode() for row, text in zip(low, digits)]


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_runs(docs: DataFrame, runs: int) -> DataFrame:
    """Rows dealt to ``runs`` ranges of ``doc_id``, each with the row that follows it.

    Adds ``run`` and ``follows``, true for the copy of the row after the range (of the first row,
    after the last range).  Only the ranges' bounds, ``runs`` numbers at most, pass through the driver.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = known.approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.1 / runs) if runs > 1 else []
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    run = F.size(F.filter(bounds, lambda c: c <= F.coalesce("doc_id", F.lit(-(2**63)))))
    ids = docs.select("doc_id").withColumn("run", run).groupBy("run").agg(F.min("doc_id").alias("first")).orderBy("run").collect()
    used = [r.run for r in ids]
    before = dict(zip(used[1:] + used[:1], used))  # the run that each run's first row follows
    firsts = F.create_map(*[F.lit(x) for r in ids for x in (r.run, r.first)]) if ids else F.create_map().cast("map<int,bigint>")
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if ids else F.create_map().cast("map<int,int>")
    own = F.struct(F.col("run"), F.lit(False).alias("follows"))
    copy = F.struct(previous[F.col("run")].alias("run"), F.lit(True).alias("follows"))
    places = F.when(F.col("doc_id").eqNullSafe(firsts[F.col("run")]), F.array(own, copy)).otherwise(F.array(own))
    return known.withColumn("run", run).withColumn("place", F.explode(places)).select("doc_id", "text", "place.*")


def fingerprint_report(docs: DataFrame, runs: int | None = None) -> DataFrame:
    """Fingerprints of every row's text and of its edited text, and how like they are.

    The edited text has its last half replaced by the beginning of the next document's text, in the
    order of ``doc_id``; after the last comes the first.  ``near_edited`` is the likeness to the edited
    text, ``near_next`` to the next document's.  NULL texts are empty.  Rows with equal ids follow each
    other in the order of their text, and rows without an id come first.  A single row follows itself.
    """
    runs = runs or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def report(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        """A row for each text but the last, which only follows the others."""
        edited = [spliced(a, b) for a, b in zip(texts, texts[1:])]
        low, low_edited = fingerprints(texts), fingerprints(edited)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[:-1], pa.int64()),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(packed(low[:-1])),
                pa.array(packed(low_edited)),
                pa.array(likeness(low[:-1], low_edited)),
                pa.array(likeness(low[:-1], low[1:])),
            ],
            names,
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, run, closed = [], [], 0, None, True
        for batch in batches:
            for doc_id, text, own_run, follows in zip(*(column for column in batch.columns)):
                if own_run.as_py() != run:
                    ids, texts, held, run, closed = [], [], 0, own_run.as_py(), False
                if closed:  # of several rows with the next range's first id, the first one follows
                    continue
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held, closed = held + len(texts[-1]), follows.as_py()
                if closed or len(texts) > BATCH_TEXTS or held > BATCH_CHARS and len(texts) > 1:
                    yield report(ids, texts)
                    ids, texts, held = ids[-1:], texts[-1:], len(texts[-1])

    dealt = in_runs(docs, runs).repartitionById(runs, "run").sortWithinPartitions("run", "follows", "doc_id", "text")
    return dealt.select("doc_id", "text", "run", "follows").mapInArrow(
        task, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
