"""Text probabilities from a log-frequency Bloom filter.

Texts are tokenized once, in blocks of some megabytes, and each block is written with the distinct
words that it holds.  From there:

* **Words** are counted exactly.  Counts go back to the blocks, each distinct word once a block.
* **Word pairs** are counted exactly too, then all kept in a Bloom filter: a pair of count ``c`` is
  inserted once for every doubling, from 1 up to ``c``.  A count is read back by probing level after
  level until one is missing.
* The filter is made of segments, whose number grows with the corpus.  Each is built and probed by the
  task that adds up its pairs, and only the levels found go back to the blocks.  So no machine holds
  more than a few segments, and rare pairs are kept however large the corpus.

A token's probability mixes the share of its context that the pair makes up with the token's own
frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.labelled import fold
from eventlift.llm.saved import saved
from eventlift.llm.word_hashes import chunks, mix, word_hashes

BLOCK_BYTES = 8 << 20
#: Distinct words or pairs, over all blocks, that one task adds up.
SHARD_ENTRIES = 2_000_000
#: Bits of the filter for each insertion, and bits set by one.
ENTRY_BITS, PROBES = 16, 8
FOLDS = 10
ADDED = 0.1
PAIR_WEIGHT = 0.1

_U64 = np.uint64
_END = _U64(1)  # stands for the end of a text; words hash to 64 random bits
_KEY_BITS = _U64(40)


def squeezed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def blocks_of(docs: DataFrame) -> DataFrame:
    """Tokenized blocks: document ids, where each document ends, its tokens, and the block's words with their training counts."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in chunks(batch["text"], BLOCK_BYTES):
                part = batch.slice(start, stop - start)
                words, first = word_hashes(part["text"])
                ends = np.diff(first).cumsum() + np.arange(1, len(part) + 1)
                tokens = np.full(len(words) + len(part), _END)
                inner = np.ones(len(tokens), bool)
                inner[ends - 1] = False
                tokens[inner] = words
                known, index = np.unique(tokens, return_inverse=True)
                learn = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                        pa.array([part["held_out"].to_pylist()], pa.list_(pa.bool_())),
                        pa.array([ends], pa.list_(pa.int64())),
                        pa.array([squeezed(index.astype(np.uint32))], pa.binary()),
                        pa.array([known.tobytes()], pa.binary()),
                        pa.array([squeezed(np.bincount(index[learn], minlength=len(known)).astype(np.uint32))], pa.binary()),
                        pa.array([len(known)], pa.int64()),
                    ],
                    ["block", "doc_ids", "held_out", "ends", "tokens", "words", "counts", "n_words"],
                )
                number += 1

    return docs.mapInArrow(
        tokenize, "block bigint, doc_ids array<bigint>, held_out array<boolean>, ends array<bigint>, tokens binary, words binary, counts binary, n_words bigint"
    )


def word_totals(blocks: DataFrame, shards: int) -> DataFrame:
    """Training counts over the whole corpus of each block's words, in a row for each ``block`` and ``shard``.

    ``n_tokens`` and ``n_distinct`` count each shard's training tokens and distinct ones, in one of its rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], _U64), unsqueezed(row["counts"], np.uint32)
                cuts = np.searchsorted(words, shard_starts(shards))  # words are sorted, so a shard is a slice
                parts = list(zip(cuts, [*cuts[1:], len(words)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shards), pa.int32()), pa.array([row["block"]] * shards), pa.array([words[a:b].tobytes() for a, b in parts]), pa.array([squeezed(counts[a:b]) for a, b in parts])],
                    ["shard", "block", "words", "counts"],
                )

    def add(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_py(), _U64) for x in table["words"]]
        counts = np.concatenate([unsqueezed(x.as_py(), np.uint32) for x in table["counts"]])
        known, index = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(index, counts, len(known)).astype(np.int64)
        own = np.split(totals[index], np.cumsum([len(w) for w in words])[:-1])
        rest = [0] * (len(words) - 1)
        return pa.table(
            {
                "block": table["block"],
                "shard": table["shard"],
                "totals": pa.array([squeezed(t) for t in own], pa.binary()),
                "n_tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
                "n_distinct": pa.array([int((totals > 0).sum()), *rest], pa.int64()),
            }
        )

    dealt = blocks.select("block", "words", "counts").mapInArrow(deal, "shard int, block bigint, words binary, counts binary")
    return dealt.groupBy("shard").applyInArrow(add, "block bigint, shard int, totals binary, n_tokens bigint, n_distinct bigint")


def shard_starts(shards: int) -> np.ndarray:
    """The least hash of each of ``shards`` equal ranges."""
    return np.array([k * 2**64 // shards for k in range(shards)], _U64)


def pair_hashes(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for every token with the one before it; before a text's first token stands an end."""
    before = np.concatenate([[_END], words[:-1]])  # the token before a text's first one is the last text's end
    return mix(before * _U64(3) + words)


class PairFilter:
    """One segment of a log-frequency Bloom filter, over pairs that 40 bits tell apart."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        levels = np.frexp(counts)[1]  # how often each pair is inserted: once for 1, 2, 4 and so on up to its count
        self.size = max(64, int(levels.sum()) * ENTRY_BITS)
        self.bits = np.zeros(self.size, bool)
        for level in range(int(levels.max(initial=0))):
            for probe in range(PROBES):
                self.bits[self.places(keys[levels > level], level, probe)] = True

    def places(self, keys: np.ndarray, level: int, probe: int) -> np.ndarray:
        return (mix(keys + (_U64(level * PROBES + probe + 1) << _KEY_BITS)) % _U64(self.size)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many levels hold each pair: 0 for an unknown one, else its count is at least 2 ** (levels - 1)."""
        out, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(left):
            for probe in range(PROBES):
                left = left[self.bits[self.places(keys[left], level, probe)]]
            level += 1
            out[left] = level
        return out


def distinct_pairs(row: dict, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs, by shard: their hashes, each shard's first one (with a closing entry), training counts, and the pair of each token."""
    ends = np.array(row["ends"], np.int64)
    words = np.frombuffer(row["words"], _U64)[unsqueezed(row["tokens"], np.uint32)]
    learn = np.repeat(~np.array(row["held_out"], bool), np.diff(ends, prepend=0))
    pairs, index = np.unique(pair_hashes(words, ends), return_inverse=True)
    shard = (pairs >> _KEY_BITS) % _U64(shards)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    counts = np.bincount(index[learn], minlength=len(pairs))[order]
    return pairs[order], np.searchsorted(shard[order], np.arange(shards + 1)), counts, place[index]


def pair_levels(blocks: DataFrame, shards: int) -> DataFrame:
    """Filter levels over the whole corpus of each block's distinct pairs, in a row for each ``block`` and ``shard``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, cuts, counts, _ = distinct_pairs(row, shards)
                keys = pairs.view(np.uint8).reshape(-1, 8)[:, :5]  # the low 40 bits tell the pairs of a shard apart
                parts = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(shards), pa.int32()),
                        pa.array([row["block"]] * shards, pa.int64()),
                        pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                        pa.array([squeezed(counts[a:b].astype(np.uint32)) for a, b in parts], pa.binary()),
                    ],
                    ["shard", "block", "keys", "counts"],
                )

    def look_up(table: pa.Table) -> pa.Table:
        sizes = [len(x.as_py()) // 5 for x in table["keys"]]
        keys = np.zeros((sum(sizes), 8), np.uint8)
        keys[:, :5] = np.frombuffer(b"".join(x.as_py() for x in table["keys"]), np.uint8).reshape(-1, 5)
        known, index = np.unique(keys.view(_U64).ravel(), return_inverse=True)
        counts = np.bincount(index, np.concatenate([unsqueezed(x.as_py(), np.uint32) for x in table["counts"]]), len(known))
        levels = PairFilter(known[counts > 0], counts[counts > 0]).levels(known)[index]
        own = np.split(levels, np.cumsum(sizes)[:-1])
        return pa.table({"block": table["block"], "shard": table["shard"], "levels": pa.array([squeezed(x) for x in own], pa.binary())})

    dealt = blocks.select("block", "ends", "held_out", "tokens", "words").mapInArrow(deal, "shard int, block bigint, keys binary, counts binary")
    return dealt.groupBy("shard").applyInArrow(look_up, "block bigint, shard int, levels binary")


def text_probabilities(docs: DataFrame, held_out_fold: int = 0, folds: int = FOLDS, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """log10 probabilities of every row's whole text, learnt from the documents outside the held-out fold.

    Tokens are lower-cased words and one end for each text; NULL and blank texts are an end alone.
    ``base_score`` comes from word frequencies alone, ``score`` from pairs and words.  Repeated rows
    count and are scored each time; rows without a ``doc_id`` are learnt from.  With nothing to learn
    from, ``train_tokens`` is 0 and every token is as likely as any other.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False))
    blocks = saved(blocks_of(docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))))
    size = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("words"), F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0)).alias("tokens")).first()
    totals = saved(word_totals(blocks, 1 + size.words // SHARD_ENTRIES))
    corpus = totals.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("distinct")).first()
    pair_shards = 1 + size.tokens // SHARD_ENTRIES
    n_tokens, n_distinct = corpus.tokens, corpus.distinct

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, tokens = np.array(row["ends"], np.int64), unsqueezed(row["tokens"], np.uint32)
                totals = np.concatenate([unsqueezed(part["totals"], np.int64) for part in row["parts"]])
                own = (totals + ADDED) / (n_tokens + ADDED * (n_distinct + 1))
                words = np.frombuffer(row["words"], _U64)
                context = np.concatenate([totals[words == _END], totals[tokens[:-1]]])
                levels = np.concatenate([unsqueezed(part["levels"], np.uint8) for part in row["pair_parts"]])
                pair = np.append(0.0, 2.0 ** np.arange(64))[levels[distinct_pairs(row, pair_shards)[3]]]
                share = np.minimum(pair, context) / np.maximum(context, 1)
                first = ends - np.diff(ends, prepend=0)
                per_text = lambda x: np.add.reduceat(x, first)  # no text is without tokens
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["held_out"], pa.bool_()),
                        pa.array(np.diff(ends, prepend=0)),
                        pa.array(per_text((totals[tokens] > 0).astype(np.int64))),
                        pa.array(np.full(len(ends), n_tokens, np.int64)),
                        pa.array(per_text(np.log10(own)[tokens])),
                        pa.array(per_text(np.log10(pair_weight * share + (1 - pair_weight) * own[tokens]))),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    parts = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "totals"))).alias("parts"))
    pair_parts = pair_levels(blocks, pair_shards).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "levels"))).alias("pair_parts"))
    return blocks.select("block", "doc_ids", "held_out", "ends", "tokens", "words").join(parts, "block").join(pair_parts, "block").drop("block").mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
