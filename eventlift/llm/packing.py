"""Hierarchical packing: documents of all lengths into full training sequences.

Each task tokenizes and packs its own share of the documents, so no text and no token moves
between machines.  Within a task, documents are packed in groups of about ``GROUP_TOKENS``:

* Every full window of ``max_tokens`` in a document becomes a sequence of its own.
* What remains is routed to the shortest context tier (powers of two) that holds it, and each
  tier is packed from its longest pieces down.
* A gap in a window is filled from the same or shorter tiers: with the longest piece that fits,
  else with a cut from the shortest piece that remains.
* The last tokens of a group, too few for the longest window, fill windows of smaller powers of
  two.  So no sequence needs padding.
* Sequences are dealt out to training steps of equal token counts, longest first.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

MAX_TOKENS = 4096
END_ID = 2
#: Tokens packed together; a task holds no more than one such group and one text batch.
GROUP_TOKENS = 4 << 20
#: Tokens of one training step.
STEP_TOKENS = 1 << 18
#: Parts of words whose ids a task remembers.
CACHED_PARTS = 1_000_000
#: Bytes of text tokenized at once.
BATCH_BYTES = 8 << 20

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "context_tokens int, step_id bigint"
)

Piece = tuple[int, int, int]  # length, document, start


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: What the tokenizer encodes one by one, once white space is gone and letters are in lower case.
PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
#: Characters of words that can be cut into parts.  Any other one may compose with its neighbours, change its length in lower case, or be white space.
KNOWN = "\x21-\x7e\xa1-\u012f\u0131-\u017f"
#: Names of special tokens begin like this; the tokenizer looks for them first.
SPECIAL = "<|"


def word_parts(words: pa.Array) -> pa.Array:
    """The parts of each word that the tokenizer encodes one by one; a word for which they aren't certain stays whole."""
    simple = pc.and_(pc.string_is_ascii(words), pc.utf8_is_alpha(words))
    rest = words.filter(pc.invert(simple))
    whole = pc.or_(pc.match_substring_regex(rest, f"[^{KNOWN}]"), pc.match_substring(rest, SPECIAL))
    cut = pc.ascii_rtrim_whitespace(pc.replace_substring_regex(pc.utf8_lower(rest), pattern=PARTS, replacement=r"\1 "))
    return pc.ascii_split_whitespace(pc.replace_with_mask(pc.ascii_lower(words), pc.invert(simple), pc.if_else(whole, rest, cut)))


def gathered(pool: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``pool`` (of these sizes, one after another) in ``order``, and where each ends."""
    n = sizes[order]
    ends = np.cumsum(n)
    firsts = np.cumsum(sizes) - sizes
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[order] - ends + n, n)], ends


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct part of a word once.

    The tokenizer drops white space and never joins text across it, so the ids of a text are the
    ids of its words in order.  Most words are rare, but made of parts that other words have, too.
    """

    def __init__(self, path: str, cached_parts: int = CACHED_PARTS) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.part = Tokenizer.from_file(path)
        self.part.normalizer = normalizers.Sequence([])
        self.part.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.cached_parts = cached_parts
        self.cache: dict[str, bytes] = {}

    def remember(self, parts: pa.Array) -> list[str]:
        """Put the ids of all parts into the cache."""
        names = parts.to_pylist()
        new = [p for p in names if p not in self.cache]
        if len(self.cache) + len(new) > self.cached_parts:
            self.cache, new = {}, names
        known = re.compile(f"[{KNOWN}]*").fullmatch
        is_part = [known(p) is not None and SPECIAL not in p for p in new]
        for tokenizer, own in ((self.part, list(compress(new, is_part))), (self.whole, [p for p, part in zip(new, is_part) if not part])):
            for at in range(0, len(own), 10_000):
                some = own[at : at + 10_000]
                got = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)  # one result for all, which is cheaper
                ids = np.array(got.ids, np.uint32).tobytes()
                ends = (4 * np.cumsum(np.bincount(np.array(got.word_ids, np.int64), minlength=len(some)))).tolist()
                self.cache.update(zip(some, (ids[a:b] for a, b in zip([0, *ends], ends))))
        return names

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text closed by ``END_ID``, and each text's first position (with a closing entry)."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        flat = words.flatten().dictionary_encode()
        cut = word_parts(flat.dictionary)
        parts = cut.flatten().dictionary_encode()
        coded = [self.cache[p] for p in self.remember(parts.dictionary)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        pool, ends = gathered(np.frombuffer(b"".join(coded), np.uint32), sizes, parts.indices.to_numpy())
        ends = np.concatenate([[0], ends])[cut.offsets.to_numpy()]

        # The words of all texts, with the end id as one more word after each text.
        pool, sizes = np.append(pool, np.uint32(END_ID)), np.append(np.diff(ends), 1)
        last = np.cumsum(np.diff(words.offsets.to_numpy()) + 1) - 1
        order = np.full(len(flat) + len(texts), len(flat.dictionary), np.int64)
        inner = np.ones(len(order), bool)
        inner[last] = False
        order[inner] = flat.indices.to_numpy()
        ids, after = gathered(pool, sizes, order)
        return ids, np.concatenate([[0], after[last]]).astype(np.int64)


def fill_windows(pieces: list[Piece], max_tokens: int) -> Iterator[tuple[int, list[Piece]]]:
    """Pack pieces shorter than ``max_tokens`` into full windows: (context size, its pieces in order)."""
    tiers: dict[int, list[Piece]] = {}
    for piece in sorted(pieces):
        tiers.setdefault(1 << (piece[0] - 1).bit_length(), []).append(piece)
    # The rest of a cut piece may open a tier that was not there before, so the largest is looked up for each window.
    while context := max((t for t, own in tiers.items() if own), default=0):
        window, gap = [tiers[context].pop()], context
        gap -= window[0][0]
        while gap:
            size = 1 << (gap - 1).bit_length()
            fit = next((tiers[t] for t in sorted(tiers, reverse=True) if t <= size and tiers[t] and tiers[t][0][0] <= gap), None)
            if fit:
                window.append(fit.pop(bisect_right(fit, gap, key=lambda p: p[0]) - 1))
                gap -= window[-1][0]
                continue
            longer = next((tiers[t] for t in sorted(tiers) if tiers[t]), None)
            if longer is None:
                break
            length, doc, start = longer.pop(0)
            window.append((gap, doc, start))
            rest = (length - gap, doc, start + gap)
            insort(tiers.setdefault(1 << (rest[0] - 1).bit_length(), []), rest)
            gap = 0
        yield from [(context, window)] if not gap else split_window(window)


def split_window(window: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
    """Cut a window that nothing can fill any more into full windows of smaller powers of two."""
    left = sum(p[0] for p in window)
    pieces = window[::-1]
    while left:
        size = 1 << (left.bit_length() - 1)
        left, gap, own = left - size, size, []
        while gap:
            length, doc, start = pieces.pop()
            if length > gap:
                pieces.append((length - gap, doc, start + gap))
                length = gap
            own.append((length, doc, start))
            gap -= length
        yield size, own


def pack(lengths: np.ndarray, max_tokens: int = MAX_TOKENS, step_tokens: int = STEP_TOKENS) -> dict[str, np.ndarray]:
    """Pack documents of the given token counts; columns of pieces, numbered from 0 within the group."""
    windows = [(max_tokens, [(max_tokens, d, s)]) for d, n in enumerate(lengths) for s in range(0, n - max_tokens + 1, max_tokens)]
    rest = [(int(n % max_tokens), d, int(n - n % max_tokens)) for d, n in enumerate(lengths) if n % max_tokens]
    windows += fill_windows(rest, max_tokens)
    steps = [(0, k) for k in range(max(1, round(int(lengths.sum()) / step_tokens)))]
    rows = []
    for number, (context, own) in enumerate(sorted(windows, key=lambda w: -w[0])):
        load, step = heapq.heappop(steps)
        heapq.heappush(steps, (load + context, step))
        offset = 0
        for length, doc, start in own:
            rows.append((doc, start, length, number, offset, context, step))
            offset += length
    table = np.array(rows, np.int64).reshape(-1, 7)
    return dict(zip(("doc", "start", "length", "sequence", "offset", "context", "step"), table.T))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = MAX_TOKENS,
    group_tokens: int = GROUP_TOKENS,
    with_tokens: bool = True,
) -> DataFrame:
    """One row per piece of a document: where its tokens stand in which training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL and blank texts give
    the end id alone.  Each row is packed for itself, so repeated rows and NULL ids are kept, and
    an empty table gives no rows.  ``max_tokens`` is a power of two.  The piece's ids are in
    ``tokens`` (or, without ``with_tokens``, only their checksum in ``ids_crc32``: little-endian
    unsigned 32-bit ids).  ``sequence_id`` and ``step_id`` are unique over the table;
    ``context_tokens`` is the length of the sequence, which its pieces fill.
    """
    path = tokenizer_path or tokenizer_file()
    out_schema = f"{PIECES}, " + ("tokens array<int>" if with_tokens else "ids_crc32 bigint")

    def packed(ids: list[pa.Array], parts: list[np.ndarray], lengths: np.ndarray, first_id: int) -> Iterator[pa.RecordBatch]:
        tokens, starts = np.concatenate(parts), np.cumsum(lengths) - lengths
        p = pack(lengths, max_tokens)
        begin = starts[p["doc"]] + p["start"]
        columns = {
            "doc_id": pa.concat_arrays(ids).take(pa.array(p["doc"])),
            "start": p["start"],
            "length": p["length"],
            "doc_tokens": lengths[p["doc"]],
            "sequence_id": first_id + p["sequence"],
            "offset": p["offset"],
            "context_tokens": p["context"].astype(np.int32),
            "step_id": first_id + p["step"],
        }
        for at in range(0, len(begin), 5_000):
            rows = slice(at, at + 5_000)
            own = [tokens[b : b + n] for b, n in zip(begin[rows], p["length"][rows])]
            if with_tokens:
                offsets = np.concatenate([[0], np.cumsum(p["length"][rows])]).astype(np.int32)
                last = pa.ListArray.from_arrays(offsets, np.concatenate(own).astype(np.int32))
            else:
                last = pa.array([zlib.crc32(x) for x in own], pa.int64())
            values = [pa.array(c[rows]) if isinstance(c, np.ndarray) else c[at : at + 5_000] for c in columns.values()]
            yield pa.RecordBatch.from_arrays([*values, last], [*columns, "tokens" if with_tokens else "ids_crc32"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, next_id = WordTokenizer(path), TaskContext.get().partitionId() << 36
        ids, parts, lengths, held = [], [], [], 0
        for batch in batches:
            for some in by_bytes(batch, BATCH_BYTES):
                got, firsts = tokenizer.encode(some["text"])
                ids.append(some["doc_id"])
                parts.append(got)
                lengths.append(np.diff(firsts))
                held += len(got)
                if held >= group_tokens:
                    yield from packed(ids, parts, np.concatenate(lengths), next_id)
                    next_id += held  # a group has no more sequences than tokens
                    ids, parts, lengths, held = [], [], [], 0
        if held:
            yield from packed(ids, parts, np.concatenate(lengths), next_id)

    return docs.select("doc_id", "text").mapInArrow(task, out_schema)


def by_bytes(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    from eventlift.llm.word_hashes import chunks

    for start, stop in chunks(batch["text"], max_bytes):
        yield batch.slice(start, stop - start)
