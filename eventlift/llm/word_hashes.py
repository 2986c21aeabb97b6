"""Fast word and shingle hashes of Arrow text batches.

A word is a run of characters other than space and U+0009 to U+000D; A-Z are
lower-cased.  Hashing works on the UTF-8 bytes of a whole batch at once, so no
Python object is made per word.  Hashes are 64-bit and depend on the word alone,
never on the batch, partition or machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text handled at once; keeps the working arrays of a task small.
CHUNK_BYTES = 4 << 20

_U64 = np.uint64
_M1, _M2 = _U64(0xBF58476D1CE4E5B9), _U64(0x94D049BB133111EB)  # the multipliers of the splitmix64 finaliser
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], _U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U64(30))) * _M1
    x = (x ^ (x >> _U64(27))) * _M2
    return x ^ (x >> _U64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and each row's offsets in them; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * (8 if wide else 4))
    at = at.astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the index of its first word (with a closing entry)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A row may begin in the middle of a run of letters: the texts lie side by side.
    cuts = np.unique(rows[(rows > 0) & (rows < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, rows)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, taken eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = _LOWER[data]
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left, at = ends - starts, starts
    out = mix(left.astype(_U64))
    todo = None
    while True:
        part = mix((eights[at] & _KEEP[np.minimum(left, 8)]) + _M2)
        if todo is None:
            out = mix(out ^ part) if len(out) else out
            more = np.flatnonzero(left > 8)
        else:
            out[todo] = mix(out[todo] ^ part)
            more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        todo = more if todo is None else todo[more]
        at, left = at[more] + 8, left[more] - 8


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text is a range of its own."""
    _, rows = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(rows, rows[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (with a closing entry)."""
    data, rows = text_bytes(texts)
    starts, ends, first = word_spans(data, rows)
    return hash_spans(data, starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's ``size``-word shingles in order, and each row's first one.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    rolled = np.full(max(len(words) - size + 1, 0), _U64(size), _U64)
    for k in range(size):
        rolled = mix(rolled + words[k : k + len(rolled)])
    where = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], n)
    out = np.zeros(at[-1], _U64)
    full = np.repeat(counts >= size, n)
    out[full] = rolled[where[full]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        h = np.full(1, counts[row], _U64)
        for w in words[first[row] : first[row + 1]]:
            h = mix(h + w)
        out[at[row]] = h[0]
    return out, at
