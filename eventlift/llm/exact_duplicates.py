"""Exact duplicates found from recipes of content-defined chunks.

A text is cut where its own content says so, into chunks of about a kilobyte.  A chunk's identifier
is a SHA-256 digest of its bytes, so equal identifiers stand for equal bytes, and a chunk that occurs
many times costs one identifier each time.  The ordered identifiers are the text's recipe.  Only
recipes are moved and compared: 16 bytes for a kilobyte of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.saved import saved
from eventlift.llm.word_hashes import chunks, mix, text_bytes

#: Chunks are cut after about this many bytes on average, and never below or above the bounds.
AVERAGE_BYTES, LEAST_BYTES, MOST_BYTES = 1024, 256, 8192
ID_BYTES = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the eight bytes before end a chunk, whatever stands elsewhere in the text."""
    if len(data) <= 8:
        return np.zeros(0, np.int64)
    eights = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    return np.flatnonzero(mix(eights) & np.uint64(AVERAGE_BYTES - 1) == 0) + 8


def chunk_ends(candidates: np.ndarray, start: int, end: int) -> list[int]:
    """Ends of the chunks of the text that fills the bytes from ``start`` to ``end``."""
    ends, at = [], start
    while at < end:
        k = np.searchsorted(candidates, at + LEAST_BYTES)
        at = min(end, at + MOST_BYTES, int(candidates[k]) if k < len(candidates) else end)
        ends.append(at)
    return ends


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe`` of every row, of its text with single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in chunks(batch["text"]):
                part = batch.slice(first, stop - first)
                texts = pc.replace_substring_regex(part["text"].fill_null("").cast(pa.large_string()), WHITE_SPACE, " ")
                data, rows = text_bytes(texts)
                view, where = memoryview(np.ascontiguousarray(data)), cuts(data)
                found, digests = [], []
                for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    digests.append(hashlib.sha256(view[start:end]).hexdigest())
                    # A cut must not depend on what stands before the text in the batch.
                    own = where[np.searchsorted(where, start + 8) : np.searchsorted(where, end, "right")]
                    ends = chunk_ends(own, start, end)
                    found.append(b"".join(hashlib.sha256(view[a:b]).digest()[:ID_BYTES] for a, b in zip([start, *ends], ends)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(digests, pa.string()), pa.array(found, pa.binary())], ["doc_id", "text_sha256", "recipe"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, text_sha256 string, recipe binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row the document that stays for its text: ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when they are identical after each run of white space becomes one space; NULL
    counts as empty.  Of equal texts the row with the smallest ``doc_id`` stays.  Rows that repeat
    that ``doc_id`` are the same document and stay with it; where no row of a group has a
    ``doc_id``, ``keep_id`` is NULL and all stay.  ``group_size`` counts rows.
    """
    found = saved(recipes(docs))  # the texts are read and cut once
    groups = found.groupBy("recipe").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    # Only recipes that occur more than once are looked up.  Saving them lets Spark split a very large group of copies.
    repeated = saved(groups.where("copies > 1"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return found.join(repeated, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another document keeps; columns are unchanged.  Rows with a NULL id stay."""
    dropped = exact_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
