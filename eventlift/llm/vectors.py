"""Embedding columns as byte strings, so that grouping, shuffling and NumPy all take them as they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def element_type(df: DataFrame, column: str) -> np.dtype:
    """float32 for a column of float arrays, else float64."""
    kind = df.schema[column].dataType
    return np.dtype("<f4" if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType) else "<f8")


def packed(vectors: pa.Array, kind: np.dtype) -> list[bytes | None]:
    """The bytes of each vector; None for vectors that are null or empty or have null or non-finite components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten()
    missing = flat.is_null().to_numpy(zero_copy_only=False)
    values = flat.fill_null(0).to_numpy(zero_copy_only=False).astype(kind)
    bad = np.concatenate([[0], np.cumsum(missing | ~np.isfinite(values))])
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    stops = np.cumsum(lengths)
    data, width = values.tobytes(), kind.itemsize
    return [
        data[(stop - n) * width : stop * width] if n and bad[stop] == bad[stop - n] else None
        for n, stop in zip(lengths.tolist(), stops.tolist())
    ]


def matrices(vectors: pa.Array, kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and their packed vectors in double precision, a matrix for each number of dimensions."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    found = vectors.to_pylist()
    lengths = np.array([len(v) for v in found], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer(b"".join(found[i] for i in rows), kind).reshape(len(rows), -1).astype(float)
