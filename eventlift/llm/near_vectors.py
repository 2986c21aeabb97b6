"""Groups of embeddings that point almost the same way.

Unit vectors of cosine ``c`` are ``2 - 2c`` apart, squared.  Rotated and cut into ``m`` blocks of equal
width, two such vectors are within an ``m``-th of that budget in at least one block.  Each block is
joined by range on its own: vectors go to the cell of a grid that holds them, and to the neighbouring
cells that are within reach.  Pairs near enough in a block are then compared as a whole.

A pair belongs to the first block in which it is near enough, and there to one cell, so it is counted
once without listing pairs: a cell returns the number of links of each of its vectors and one link to
the group that it belongs to.  Equal vectors are compared as one, and a crowded cell is dealt to
several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.components import connected_components
from eventlift.llm.saved import saved
from eventlift.llm.vectors import element_type, matrices, packed
from eventlift.llm.word_hashes import mix

COSINE = 0.95
#: Dimensions of a block, and those of them that span its grid.
BLOCK_DIMS, GRID_DIMS = 8, 2
#: Vectors of a crowded cell that are held against each other in one task.
PART_ROWS = 1 << 16
#: Rows and columns of the distances computed at once.
TILE_ROWS, TILE_COLUMNS = 1 << 10, 1 << 12

PLACED = "dims int, block int, cell bigint, home boolean, node bigint, weight bigint, vector binary"


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by random signs and a Hadamard transform, which spread every direction over all blocks.

    Each row's result depends on that row alone, to the last bit.
    """
    dims = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), dims))
    signs = 1.0 - 2.0 * (mix(np.arange(1, vectors.shape[1] + 1, dtype=np.uint64)) & np.uint64(1))
    scale = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large and very small components in range
    out[:, : vectors.shape[1]] = vectors / scale * signs
    out /= np.sqrt((out * out).sum(axis=1, keepdims=True)) * np.sqrt(dims)
    step = 1
    while step < dims:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), dims)
        step *= 2
    return out


def block_budget(dims: int, cosine: float) -> tuple[int, float]:
    """Width of the blocks, and the squared distance that the nearest one can't exceed, with room for rounding."""
    width = min(BLOCK_DIMS, dims)
    return width, (2 - 2 * cosine) * width / dims * (1 + 1e-9) + 1e-12


def placed(classes: DataFrame, kind: np.dtype, cosine: float) -> DataFrame:
    """Every vector in its own cell of each block, and as a guest in neighbouring cells within reach.

    Of two neighbouring cells, only one gets guests from the other.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in matrices(batch["vector"], kind):
                turned = rotated(vectors)
                width, budget = block_budget(turned.shape[1], cosine)
                side = 2 * np.sqrt(budget)
                for block in range(turned.shape[1] // width):
                    at = turned[:, block * width : block * width + min(GRID_DIMS, width)] / side
                    cell = np.floor(at).astype(np.int64)
                    for move in product((-1, 0, 1), repeat=at.shape[1]):
                        if move < (0,) * len(move):
                            continue
                        way = np.array(move)
                        gap = np.where(way > 0, cell + 1 - at, np.where(way < 0, at - cell, 0.0))
                        near = np.flatnonzero((gap * gap).sum(axis=1) <= 0.25 * (1 + 1e-9))
                        code = np.zeros(len(near), np.int64)
                        for k in range(at.shape[1]):
                            code = (code << 20) + cell[near, k] + way[k] + (1 << 19)
                        picked = batch.take(pa.array(rows[near]))
                        same = lambda value, type_: pa.array(np.full(len(near), value), type_)
                        yield pa.RecordBatch.from_arrays(
                            [same(turned.shape[1], pa.int32()), same(block, pa.int32()), pa.array(code), same(not any(move), pa.bool_()), picked["node"], picked["weight"], picked["vector"]],
                            ["dims", "block", "cell", "home", "node", "weight", "vector"],
                        )

    return classes.select("node", "weight", "vector").mapInArrow(place, PLACED)


def near_pairs(turned: np.ndarray, block: int, homes: np.ndarray, others: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of ``homes`` and ``others`` (row numbers) that belong to ``block``."""
    width, budget = block_budget(turned.shape[1], cosine)
    part = turned[:, block * width : (block + 1) * width].astype(np.float32)
    square, one = (part * part).sum(axis=1, keepdims=True), np.ones((len(part), 1), np.float32)
    left, right = np.hstack([part, square, one]), np.hstack([-2 * part, one, square]).T
    for i in range(0, len(homes), TILE_ROWS):
        for j in range(0, len(others), TILE_COLUMNS):
            rows, columns = homes[i : i + TILE_ROWS], others[j : j + TILE_COLUMNS]
            # Rough distances, exact to about 1e-6; the pairs that they leave are measured in double precision.
            a, b = np.divmod(np.flatnonzero(left[rows] @ right[:, columns] <= budget + 1e-5), len(columns))
            for k in range(0, len(a), TILE_COLUMNS * 16):
                u, v = rows[a[k : k + TILE_COLUMNS * 16]], columns[b[k : k + TILE_COLUMNS * 16]]
                gap = turned[u] - turned[v]
                gap = (gap * gap).reshape(len(u), -1, width).sum(axis=2)
                first = np.argmax(gap <= budget, axis=1)
                mine = (first == block) & (gap[:, block] <= budget)
                u, v = u[mine], v[mine]
                linked = (turned[u] * turned[v]).sum(axis=1) >= cosine
                yield u[linked], v[linked]


def joined(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``labels`` (each row's label is a row of its group, or itself) after linking ``u`` with ``v``."""
    while True:
        a, b = labels[u], labels[v]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def links_by_cell(members: DataFrame, kind: np.dtype, cosine: float) -> DataFrame:
    """``node, links, other``: what each part of a cell adds to a vector's links, and a vector of the same group."""

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, low, high = (key[i].as_py() for i in (1, 3, 4))
        table = table.sort_by("node")
        turned = rotated(next(matrices(table["vector"], kind))[1])
        part, home, weight = (table[c].to_numpy() for c in ("part", "home", "weight"))
        links, labels = np.zeros(len(turned), np.int64), np.arange(len(turned))
        # Each home against the homes after it and all guests; in a divided cell, only pairs across its two parts.
        for mine, theirs in [(low, high), (high, low)][: 1 + (low != high)]:
            homes, guests = np.flatnonzero(home & (part == mine)), np.flatnonzero(~home & (part == theirs))
            pairs = [(homes, guests, False)]
            if low == high:
                pairs.append((homes, homes, True))
            elif mine == low:
                pairs.append((homes, np.flatnonzero(home & (part == theirs)), False))
            for left, right, within in pairs:
                for u, v in near_pairs(turned, block, left, right, cosine):
                    if within:
                        u, v = u[u < v], v[u < v]
                    np.add.at(links, u, weight[v])
                    np.add.at(links, v, weight[u])
                    labels = joined(labels, u, v)
        found = np.flatnonzero(links)
        nodes = table["node"].combine_chunks()
        return pa.table({"node": nodes.take(pa.array(found)), "links": pa.array(links[found]), "other": nodes.take(pa.array(labels[found]))})

    return members.groupBy("dims", "block", "cell", "low", "high").applyInArrow(link, "node bigint, links bigint, other bigint")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every row of ``vec_id`` and ``embedding``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine is ``cosine`` or more; ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` that links lead to, and that vector is ``kept``.
    Vectors that are null, empty, zero or have null or non-finite components are linked with nothing, nor are
    vectors of different lengths with each other.  Rows that repeat a ``vec_id`` are one vector, the one whose
    bytes come first.  Rows without a ``vec_id`` have no links, a NULL ``component_id``, and are kept.
    """
    kind = element_type(vectors, "embedding")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if v is None or not np.frombuffer(v, kind).any() else v for v in packed(batch["embedding"], kind)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.binary())], ["vec_id", "vector"])

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where("vec_id IS NOT NULL")
    known = saved(rows.mapInArrow(read, "vec_id bigint, vector binary").groupBy("vec_id").agg(F.min("vector").alias("vector")).where("vector IS NOT NULL"))
    classes = saved(known.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")))

    members = placed(classes, kind, cosine)
    cell = ["dims", "block", "cell"]
    # The grid has a bounded number of cells, whatever the number of vectors.
    crowded = members.groupBy(*cell).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1")
    dealt = members.join(F.broadcast(crowded), cell, "left").withColumn("part", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))))
    # A part meets itself and every other part once.
    pairs = F.expr("transform(sequence(0, coalesce(parts, 1) - 1), p -> struct(least(p, part) AS low, greatest(p, part) AS high))")
    found = saved(links_by_cell(dealt.withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair", "parts"), kind, cosine))

    same = known.join(classes, "vector").select("vec_id", "node", (F.col("weight") - 1).alias("copies"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    of_class = classes.select("node").join(links, "node", "left").join(groups, "node", "left")
    result = same.join(of_class, "node").select(
        "vec_id", (F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id")).join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
