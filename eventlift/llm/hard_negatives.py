"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Vectors are laid along a Hilbert curve through all their dimensions and written as Parquet in blocks of
neighbours, a folder for each block.  A zone map holds the least and greatest value of every dimension
of a block.  Interval arithmetic turns it into bounds on the scores that an anchor can meet there:

* Positives: an anchor first reads its own block.  After that it reads only blocks that could hold a
  score as high as the last of the positives found so far.
* Negatives: an anchor reads the blocks whose bounds meet the windows below its positives' scores.

Zone maps shut out blocks where vectors form clusters.  Where they point in all directions alike, every
anchor must read nearly every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlift.llm.saved import saved
from eventlift.llm.vectors import element_type, matrices, packed
from eventlift.sources.storage import fresh_dir

POSITIVES, NEGATIVES = 5, 5
#: Lowest score of a negative in percent of its positive's.
WINDOW_PERCENT = 80
#: Components are scaled by this and rounded down, which makes scores whole numbers.
SCALE = 256
#: A block has 2^BLOCK_BITS vectors at most; so many anchors, or zone maps, are handled in one task.
BLOCK_BITS, PART_ROWS = 13, 1 << 13
#: Bits of each dimension in a curve key.
CURVE_BITS = 2
#: Scores are computed in double precision, which is exact for whole numbers up to this.
EXACT = 2.0**53


def keys_of_levels(levels: np.ndarray, bits: int) -> list[bytes]:
    """Positions of grid points along a Hilbert curve, as byte strings that sort in its order."""
    at, (n, dims) = levels.copy(), levels.shape
    # From the coarsest bit to the finest, turn each half of the cube so that the curve enters it where it left the last.
    for bit in reversed(range(1, bits)):
        below = np.uint8((1 << bit) - 1)
        for k in range(dims):
            upper = (at[:, k] >> bit) & 1 == 1
            swap = np.where(upper, 0, (at[:, 0] ^ at[:, k]) & below).astype(np.uint8)
            at[:, 0] ^= np.where(upper, below, swap)
            at[:, k] ^= swap
    at = np.bitwise_xor.accumulate(at, axis=1)
    flip = np.zeros(n, np.uint8)
    for bit in range(1, bits):
        flip ^= np.where((at[:, -1] >> bit) & 1, (1 << bit) - 1, 0).astype(np.uint8)
    at ^= flip[:, None]
    planes = np.hstack([(at >> bit) & 1 for bit in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def curve_keys(vectors: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Curve keys of the vectors' directions."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    sized = vectors / np.where(largest > 0, largest, 1)
    length = np.sqrt((sized * sized).sum(axis=1, keepdims=True))
    level = sized / np.where(length > 0, length, 1) * np.sqrt(vectors.shape[1])
    cells = 1 << bits
    # Zero lies within a cell, as vectors are often near zero in most dimensions.
    return keys_of_levels(np.clip(np.floor((level + 2) * cells / 4 + 0.5), 0, cells - 1).astype(np.uint8), bits)


def whole_numbers(vectors: DataFrame, kind: np.dtype) -> DataFrame:
    """``vec_id, label, vector, curve`` of the rows that take part, one for each ``vec_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = packed(batch["embedding"], kind)
            kept = [i for i, v in enumerate(found) if v is not None]
            for rows, values in matrices(pa.array([found[i] for i in kept], pa.binary()), kind):
                scaled = np.floor(values * SCALE).astype(kind)
                picked = batch.take(pa.array(np.array(kept, np.int64)[rows]))
                yield pa.RecordBatch.from_arrays(
                    [picked["vec_id"], picked["label"], pa.array([v.tobytes() for v in scaled], pa.binary()), pa.array(curve_keys(scaled.astype(float)), pa.binary())],
                    ["vec_id", "label", "vector", "curve"],
                )

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding")
    read_rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").mapInArrow(read, "vec_id bigint, label bigint, vector binary, curve binary")
    return read_rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "curve")).alias("row")).select("vec_id", "row.*")


def written_blocks(rows: DataFrame) -> DataFrame:
    """The rows in blocks of neighbours on the curve, each in a folder of its own that readers can skip."""
    path = fresh_dir(rows.sparkSession, "vector-blocks")
    # Each partition of the sorted rows numbers its own from a multiple of 2^33, so blocks never cross partitions.
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    rows.orderBy("curve", "vec_id").select("vec_id", "label", "vector", block).write.partitionBy("block").parquet(path)
    return rows.sparkSession.read.schema("vec_id bigint, label bigint, vector binary, block bigint").parquet(path)


def zone_maps(blocks: DataFrame, kind: np.dtype) -> DataFrame:
    """``block, low, high``: least and greatest value of each dimension, for every stretch of a block that is read at once."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["block"].to_numpy()
            for block in np.unique(numbers):
                own = batch["vector"].take(pa.array(np.flatnonzero(numbers == block)))
                for _, values in matrices(own, kind):
                    ends = [values.min(axis=0).tobytes(), values.max(axis=0).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([x], pa.binary()) for x in ends)], ["block", "low", "high"])

    return blocks.select("block", "vector").mapInArrow(measure, "block bigint, low binary, high binary")


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with anything between ``low`` and ``high``, a column for each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    slack = 1e-9 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def parts_of(df: DataFrame, rows: int) -> int:
    return max(-(-rows // PART_ROWS), 1)


def blocks_to_read(anchors: DataFrame, zones: DataFrame, kind: np.dtype) -> DataFrame:
    """``block, vec_id`` for the blocks whose bounds meet an anchor's scores ``least`` to ``most``.

    Anchors and zone maps meet part by part, so neither side must fit into one task.
    """

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for rows, vectors in matrices(left["vector"], kind):
            own = left.take(pa.array(rows))
            same = pa.array([len(x) == 8 * vectors.shape[1] for x in right["low"].to_pylist()], pa.bool_())
            zone = right.filter(same)
            if not len(zone):
                continue
            low, high = (np.frombuffer(b"".join(zone[c].to_pylist())).reshape(len(zone), -1) for c in ("low", "high"))
            for i in range(0, len(own), 1024):
                some = own.slice(i, 1024)
                least, most = (some[c].to_numpy()[:, None] for c in ("least", "most"))
                floor, ceiling = score_bounds(vectors[i : i + 1024], low, high)
                a, z = np.nonzero((ceiling >= least) & (floor <= most))
                out.append(pa.table({"block": zone["block"].take(pa.array(z)), "vec_id": some["vec_id"].take(pa.array(a))}))
        return pa.concat_tables(out) if out else pa.table({"block": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64())})

    many, wide = (parts_of(df, df.count()) for df in (anchors, zones))
    deal = lambda df, by, own, own_parts, other, other_parts: df.withColumn(own, F.pmod(F.xxhash64(by), F.lit(own_parts))).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
    )
    left = deal(anchors, "vec_id", "a", many, "z", wide).select("a", F.col("z").cast("bigint").alias("z"), "vec_id", "vector", "least", "most")
    right = deal(zones, "low", "z", wide, "a", many).select(F.col("a").cast("bigint").alias("a"), "z", "block", "low", "high")
    return left.groupBy("a", "z").cogroup(right.groupBy("a", "z")).applyInArrow(choose, "block bigint, vec_id bigint").distinct()


Pick = Callable[[pa.Table, pa.Table, np.ndarray], dict[str, np.ndarray]]


def exact_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; beyond double precision they are computed as Python integers."""
    if len(anchors) and len(vectors) and np.abs(anchors).sum(axis=1).max() * np.abs(vectors).max() >= EXACT:
        whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
        return whole(anchors) @ whole(vectors).T
    return anchors @ vectors.T


def read_blocks(wanted: DataFrame, anchors: DataFrame, blocks: DataFrame, kind: np.dtype, pick: Pick, schema: str) -> DataFrame:
    """What ``pick`` finds for the anchors that want a block (``block, vec_id``) among its rows."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts_of(anchors, anchors.count()))).alias("part")
    asked = wanted.join(anchors, "vec_id").select("*", part)
    read = blocks.join(asked.select("block", F.col("part").alias("reader")).distinct(), "block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right, out = right.sort_by("vec_id"), []
        for rows, own in matrices(left["vector"], kind):
            for others, vectors in matrices(right["vector"], kind):
                if own.shape[1] == vectors.shape[1]:
                    found = right.take(pa.array(others))
                    for i in range(0, len(own), 256):
                        some = left.take(pa.array(rows[i : i + 256]))
                        out.append(pick(some, found, exact_scores(own[i : i + 256], vectors)))
        names = [c.split()[0] for c in schema.split(", ")]
        return pa.table({c: pa.array(np.concatenate([x[c] for x in out]) if out else [], pa.int64()) for c in names})

    return asked.groupBy("block", "part").cogroup(read.groupBy("block", "reader")).applyInArrow(search, schema)


def best_of_same_label(count: int) -> Pick:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> dict[str, np.ndarray]:
        ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        fit = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (own[:, None] != ids)
        at, other = [], []
        for i in range(len(own)):
            near = np.flatnonzero(fit[i])
            near = near[np.argsort(-scores[i, near], kind="stable")[:count]]  # rows are in order of vec_id, which settles ties
            at.append(np.full(len(near), i))
            other.append(near)
        at, other = np.concatenate(at), np.concatenate(other)
        return {"anchor_id": own[at], "positive_id": ids[other], "positive_score": scores[at, other].astype(np.int64)}

    return pick


def best_in_windows(count: int, percent: int) -> Pick:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> dict[str, np.ndarray]:
        ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        fit = (anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()) & (scores >= anchors["least"].to_numpy()[:, None])
        windows, found = anchors["positive_scores"].to_pylist(), []
        for i in np.flatnonzero(fit.any(axis=1)):
            near = np.flatnonzero(fit[i])
            near = near[np.argsort(-scores[i, near], kind="stable")]
            score = scores[i, near].astype(np.int64)
            for top in set(windows[i]):
                first = np.searchsorted(-score, -top)
                for k in range(first, min(first + count, len(near))):
                    if 100 * int(score[k]) >= percent * top:
                        found.append((own[i], top, ids[near[k]], score[k]))
        columns = np.array(found, np.int64).reshape(-1, 4).T
        return dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), columns))

    return pick


def first_of_each(found: DataFrame, keys: list[str], score: str, row: str, count: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = WINDOW_PERCENT
) -> DataFrame:
    """For the rows where ``anchor`` holds: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``.  A score is the inner product of two vectors whose
    components were multiplied by 256 and rounded down; higher ones come first, ties by smaller ``vec_id``.
    An anchor's positives are its first other rows of the same label.  For each of them, the first rows of
    other labels follow whose score is at most the positive's and at least ``percent`` % of it.

    Rows with a NULL id, label or vector, an empty vector, or a NULL or non-finite component take no part, and
    vectors of different lengths never meet.  Of rows that repeat a ``vec_id``, the one with the least label
    counts.  An anchor without positives, and a positive without negatives, give no rows.
    """
    kind = element_type(vectors, "embedding")
    blocks = written_blocks(whole_numbers(vectors, kind))
    zones = saved(zone_maps(blocks, kind))
    anchors = saved(blocks.where(anchor))

    same_label, schema = best_of_same_label(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"
    best = lambda found: first_of_each(found, ["anchor_id"], "positive_score", "positive_id", positives, "place")
    near = saved(read_blocks(anchors.select("block", "vec_id"), anchors.drop("block"), blocks, kind, same_label, schema))
    so_far = near.groupBy("anchor_id").agg(F.when(F.count("*") >= positives, F.min("positive_score").cast("double")).alias("least"))
    open_ends = {"least": F.coalesce("least", F.lit(float("-inf"))), "most": F.lit(float("inf"))}
    seeking = anchors.join(so_far, anchors.vec_id == so_far.anchor_id, "left").withColumns(open_ends)
    wanted = blocks_to_read(seeking, zones, kind).join(anchors.select("block", "vec_id"), ["block", "vec_id"], "left_anti")
    found = saved(best(near.unionByName(read_blocks(wanted, anchors.drop("block"), blocks, kind, same_label, schema))))

    # A window below zero is empty.
    scores = found.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.collect_set("positive_score").alias("positive_scores"),
        (F.min("positive_score") * percent / 100 - 1e-6).cast("double").alias("least"),
        F.max("positive_score").cast("double").alias("most"),
    )
    seeking = saved(anchors.drop("block").join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    windows = read_blocks(
        blocks_to_read(seeking, zones, kind), seeking, blocks, kind, best_in_windows(negatives, percent),
        "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    ranked = first_of_each(windows, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives, "rank")
    return found.join(ranked, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
