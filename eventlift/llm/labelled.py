"""Labelled texts to train a classifier on."""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventlift.llm.saved import saved

#: Text bytes of a partition of training texts, unless that makes more than ``PARTITIONS`` or one for each core.
PARTITION_BYTES = 2 << 20
PARTITIONS = 12


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: fixed by its id alone.  A NULL id gives NULL."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1, the largest of several) of every labelled document."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def label_counts(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many documents are labelled 0, and how many 1."""
    counts = {r["label"]: r["count"] for r in known_labels(labels, label).groupBy("label").count().collect()}
    return counts.get(0, 0), counts.get(1, 0)


def chosen_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``place``, ``doc_id``, ``text`` and ``label`` of at most ``per_class`` documents of each label, 0 and 1.

    Documents are taken in the order of a hash of their id, ``place``.  Rows without a text, label or
    id are left out.  A document with several labels counts with the largest one.
    """
    known = known_labels(labels, label).withColumn("place", F.xxhash64("doc_id"))
    # The ids are chosen first, so that only the chosen rows' texts move.
    chosen = [known.where(F.col("label") == k).orderBy("place", "doc_id").limit(per_class) for k in (0, 1)]
    both = F.broadcast(chosen[0].unionByName(chosen[1]))  # no more than 2 * per_class rows
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(both, "doc_id").select("place", "doc_id", "text", "label")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int]]:
    """The whole texts of ``chosen_texts`` and their labels, on the driver: no more than ``2 * per_class`` rows."""
    texts = chosen_texts(docs, labels, label, per_class).orderBy("place", "doc_id", "text")
    rows = texts.select("text", "label").limit(2 * per_class).collect()
    return [r.text for r in rows], [r.label for r in rows]


def spread_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> RDD[Row]:
    """The rows of ``labelled_texts``, ``text`` and ``label``, left on the executors in a few partitions of equal size."""
    texts = saved(chosen_texts(docs, labels, label, per_class).repartition("place"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(1 + size // PARTITION_BYTES, PARTITIONS, docs.sparkSession.sparkContext.defaultParallelism)
    order = ["place", "doc_id", "text"]
    rows = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("text", "label").rdd.zipWithIndex()
    return rows.filter(lambda row: row[1] < 2 * per_class).keys().coalesce(parts)
