"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the data folder.  Its
result is written as Parquet and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlift.llm.exact_duplicates import without_exact_duplicates
from eventlift.llm.mixing import mixed_texts
from eventlift.llm.near_duplicates import without_near_duplicates
from eventlift.llm.packing import pack_documents
from eventlift.llm.quality import fit_quality, good_documents
from eventlift.llm.queries import table
from eventlift.sources.storage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Share of the tokens that the mix keeps; what goes comes from the branches furthest above their target.
MIXED_SHARE = 0.9


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble bad text, as labelled documents show it."""
    return good_documents(docs, fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring text lengths, languages and sources nearer to their target weights; no document repeats."""
    return mixed_texts(docs, budget_share=MIXED_SHARE, epochs=1)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, a row with its tokens for each piece of a document."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
