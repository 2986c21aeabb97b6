"""Corpus jobs over a data folder, which holds a Parquet file for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.llm.exact_duplicates import exact_duplicates
from eventlift.llm.fingerprints import fingerprint_report
from eventlift.llm.language_model import text_probabilities
from eventlift.llm.mixing import mixed_documents
from eventlift.llm.near_duplicates import near_duplicates
from eventlift.llm.near_vectors import near_vectors
from eventlift.llm.packing import pack_documents
from eventlift.llm.personal_data import personal_data_report
from eventlift.llm.phrases import collocations
from eventlift.llm.quality import quality_scores
from eventlift.llm.toxicity import toxicity_scores
from eventlift.llm.web_archives import archive_pages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(table(spark, folder, "documents"), with_tokens=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the corpus makes each document's text."""
    return text_probabilities(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprint_report(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the archives written for it."""
    return archive_pages(table(spark, folder, "pages")).drop("payload")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document occurs in a mix with the target weights."""
    return mixed_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document's text."""
    return exact_duplicates(table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every embedding."""
    return near_vectors(table(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language."""
    return collocations(table(spark, folder, "documents"))
