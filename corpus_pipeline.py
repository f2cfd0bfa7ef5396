"""A training corpus from raw documents, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm.mixture import mixed_documents
from monthwise.llm.packing import sequences
from monthwise.llm.quality import good_documents
from monthwise.llm.secret_scan import masked_documents
from monthwise.llm.simhash import one_of_each
from monthwise.llm.storage import stored
from monthwise.runtime import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets; all documents stay."""
    return masked_documents(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out words so that sources reach their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the texts into training sequences."""
    return sequences(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table of documents; returns the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
