"""Prepare a corpus for training: drop poor texts and duplicates, then pack the rest into sequences.

Each stage takes (spark, docs, folder) and decides on every document that the
stage before it kept. ``run`` applies them to the folder's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.llm.common import table
from evmart.llm.exact_dedup import exact_duplicates
from evmart.llm.packing import pack_documents
from evmart.llm.quality import learn_quality
from evmart.llm.simhash import simhash_groups
from evmart.session import stored

#: Texts that score lower are rejected.
LEAST_QUALITY = 0.3


def without(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``copies`` finds among them.

    Ids may be null or repeated, so each goes through ``copies`` together with
    a stored row number, and rows are dropped by that. The number's column has
    a name that ``docs`` doesn't use.
    """
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    found = copies(rows.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    return rows.join(found.select(f"doc_id.{row}"), row, "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, learnt from the folder's labels, finds good enough."""
    model = learn_quality(docs, table(spark, folder, "labels"))
    return docs.where(model.column(F.col("text")) >= LEAST_QUALITY)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return without(docs, lambda rows: exact_duplicates(rows).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, lambda rows: simhash_groups(rows, shingle=3, distance=3).where("doc_id != component_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    return pack_documents(docs, capacity=4096)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_equal_texts),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the stored result of the one before."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
