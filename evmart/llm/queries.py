"""The operations applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.llm.byte_bpe import decode_ids, encode_texts
from evmart.llm.common import remainder_of_key, table
from evmart.llm.exact_dedup import exact_duplicates
from evmart.llm.language_model import score_texts
from evmart.llm.mixing import mix_sources
from evmart.llm.packing import pack_documents
from evmart.llm.page_text import main_text
from evmart.llm.quality import learn_quality
from evmart.llm.ranked_search import rank_documents
from evmart.llm.sharding import shard_records
from evmart.llm.simhash import simhash_groups
from evmart.llm.vector_dedup import vector_links
from evmart.llm.warc import archived_pages, write_archives
from evmart.session import work_path

SHARDS = 16


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; a checksum stands for each piece's ids."""
    pieces = pack_documents(table(spark, folder, "documents"), capacity=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal weight, and the shard of each if there were 17."""
    rows = shard_records(table(spark, folder, "documents"), [1.0] * SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and which one of each group stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that the ids decode to."""
    coded = decode_ids(encode_texts(table(spark, folder, "documents")))
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    groups = simhash_groups(table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages and its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for all documents, learnt without the fifth of them that is held out."""
    docs, held_out = table(spark, folder, "documents"), remainder_of_key(F.col("doc_id"), 5) == 0
    model = learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives in the work folder and read back."""
    pages, path = table(spark, folder, "pages"), work_path(spark, "archives", uuid.uuid4().hex)
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return archived_pages(spark, path).withColumns({name: F.col(name).cast(kind) for name in ("page_id", "refers_to")})


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of at least 0.95: how many each links with, and its group."""
    links = vector_links(table(spark, folder, "embeddings"), threshold=0.95)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of those that aren't held out, about six in seven."""
    docs = table(spark, folder, "documents")
    return score_texts(docs.withColumn("held_out", remainder_of_key(F.col("doc_id"), 7) == 2))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are most like each benchmark item by the terms they share."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources are weighted 3, 1, 2 in turn."""
    taken = mix_sources(table(spark, folder, "documents"), [3, 1, 2], total=1.5, most=2.0).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken")
