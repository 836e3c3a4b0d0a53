"""Deal records into weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and
the shard; the record goes to the shard with the best draw. A new shard can
only win records for itself, so no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.llm.common import number_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to n-1) of a key among shards that get records in proportion to their weights.

    With u a uniform draw from (0, 1), the largest -weight / ln(u) wins with a
    chance in proportion to its weight. A null key is a key like any other.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-shard["weight"] / F.ln(uniform)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, draw))["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Shard all rows of ``docs`` by doc_id, and say where each would go with one more shard.

    ``docs`` needs doc_id and text; other columns are not read. Returns
    doc_id, size (UTF-8 bytes of the text and one; a null text has none),
    text_crc32, shard, slot (the row's place in its shard, from 0 without
    gaps) and grown_shard. Rows with equal doc_id share a shard, null included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"),
    )
    return number_within(rows, "shard", ["doc_id", "text_crc32"], "slot")
