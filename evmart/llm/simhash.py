"""Group near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints that differ in few bits have a common neighbour half way:
every fingerprint emits all variants within half the distance, and those that
emit the same variant are linked. No pair of fingerprints is made or compared
for this, however large a group of near copies is.

With an odd distance one bit is left over. One half of each such pair then
differs in no more than half the distance, so fingerprints are also brought
together by either half with that many bits blanked out, and compared in full.
Only pairs that aren't yet connected need this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.common import text_slices
from evmart.operators.graph import connected_components
from evmart.session import stored

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()  # of bytes, these two know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the 64 bits are a signed integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [fingerprint(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def _masks(width: int, least: int, most: int) -> list[int]:
    """All numbers of ``width`` bits with ``least`` to ``most`` bits set, as signed 64-bit integers."""
    sums = (sum(1 << i for i in chosen) for n in range(least, most + 1) for chosen in combinations(range(width), n))
    return [x - (1 << 64) if x >> 63 else x for x in sums]


def shared_halves(found: DataFrame, half: int) -> DataFrame:
    """Members of every key that more than one component shares: key, fingerprint, component, and the key's ``_largest`` component.

    A key is either half of a fingerprint with ``half`` bits blanked out.
    """
    blanks = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(m).alias("m")) for i, m in enumerate(_masks(32, half, half))])

    def key(part: int) -> Column:
        """Half a word with some bits blanked out, and above it which half and which bits."""
        value = F.shiftrightunsigned("fingerprint", 32 * part).bitwiseAND(F.lit((1 << 32) - 1))
        return F.transform(blanks, lambda b: F.shiftleft(2 * b["i"] + part, 32).bitwiseOR(value.bitwiseAND(F.bitwise_not(b["m"].cast("long")))))

    keyed = found.select("fingerprint", "component", F.explode(F.concat(key(0), key(1))).alias("key"))
    sizes = keyed.groupBy("key", "component").agg(F.count("*").alias("_size"))
    shared = sizes.groupBy("key").agg(F.max(F.struct("_size", "component"))["component"].alias("_largest"), F.count("*").alias("_components"))
    # Spark takes the keys to be as few as the fingerprints, and would gather them all on the driver for a broadcast.
    return keyed.hint("merge").join(shared.where("_components > 1").drop("_components"), "key")


def fingerprint_components(distinct: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, component) for distinct fingerprints that differ in at most ``distance`` bits, through any chain."""
    half = distance // 2
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(64, 0, half)])
    variants = distinct.select("fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    least = F.min("fingerprint").over(Window.partitionBy("variant"))
    near = connected_components(variants.withColumn("least", least).where("fingerprint != least"), "fingerprint", "least")
    found = stored(
        distinct.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    )
    if distance % 2 == 0:
        return found
    # Only keys that more than one component shares matter. There, the members of the component that has
    # most are not compared with each other: all others, the strangers, are compared with everyone.
    apart = stored(shared_halves(found, half))
    strangers = apart.where("component != _largest").select("key", F.col("fingerprint").alias("_fingerprint"), F.col("component").alias("_component"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_fingerprint"))) <= distance
    pairs = apart.join(strangers, "key").where((F.col("component") != F.col("_component")) & close).select("component", "_component")
    joined = connected_components(pairs, "component", "_component").select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    return found.join(joined, "component", "left").select("fingerprint", F.coalesce("_joined", "component").alias("component"))


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    ``docs`` needs doc_id and text; other columns are not read. ASCII letters
    are lower-cased. A text shorter than ``shingle`` words is one shingle;
    null, empty and blank texts have fingerprint 0, which links like any other.

    Returns doc_id, fingerprint (a signed 64-bit integer) and component_id,
    the smallest doc_id of the group; one row for every row of ``docs``.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = stored(fingerprint_components(distinct.select("fingerprint"), distance).join(distinct, "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(groups.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
