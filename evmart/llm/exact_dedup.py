"""Find equal documents by deterministic block naming.

Texts are cut into blocks of a fixed size. Equal blocks get the same integer
name, different ones different names, since the blocks themselves are sorted
and not their hashes. Adjacent names are then paired and the pairs named the
same way, until one name is left for each document: two documents have the
same last name exactly if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.common import shuffle_partitions
from evmart.session import stored

#: Stands for the missing partner of a last block; names are never this small.
NONE = -(1 << 62)


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def integer_names(rows: DataFrame, value: str, digest: str) -> DataFrame:
    """Replace ``value`` by ``name``, an integer that equal values share and others don't.

    Values are sorted within hash buckets. Those that more rows hold than a
    task should get are at most as many as there are partitions; they are
    named first, and a broadcast table of them spares their rows the shuffle.
    ``digest`` holds a hash of ``value``; it only deals out rows.
    """
    partitions = shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(digest).agg(F.count("*").alias("_count"))
    share = max(rows.count() // partitions, 1000)
    frequent = counts.where(F.col("_count") > share).select(digest)
    named = (
        rows.join(F.broadcast(frequent), digest, "left_semi")
        .groupBy(digest, value)
        .agg(F.lit(1).alias("_one"))
        .select(value, (-F.row_number().over(Window.orderBy(value))).cast("long").alias("_frequent"))
    )
    rows = rows.join(F.broadcast(stored(named)), value, "left")
    bucket = F.pmod(F.col(digest), F.lit(16 * partitions))
    rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy(value))
    others = (
        rows.where(F.col("_frequent").isNull())
        .withColumn("_bucket", bucket)
        .withColumn("name", F.col("_bucket") * F.lit(1 << 36) + rank)
        .drop("_bucket", "_frequent")
    )
    same = rows.where(F.col("_frequent").isNotNull()).withColumnRenamed("_frequent", "name")
    return others.unionByName(same).drop(value, digest)


def text_identities(blocks: DataFrame) -> DataFrame:
    """(row, level, name) from (row, place, blocks, block, digest): equal level and name mean equal texts."""
    level, done = 0, []
    names = stored(integer_names(blocks, "block", "digest"))
    while True:
        done.append(names.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        longer = names.where("blocks > 1")
        if longer.isEmpty():
            break
        half = F.col("place") % 2
        pairs = longer.groupBy("row", F.expr("place div 2").alias("place"), F.expr("(blocks + 1) div 2").alias("blocks")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("_left"), F.max(F.when(half == 1, F.col("name"))).alias("_right")
        )
        pair = F.array("_left", F.coalesce("_right", F.lit(NONE)))
        pairs = stored(pairs.select("row", "place", "blocks", pair.alias("pair"), F.xxhash64(pair).alias("digest")))
        level, names = level + 1, stored(integer_names(pairs, "pair", "digest"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, block_size: int = 2048) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    ``docs`` needs doc_id and text; other columns are not read. A null text
    counts as empty, and empty texts equal each other. Of each group the row
    with the longest original text stays, then the one with the smallest
    doc_id. Returns a row for every row of ``docs``: doc_id, keep_id,
    group_size, kept and text_sha256 (of the text without white space).
    Rows that repeat a doc_id are rows of their own; of wholly equal rows
    one is kept.
    """
    squeezed = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        without_space(F.col("text")).alias("squeezed"),
    )
    # One pass cuts a text, however long it is; an empty one is a single empty block.
    cut = F.regexp_extract_all("squeezed", F.lit(f"(?s).{{1,{block_size}}}"), F.lit(0))
    cut = F.when(F.col("squeezed") == "", F.array(F.lit(""))).otherwise(cut)
    whole = squeezed.select("row", "doc_id", "n_chars", F.sha2(F.col("squeezed").cast("binary"), 256).alias("sha"), cut.alias("cut"))
    first = F.col("place") == 0
    blocks = stored(
        whole.withColumn("blocks", F.size("cut"))
        .select("*", F.posexplode("cut").alias("place", "block"))
        .select(
            "row", "place", "blocks", "block", F.xxhash64("block").alias("digest"),
            F.when(first, F.col("doc_id")).alias("doc_id"), F.when(first, F.col("n_chars")).alias("n_chars"), F.when(first, F.col("sha")).alias("sha"),
        )
    )
    identities = text_identities(blocks.select("row", "place", "blocks", "block", "digest"))
    rows = stored(blocks.where("place = 0").select("row", "doc_id", "n_chars", "sha").join(identities, "row"))
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id"), F.col("row"))
    groups = stored(rows.groupBy("level", "name").agg(F.min(best).alias("best"), F.count("*").alias("group_size")))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
