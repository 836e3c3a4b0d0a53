"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

A source's documents are laid end to end and cut into blocks. Its target says
how many slots of the mix it fills. Every slot draws an output shard, which
makes the source counts of a shard multinomial around the targets while each
source keeps its exact number of slots. Slot j takes the block that a
pseudorandom permutation of the source's blocks names for j; once all blocks
are used, a new permutation begins, so no block is taken twice before all are
taken once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.common import shuffle_partitions
from evmart.session import stored

#: Documents of a source are dealt into so many runs by a hash, so that no task orders a whole source.
RUNS = 4096
#: Slots that one row is expanded to at a time.
STRETCH = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def numbered_in_order(values: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: each row's place in ascending order of ``column``, from 0, null last."""
    order = F.asc_nulls_last(column)
    ranged = stored(values.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over a row for each range
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    starts = starts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranged.withColumn("_place", place).join(starts, "_range").withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_range", "_place", "_start")


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: the words that each source gives to a mix of ``total`` times all words.

    ``sources`` has source_size and weight. Shares follow the weights, but a
    source gives at most ``most`` times its size; what it can't give is shared
    anew among the others until none is above.
    """
    limit = F.col("source_size") * most
    words, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share = total * words / weights if weights else 0.0  # words for each unit of weight
    while True:
        full = limit <= F.lit(share) * F.col("weight")
        given, left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total * words - (given or 0.0)) / left if left else share
        if new <= share:
            return sources.withColumn("target", F.least(limit, F.lit(share) * F.col("weight")))
        share = new


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of the numbers below ``size`` sends ``index``.

    Rows and columns of a square that just holds ``size`` numbers are shifted
    in turn by a hash of the other (a Feistel network), which permutes the
    square. A number that lands beyond ``size`` is sent on until it is below;
    that takes no more steps than there are numbers beyond.
    """
    side = F.ceil(F.sqrt(size)).cast("long")

    def shift(at: Column, turn: Column) -> Column:
        row, column = F.floor(at / side).cast("long"), at % side
        moved_row = F.pmod(row + F.xxhash64(key, turn, column) % side, side)
        moved_column = F.pmod(column + F.xxhash64(key, turn, row) % side, side)
        return F.when(turn % 2 == 0, moved_row * side + column).otherwise(row * side + moved_column)

    def send(at: Column) -> Column:
        return F.aggregate(F.array(*[F.lit(turn) for turn in range(4)]), at, shift)

    first = send(index)
    beyond = F.sequence(F.lit(1).cast("long"), F.greatest(side * side - size, F.lit(1).cast("long")))
    return F.when(first < size, first).otherwise(F.aggregate(beyond, first, lambda at, _: F.when(at < size, at).otherwise(send(at))))


@dataclass
class Mix:
    """Documents with what their sources give, and the pieces of documents that lie in the mix."""

    documents: DataFrame  # doc_id, source_number, position (words of the source before it), size, source_size, target
    pieces: DataFrame  # shard, source_number, slot, position, doc_id, start (word of the document), length

    def taken(self) -> DataFrame:
        """``documents`` with the number of words that the mix takes of each, repeats counted."""
        key = ["source_number", "position"]
        taken = self.pieces.groupBy(*key).agg(F.sum("length").alias("_taken"))
        words = F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long")
        return self.documents.join(taken, key, "left").withColumn("taken", words).drop("_taken")


def mix_sources(
    docs: DataFrame, weights: Sequence[float], total: float = 1.5, most: float = 2.0, block_words: int = 64, shard_blocks: int = 16_384
) -> Mix:
    """Mix the words of ``docs`` so that sources come in proportion to their weights.

    ``docs`` needs doc_id, text and source; other columns are not read. Sources
    get ``weights`` in the order of their names, over and over, a null source
    last. A mix has ``total`` times the words of all documents, and no source
    or document gives more than ``most`` times its own. Null, empty and blank
    texts have no words and lie in no piece. Repeated rows are documents of
    their own. An empty table gives an empty mix. A very long text is many
    blocks like any other. The same rows always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")))
    sources = numbered_in_order(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source", "source_number")
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.col("source_number") % len(weights)).cast("int")]
    sources = source_targets(stored(sources.withColumn("weight", turn)), total, most)
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long")
    sources = stored(sources.withColumns({"blocks": blocks, "slots": slots}))

    named = sources.select(F.col("source").alias("_source"), "source_number", "source_size", "target")
    documents = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    documents = documents.withColumn("_run", F.pmod(F.xxhash64("doc_id", "size"), F.lit(RUNS)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = documents.groupBy("source_number", "_run").agg(F.sum("size").alias("_words"))
    runs = runs.withColumn("_start", F.sum("_words").over(before.partitionBy("source_number").orderBy("_run"))).drop("_words")
    inside = F.sum("size").over(before.partitionBy("source_number", "_run").orderBy("doc_id", "size"))
    documents = documents.withColumn("_inside", inside).join(runs, ["source_number", "_run"])
    position = F.coalesce("_start", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    documents = stored(documents.withColumn("position", position).drop("_run", "_start", "_inside"))

    end = F.col("position") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("position") / block_words), F.floor((end - 1) / block_words)))
    cut = documents.where("size > 0").select("source_number", "position", "doc_id", "size", block.alias("block"))
    begin = F.greatest(F.col("block") * block_words, "position")
    length = F.least((F.col("block") + 1) * block_words, end) - begin
    # Both sides of the last join are stored, so that Spark knows their true sizes when it plans it.
    cut = cut.select("source_number", "block", "position", "doc_id", (begin - F.col("position")).alias("start"), length.alias("length"))
    cut = stored(cut)

    shards = max(1, -(-(sources.agg(F.sum("slots")).first()[0] or 0) // shard_blocks))
    stretch = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / STRETCH)))
    filled = sources.where("slots > 0").select("source_number", "blocks", "slots", stretch.alias("stretch"))
    filled = filled.repartition(shuffle_partitions(docs.sparkSession), "source_number", "stretch")
    slot = F.explode(F.sequence(F.col("stretch") * STRETCH, F.least((F.col("stretch") + 1) * STRETCH, "slots") - 1))
    filled = filled.select("source_number", "blocks", slot.alias("slot"))
    taken = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64("source_number", F.floor(F.col("slot") / F.col("blocks"))))
    shard = F.pmod(F.xxhash64("source_number", "slot", F.lit("shard")), F.lit(shards))
    drawn = stored(filled.select("source_number", "slot", shard.alias("shard"), taken.alias("block")))
    return Mix(documents, drawn.join(cut, ["source_number", "block"]).drop("block"))
