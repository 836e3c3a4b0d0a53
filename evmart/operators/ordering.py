"""Operators whose result depends on row order: first appearance, ordered keys, first row per key.

Row order is data here (``source_file`` then ``source_line``), never the
physical order of partitions, so every result is the same however the input
is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.session import ensure_work_dir, stored

FILE_ORDER = ("source_file", "source_line")


def first_appearance(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Distinct ``keys`` tuples with the position of their first row.

    Null is a value (grouping treats nulls as equal). The first stage groups
    by the tuple and the file with a hash aggregate on a numeric minimum,
    which collapses each map partition before anything is shuffled; the
    second stage only sees one row per tuple and file. Returns the keys plus
    ``first_file`` and ``first_line``.
    """
    file_col, line_col = order
    per_file = df.groupBy(*keys, file_col).agg(F.min(line_col).alias("_line"))
    firsts = per_file.groupBy(*keys).agg(F.min(F.struct(F.col(file_col), F.col("_line"))).alias("_first"))
    return firsts.select(*keys, F.col("_first")[file_col].alias("first_file"), F.col("_first._line").alias("first_line"))


def sequence_numbers(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Number rows 1..n in a total ``order``, without moving all rows to one task.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered locally; each partition's offset is the sum of the sizes of the
    partitions before it. Only the partition sizes (one number per partition)
    reach the driver. The ranged data is checkpointed so that both passes see
    the same partition boundaries.
    """
    spark = df.sparkSession
    ensure_work_dir(spark)
    # No fixed partition count: adaptive execution merges adjacent ranges, so a
    # small input lands in a few partitions and a large one keeps many. Merged
    # partitions are still contiguous ranges in order, which the offsets need.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = dict(tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part in sorted(sizes):
        offsets.append((part, running))
        running += sizes[part]
    # One row per partition: bounded by the partition count, not by the data.
    offset_table = F.broadcast(spark.createDataFrame(offsets, "_part int, _offset bigint"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = tagged.withColumn("_local", local).join(offset_table, "_part", "left")
    return numbered.withColumn(out_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def first_row_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """For each ``key`` value, the payload of its first row in ``order`` (file, then line).

    The first position per key is found from the key and order columns alone;
    only the rows at these positions are then compared, as several may share
    one. Ties are broken by the payload, which keeps the result deterministic.
    """
    firsts = stored(first_appearance(df, [key], order)).withColumnRenamed(key, "_key")
    first = df[key].eqNullSafe(firsts["_key"]) & (df[order[0]] == firsts["first_file"]) & (df[order[1]] == firsts["first_line"])
    rows = df.join(firsts, first, "left_semi").groupBy(key).agg(F.min(F.struct(*payload)).alias("_row"))
    return rows.select(key, *[F.col("_row")[c].alias(c) for c in payload])
