"""Helpers the operations share: numbering within large groups, slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place within its ``group``, from 0 without gaps.

    A group may hold any share of the rows. Each is dealt by a hash of
    ``order`` into as many buckets as there are shuffle partitions; rows are
    numbered within a bucket, and the buckets' counts give where each begins.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(rows.sparkSession)))
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_count"))
        .select(group, "_bucket", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_inside", inside)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_start")
    )


def remainder_of_key(key: Column, divisor: int) -> Column:
    """CRC-32 of a key written as text, modulo ``divisor``: a stable way to set rows apart."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``most_bytes`` of text, or a single longer row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = size = 0
        for i, length in enumerate(lengths):
            if i > start and size + length > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)
