"""Registration extract readers.

The extract arrives as numbered chunk files; a line's position (file name,
then line number) is part of the data, because dimension keys are numbered in
order of first appearance and a later line of a vehicle replaces an earlier
one. Both readers therefore return ``source_file`` and ``source_line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmart.schema import REGISTRATION_COLUMNS, REGISTRATION_CSV_HEADERS, REGISTRATIONS_SCHEMA
from evmart.session import stored

# Texts that stand for a missing value, besides an empty field.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Read registration lines: a Parquet table if ``path`` ends in .parquet, else the extract's CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(REGISTRATIONS_SCHEMA).parquet(path)
    return read_registration_csv(spark, path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, position, record) of CSV files: each record's text and its place, the header being 1.

    Files are read in splits, however large they are. A line break within
    quotes doesn't end a record, and whether a line begins within quotes
    depends on all quotes before it: these are counted per split first.

    In most splits every line is a record, and its place follows from the
    split's first line. Only the lines of other splits are sorted.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    split = ["source_file", "_split"]
    lines = stored(
        text.select(
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_line"),
            F.regexp_replace("value", r"\r$", "").alias("record"),
            F.regexp_count("value", F.lit('"')).alias("_quotes"),
        )
    )
    even = (F.col("_quotes") % 2 == 0) & (F.col("record") != "")
    totals = stored(
        lines.groupBy(*split).agg(
            F.min("_line").alias("_first"), F.count("*").alias("_lines"), F.sum("_quotes").alias("_all_quotes"), F.min(even).alias("_even")
        )
    )
    earlier = Window.partitionBy(*split).orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)
    uneven = lines.join(totals.where("NOT _even").select(*split), split, "left_semi")
    uneven = uneven.withColumn("_quotes_before", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)))

    def begins(quotes_before_split: Column) -> Column:
        return ((F.col("_quotes_before") + quotes_before_split) % 2 == 0) & (F.col("record") != "")

    begun = uneven.groupBy(*split).agg(*[F.count_if(begins(F.lit(odd))).alias(f"_begun_{odd}") for odd in (0, 1)])
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = totals.join(begun, split, "left").withColumn("_odd", F.coalesce(F.sum("_all_quotes").over(before), F.lit(0)) % 2)
    # All lines of an even split begin a record, or none does, if the split begins within quotes.
    records = F.when(F.col("_odd") == 0, F.coalesce("_begun_0", "_lines")).otherwise(F.coalesce("_begun_1", F.lit(0)))
    splits = stored(
        splits.select(*split, "_first", "_odd", (F.col("_even") & (F.col("_odd") == 0)).alias("_plain"), F.coalesce(F.sum(records).over(before), F.lit(0)).alias("_records_before"))
    )
    plain = lines.join(splits.where("_plain"), split).select(
        "source_file", (F.col("_records_before") + F.col("_line") - F.col("_first") + 1).alias("position"), "record"
    )

    within = Window.partitionBy(*split).orderBy("_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (F.col("_quotes_before") + F.col("_odd")) % 2 == 1
    others = lines.join(splits.where("NOT _plain"), split).withColumn("_quotes_before", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)))
    numbered = (
        others.withColumn("position", F.col("_records_before") + F.count_if(begins(F.col("_odd"))).over(within))
        .withColumn("_inside", inside)
        .where(F.col("_inside") | (F.col("record") != ""))
    )
    whole = ~F.col("_inside") & (F.col("_quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("_split", "_line", "record")))
    joined = numbered.where(~whole).groupBy("source_file", "position").agg(F.array_join(parts["record"], "\n").alias("record"))
    return plain.unionByName(numbered.where(whole).select("source_file", "position", "record")).unionByName(joined)


def read_registration_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw CSV files of the extract; columns are found by each file's header, in any order.

    ``source_line`` is a record's position in its file, the header being 1.
    Empty fields and ``MISSING_TOKENS`` are null. A file without one of the
    columns stops the job, as does a number that isn't one.
    """
    records = csv_records(spark, path)
    headers = stored(records.where("position = 1").select("source_file", F.regexp_replace("record", "^\ufeff", "").alias("header")))
    width = (headers.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0] or 0) + 1
    names = [f"c{i}" for i in range(width)]
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "maxColumns": str(width + 1)}
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

    def fields(record: str) -> Column:
        row = F.from_csv(record, ", ".join(f"{name} string" for name in names), options)
        return F.array(*[row[name] for name in names])

    wanted = F.array(*[F.lit(header) for header in REGISTRATION_CSV_HEADERS])
    missing = F.array_except(wanted, "header")
    headers = headers.withColumn("header", fields("header")).select(
        "source_file",
        F.when(F.size(missing) == 0, F.col("header"))
        .otherwise(F.raise_error(F.concat(F.col("source_file"), F.lit(" lacks columns: "), F.array_join(missing, ", "))))
        .alias("header"),
    )
    rows = records.where("position > 1").withColumn("fields", fields("record")).join(headers, "source_file")
    columns = [F.col("source_file"), F.col("position").cast("long").alias("source_line")]
    for header, name in REGISTRATION_CSV_HEADERS.items():
        text = F.get("fields", F.array_position("header", F.lit(header)).cast("int") - 1)
        text = F.when((text != "") & ~text.isin(MISSING_TOKENS), text)
        kind = REGISTRATIONS_SCHEMA[name].dataType
        if kind.simpleString() in ("bigint", "int"):
            text = text.cast("decimal(38,6)")  # spreadsheet tools may have written "98101.0"
        columns.append(text.cast(kind).alias(name))
    # As columns, the lines take a fraction of their text's room, and no later step takes them apart again.
    return stored(rows.select(*columns).select(*REGISTRATION_COLUMNS))
