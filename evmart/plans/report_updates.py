"""The two published reports, kept up to date, with the figures that each update changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.operators.runs import add_run, complete_runs
from evmart.plans.reports import county_model_counts, mean_range_by_name

KEYS = ["report", "state", "county", "model", "vehicle_name"]
SCHEMA = ", ".join(f"{key} string" for key in KEYS) + ", value double"


def report_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both reports as rows of a report's name, what identifies a figure, and the figure."""

    def figures(report: str, rows: DataFrame, value: str) -> DataFrame:
        keys = [F.col(key) if key in rows.columns else F.lit(None).cast("string").alias(key) for key in KEYS[1:]]
        return rows.select(F.lit(report).alias("report"), *keys, F.col(value).cast("double").alias("value"))

    counts = figures("model_count", county_model_counts(tables), "vehicle_count")
    return counts.unionByName(figures("mean_range", mean_range_by_name(tables), "average_range"))


def update_reports(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Replace both stored reports under ``root`` by those of ``tables``; return every figure that changed.

    The reports change together once both are written. Figures that only
    differ by the rounding of floating-point numbers count as equal.
    """
    runs = complete_runs(spark, root)
    before = stored_reports(spark, root) if runs else spark.createDataFrame([], SCHEMA)
    add_run(spark, root, len(runs) + 1, {"figures": report_figures(tables)})
    sides = before.withColumn("side", F.lit("before")).unionByName(stored_reports(spark, root).withColumn("side", F.lit("after")))
    # Grouping takes null as equal to null, which a join wouldn't.
    both = sides.groupBy(*KEYS).agg(*[F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"value_{side}") for side in ("before", "after")])
    a, b = F.col("value_before"), F.col("value_after")
    same = F.coalesce(F.abs(a - b) <= 1e-12 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return both.where(~same)


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports as last brought up to date."""
    latest, _ = complete_runs(spark, root)[-1]
    return spark.read.schema(SCHEMA).parquet(f"{latest}/figures")
