"""Predicting the electric range of vehicle types whose range was never researched.

The model is a back-off of registration-weighted group means, computed from
one aggregate of the fact table per vehicle type: the mean positive range of the
same (make, model, ev_type) across model years, else of (make, ev_type),
else of ev_type, else of all labelled rows. Same-model siblings from other
years are the closest evidence a type has; coarser groups only fill in
where no sibling has a known range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.session import stored

LEVELS = [["make", "model", "ev_type"], ["make", "ev_type"], ["ev_type"], []]


def range_per_type(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Vehicle types of the fact table with the number of known ranges and their sum."""
    known = F.col("electric_range") > 0
    sums = tables["vehicles"].groupBy("vehicle_type_id").agg(
        F.count_if(known).alias("labels"), F.coalesce(F.sum(F.when(known, F.col("electric_range"))).cast("double"), F.lit(0.0)).alias("range")
    )
    return stored(sums.join(tables["vehicle_types"], "vehicle_type_id"))


def with_predictions(types: DataFrame) -> DataFrame:
    """Add ``predicted_range`` to every type: the mean of the finest level that has a known range, or 0.

    There is one row per vehicle type, which one task can hold.
    """
    means = []
    for keys in LEVELS:
        group = Window.partitionBy(*keys)
        means.append(F.try_divide(F.sum("range").over(group), F.sum("labels").over(group)))
    return types.withColumn("predicted_range", F.coalesce(*means, F.lit(0.0)))


def impute_missing_range(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Vehicle types used by the fact table with no positive-range row, with a predicted range."""
    return with_predictions(range_per_type(tables)).where("labels = 0").select("vehicle_type_id", "predicted_range")
