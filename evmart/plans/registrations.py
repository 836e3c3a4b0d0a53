"""Analyses of the registration lines themselves (raw or cleaned), before the warehouse.

The raw extract repeats lines (a line read twice), repeats vehicles at later
positions, and corrects some vehicles on later lines; these jobs measure and
resolve that, and summarise the lines by place.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from evmart.plans.cleaning import remove_repeated_lines
from evmart.schema import REGISTRATION_COLUMNS
from evmart.session import stored

ID = "dol_vehicle_id"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, source_line): copies of a line read twice are identical."""
    return remove_repeated_lines(raw)


def repeated_vehicle_ids(raw: DataFrame) -> DataFrame:
    """Vehicle IDs found on two or more lines, how many contents they have, and their first line.

    IDs that occur more than once are found from the ID alone, which needs the least memory for each. Positions
    and contents are then compared for these few only.
    """
    several = stored(raw.groupBy(ID).agg(F.count("*").alias("_rows")).where("_rows > 1").select(ID))
    positions = raw.join(several, ID, "left_semi").select(ID, "source_file", "source_line").distinct()
    repeated = stored(
        positions.groupBy(ID)
        .agg(F.count("*").alias("lines"), F.min(F.struct("source_file", "source_line")).alias("_first"))
        .where(F.col("lines") >= 2)
    )
    # Nulls inside the content compare equal.
    content = F.struct(*[F.col(c) for c in REGISTRATION_COLUMNS if c not in (ID, "source_file", "source_line")])
    contents = raw.join(repeated.select(ID), ID, "left_semi").groupBy(ID).agg(F.count_distinct(content).alias("distinct_contents"))
    return repeated.join(contents, ID).select(
        ID,
        "lines",
        "distinct_contents",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.source_line").alias("first_line"),
    )


def latest_line_per_vehicle(lines: DataFrame) -> DataFrame:
    """For each vehicle ID, its last line in file order, with all columns of ``lines``.

    Most vehicles have one line, which passes through; only the lines of the
    others are compared. The result is the same however lines are split:
    merging a table with new lines, files one at a time or all at once, or a
    line twice, gives one table.
    """
    several = stored(lines.groupBy(ID).agg(F.count("*").alias("_lines")).where("_lines > 1").select(F.col(ID).alias("_several")))
    repeated = lines[ID].eqNullSafe(several["_several"])
    others = [c for c in lines.columns if c not in (ID, "source_file", "source_line")]
    latest = lines.join(several, repeated, "left_semi").groupBy(ID).agg(F.max(F.struct("source_file", "source_line", *others)).alias("_row"))
    once = lines.join(several, repeated, "left_anti")
    return latest.select(ID, "_row.*").unionByName(once)


def county_fleet_changes(previous: DataFrame, present: DataFrame) -> DataFrame:
    """Vehicles added, gone and moved per (state, county) between two extracts.

    Each vehicle counts at its latest line's state and county as written;
    vehicles are counted per pair of places before places are taken apart.
    """

    def places(raw: DataFrame, name: str) -> DataFrame:
        latest = latest_line_per_vehicle(raw.select(ID, "source_file", "source_line", "state", "county"))
        return latest.select(ID, F.struct("state", "county").alias(name))

    flows = places(previous, "origin").join(places(present, "place"), ID, "full").groupBy("origin", "place").agg(F.count("*").alias("n"))
    stayed = F.col("origin").eqNullSafe(F.col("place"))

    def counted(where: str, **counts: Column) -> DataFrame:
        names = ["vehicles_before", "added", "moved_in", "moved_out", "gone", "vehicles_after"]
        values = [F.when(counts[c], F.col("n")).otherwise(0).alias(c) if c in counts else F.lit(0).alias(c) for c in names]
        return flows.where(F.col(where).isNotNull()).select(f"{where}.state", f"{where}.county", *values)

    new, lost, always = F.col("origin").isNull(), F.col("place").isNull(), F.lit(True)
    left = counted("origin", vehicles_before=always, moved_out=~lost & ~stayed, gone=lost)
    came = counted("place", vehicles_after=always, moved_in=~new & ~stayed, added=new)
    both = left.unionByName(came)
    return both.groupBy("state", "county").agg(*[F.sum(c).cast("long").alias(c) for c in both.columns[2:]])


def repair_vehicle_names(raw: DataFrame) -> DataFrame:
    """Lines whose make or model isn't the one that most lines with their VIN pattern have, and that one.

    The pattern is the first eight characters of the VIN, which stand for
    one model. Pairs without a model can't be right; ties go to the smallest.
    """
    names = distinct_lines(raw.select("source_file", "source_line", "vin_1_10", "make", "model"))
    lines = names.where(F.char_length("vin_1_10") >= 8).withColumn("pattern", F.substring("vin_1_10", 1, 8))
    counts = lines.where("model IS NOT NULL").groupBy("pattern", "make", "model").agg(F.count("*").alias("n"))
    right = counts.groupBy("pattern").agg(F.min(F.struct(-F.col("n"), "make", "model")).alias("_best"))
    right = right.select("pattern", F.col("_best.make").alias("right_make"), F.col("_best.model").alias("right_model"))
    same = F.col("make").eqNullSafe(F.col("right_make")) & F.col("model").eqNullSafe(F.col("right_model"))
    return lines.join(right, "pattern").where(~same).select("source_file", "source_line", "make", "model", "right_make", "right_model")


def release_anonymous_counts(clean: DataFrame, k: int = 5) -> DataFrame:
    """Vehicle counts by place and model in which no group has fewer than ``k`` vehicles.

    Groups too small for their ZIP code are counted by county, then by
    state; what is still too small is one row of level 'none'.
    """
    vehicle = ["model_year", "make", "model"]
    latest = latest_line_per_vehicle(clean.select(ID, "source_file", "source_line", "postal_code", "state", "county", *vehicle))
    counts = latest.groupBy("postal_code", "state", "county", *vehicle).agg(F.count("*").alias("n"))
    levels = {"zip": ["postal_code"], "county": ["state", "county"], "state": ["state"]}
    level = F.lit(None).cast("string")
    counts = counts.withColumn("level", level)
    for name, place in levels.items():
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*place, *vehicle))
        counts = counts.withColumn("_left", left)
        counts = counts.withColumn("level", F.when(F.col("level").isNull() & (F.col("_left") >= k), name).otherwise(F.col("level")))
    counts = counts.withColumn("level", F.coalesce("level", F.lit("none")))
    shown = {c: [name for name, place in levels.items() if c in place] for c in ("postal_code", "state", "county")}
    shown |= {c: list(levels) for c in vehicle}
    keys = [F.when(F.col("level").isin(where), F.col(c)).alias(c) for c, where in shown.items()]
    return counts.select("level", *keys, "n").groupBy("level", *shown).agg(F.sum("n").alias("vehicle_count"))


def city_registrations(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state", "city").agg(
        F.count("*").alias("vehicle_count"), F.count_distinct("postal_code").alias("zip_codes")
    )


def tract_registrations(clean: DataFrame) -> DataFrame:
    """Rows and distinct (make, model) pairs per tract; a pair with a null part still counts."""
    return clean.groupBy("census_tract_2020").agg(
        F.count("*").alias("vehicle_count"), F.count_distinct(F.struct("make", "model")).alias("distinct_models")
    )


# ------------------------------------------------------------------ sketches and samples


def approx_distinct_vehicles_by_county(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle IDs per (state, county); mergeable per partition."""
    return raw.groupBy("state", "county").agg(
        F.approx_count_distinct("dol_vehicle_id", rsd=relative_sd).cast("double").alias("approx_vehicles")
    )


def approx_range_quantiles_by_make(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of positive ranges per make from a mergeable quantile summary."""
    rows = clean.where(F.col("electric_range") > 0)
    agg = rows.groupBy("make").agg(
        F.count("*").alias("vehicles"),
        F.percentile_approx(F.col("electric_range").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("make", "vehicles", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_models(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter (make, model) pairs: those holding at least ``min_share`` of all rows.

    The pair counts are exact: a grouped count combines map-side down to one
    row per pair and partition, so a sketch would save nothing; the exact
    count is within any error bound a sketch could promise.
    """
    total = raw.count()
    counts = raw.groupBy("make", "model").agg(F.count("*").alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= F.lit(total * min_share))


def sample_registrations_by_county(clean: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Stratified sample: each line kept with probability ``fraction``; every stratum keeps one.

    The draw is a hash of (seed, file, line), so it is the same however the
    data is partitioned or recomputed. The line with the smallest draw of
    each stratum is always kept; strata minima come from a grouped aggregate
    (one small row per stratum), not from a window over a hot stratum.
    """
    draw = (F.abs(F.xxhash64(F.lit(seed), "source_file", "source_line")) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    drawn = clean.select("source_file", "source_line", "dol_vehicle_id", "state", "county", draw.alias("_u"))
    minima = drawn.groupBy("state", "county").agg(F.min(F.struct("_u", "source_file", "source_line")).alias("_m"))
    keepers = stored(minima.select(F.col("_m.source_file").alias("_kf"), F.col("_m.source_line").alias("_kl"), F.lit(True).alias("_forced")))
    joined = drawn.join(
        keepers,
        (drawn["source_file"] == F.col("_kf")) & (drawn["source_line"] == F.col("_kl")),
        "left",
    )
    kept = joined.where((F.col("_u") < fraction) | F.col("_forced").isNotNull())
    return kept.select("source_file", "source_line", "dol_vehicle_id", "state", "county")


# ------------------------------------------------------------------ county label audit


def _normalised_label_udf():
    """Unicode NFC, blanks trimmed and case folded: the form a lenient match would compare.

    Built inside a function so the UDF is shipped to workers by value and
    needs nothing but the standard library there.
    """

    def normalise(s: pd.Series) -> pd.Series:
        return s.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().casefold())

    return pandas_udf(normalise, T.StringType())


normalised_label = _normalised_label_udf()


def county_label_mismatches(clean: DataFrame, income: DataFrame) -> DataFrame:
    """(county, state) pairs with no exact income match, and the near match normalised text finds.

    Registrations are first reduced to one row per distinct pair with its
    count; the Python normalisation then runs on those few pairs only.
    """
    pairs = (
        clean.where(F.col("county").isNotNull() & F.col("state").isNotNull())
        .groupBy("county", "state")
        .agg(F.count("*").alias("row_count"))
    )
    exact = income.select("county", "state").where(F.col("county").isNotNull() & F.col("state").isNotNull()).distinct()
    unmatched = pairs.join(exact, ["county", "state"], "left_anti")
    keyed = unmatched.withColumn("_nc", normalised_label("county")).withColumn("_ns", normalised_label("state"))
    candidates = (
        income.where(F.col("county").isNotNull() & F.col("state").isNotNull())
        .select(
            F.col("county").alias("near_county"),
            normalised_label("county").alias("_nc"),
            normalised_label("state").alias("_ns"),
        )
        .groupBy("_nc", "_ns")
        .agg(F.min("near_county").alias("near_county"))
    )
    joined = keyed.join(candidates, ["_nc", "_ns"], "left")
    return joined.select("county", "state", "row_count", "near_county")
