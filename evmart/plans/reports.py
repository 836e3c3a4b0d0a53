"""Reports over the warehouse tables.

Every report joins the fact table to dimensions (broadcast after a size
check, so the fact rows are never shuffled for a join), then aggregates with
a map-side partial aggregate. Skewed groups (one county holds about a third
of all vehicles) therefore cost one small pre-aggregated row per partition.
Windows only run over already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import vehicle_label

Tables = Mapping[str, DataFrame]

DEFAULT_MODEL = "CYBERTRUCK"
DEFAULT_STATE = "WA"
DEFAULT_OTHER_STATE = "OR"
BEV_MARK = "(BEV)"
PHEV_MARK = "(PHEV)"


# ------------------------------------------------------------------ building blocks


def fact_with_types(t: Tables) -> DataFrame:
    types = t["vehicle_types"]
    return t["vehicles"].join(types, "vehicle_type_id", "inner")


def fact_with_location_and_types(t: Tables) -> DataFrame:
    """Fact rows with their ZIP code's location row and their vehicle type.

    County and state come from the ZIP code's location row, not from the
    vehicle's own FIPS code: reports count a vehicle where its ZIP resolves.
    """
    loc = t["location_info"].drop("fips_code")
    return fact_with_types(t).join(loc, "postal_code", "inner")


def _is_bev(c: str = "ev_type"):
    return F.coalesce(F.col(c).contains(BEV_MARK), F.lit(False))


def _is_phev(c: str = "ev_type"):
    return F.coalesce(F.col(c).contains(PHEV_MARK), F.lit(False))


def _mean(c: str):
    """Exact sum divided by the count, as double."""
    return (F.sum(c).cast("double") / F.count(c)).alias(f"mean_{c}")


# ------------------------------------------------------------------ model reports


def model_registrations(t: Tables, model: str = DEFAULT_MODEL, state: str = DEFAULT_STATE) -> DataFrame:
    """Each registered vehicle of ``model`` in ``state``, with its ZIP code's county."""
    rows = fact_with_location_and_types(t).where((F.col("model") == model) & (F.col("state") == state))
    return rows.select("county", "model")


def model_count_by_county(t: Tables, model: str = DEFAULT_MODEL, state: str = DEFAULT_STATE) -> DataFrame:
    """Vehicles of ``model`` in ``state`` per county, highest first (ties by county)."""
    counts = model_registrations(t, model, state).groupBy("county").agg(F.count("*").alias("vehicle_count"))
    return counts.orderBy(F.desc("vehicle_count"), F.asc_nulls_last("county"))


def model_count_top(t: Tables, model: str = DEFAULT_MODEL, state: str = DEFAULT_STATE, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``model_count_by_county`` (a top-n, not a full sort)."""
    return model_count_by_county(t, model, state).limit(n)


def vehicles_with_range(t: Tables) -> DataFrame:
    """Fact rows with a positive electric range, with year, make and model (all states)."""
    rows = fact_with_types(t).where(F.col("electric_range") > 0)
    return rows.select("vehicle_type_id", "electric_range", "model_year", "make", "model")


def mean_range_by_name(t: Tables) -> DataFrame:
    """The mean positive range of every vehicle label; each registration weighs once."""
    labelled = vehicles_with_range(t).withColumn("vehicle_name", vehicle_label("model_year", "make", "model"))
    return labelled.groupBy("vehicle_name").agg(
        (F.sum("electric_range").cast("double") / F.count("electric_range")).alias("average_range")
    )


def top_range_models(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` vehicle labels with the highest mean range."""
    return mean_range_by_name(t).orderBy(F.desc("average_range"), F.asc("vehicle_name")).limit(k)


def types_by_make(t: Tables, make: str = "FORD") -> DataFrame:
    return t["vehicle_types"].where(F.col("make") == make)


def models_by_make(t: Tables, make: str = "TESLA") -> DataFrame:
    return t["vehicle_types"].where(F.col("make") == make).select("model_year", "make", "model").distinct()


def county_model_counts(t: Tables) -> DataFrame:
    """Vehicles per (state, county, model) through the ZIP code's county, all models at once."""
    return fact_with_location_and_types(t).groupBy("state", "county", "model").agg(F.count("*").alias("vehicle_count"))


# ------------------------------------------------------------------ shares and rankings


def ev_type_share_by_county(t: Tables) -> DataFrame:
    rows = fact_with_location_and_types(t)
    agg = rows.groupBy("state", "county").agg(
        F.count("*").alias("_n"),
        F.count_if(_is_bev()).alias("bev_count"),
        F.count_if(_is_phev()).alias("phev_count"),
    )
    return agg.select(
        "state",
        "county",
        "bev_count",
        "phev_count",
        (F.col("_n") - F.col("bev_count") - F.col("phev_count")).alias("other_count"),
        (F.col("bev_count").cast("double") / F.col("_n")).alias("bev_share"),
    )


def registrations_rollup(t: Tables) -> DataFrame:
    """Counts by (state, county), per state, and in total; ``level`` tells them apart."""
    loc = t["location_info"].select("postal_code", "state", "county")
    rows = t["vehicles"].join(loc, "postal_code", "inner")
    rolled = rows.rollup("state", "county").agg(F.count("*").alias("vehicle_count"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select("state", "county", level.cast("int").alias("level"), "vehicle_count")


def make_type_cube(t: Tables) -> DataFrame:
    """Counts for every grouping of (make, ev_type); ``grouping`` 0 both, 1 make, 2 type, 3 none."""
    cubed = fact_with_types(t).cube("make", "ev_type").agg(
        F.count("*").alias("vehicle_count"), F.grouping_id().alias("grouping")
    )
    return cubed.select("make", "ev_type", F.col("grouping").cast("int").alias("grouping"), "vehicle_count")


def model_year_running_total(t: Tables) -> DataFrame:
    """Vehicles per model year and the running total in ascending text order.

    The window runs over one row per model year (a few dozen rows), after the
    fact rows were aggregated.
    """
    per_year = fact_with_types(t).groupBy("model_year").agg(F.count("*").alias("vehicle_count"))
    w = Window.orderBy(F.asc_nulls_first("model_year")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("model_year", "vehicle_count", F.sum("vehicle_count").over(w).alias("running_total"))


def top_makes_per_county(t: Tables, n: int = 3) -> DataFrame:
    counts = fact_with_location_and_types(t).groupBy("state", "county", "make").agg(F.count("*").alias("vehicle_count"))
    w = Window.partitionBy("state", "county").orderBy(F.desc("vehicle_count"), F.asc_nulls_last("make"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("state", "county", F.col("rank").cast("int").alias("rank"), "make", "vehicle_count")


def make_share_by_county(t: Tables) -> DataFrame:
    counts = fact_with_location_and_types(t).groupBy("state", "county", "make").agg(F.count("*").alias("vehicle_count"))
    total = F.sum("vehicle_count").over(Window.partitionBy("state", "county"))
    return counts.select("state", "county", "make", "vehicle_count", (F.col("vehicle_count") / total).cast("double").alias("share"))


def _pairs_by_state(t: Tables, state_a: str, state_b: str) -> DataFrame:
    """(make, model) pairs of vehicles in either state, and whether each state has them."""
    places = t["location_info"].where(F.col("state").isin(state_a, state_b)).select("postal_code", "state")
    per_type = t["vehicles"].join(places, "postal_code").groupBy("vehicle_type_id", "state").count()
    states = {"in_a": F.max(F.col("state") == state_a), "in_b": F.max(F.col("state") == state_b)}
    return per_type.join(t["vehicle_types"], "vehicle_type_id").groupBy("make", "model").agg(*[c.alias(n) for n, c in states.items()])


def models_in_state_not_other(t: Tables, state_a: str = DEFAULT_STATE, state_b: str = DEFAULT_OTHER_STATE) -> DataFrame:
    return _pairs_by_state(t, state_a, state_b).where("in_a AND NOT in_b").select("make", "model")


def models_in_both_states(t: Tables, state_a: str = DEFAULT_STATE, state_b: str = DEFAULT_OTHER_STATE) -> DataFrame:
    return _pairs_by_state(t, state_a, state_b).where("in_a AND in_b").select("make", "model")


# ------------------------------------------------------------------ utilities


def utility_vehicle_counts(t: Tables) -> DataFrame:
    """Vehicles per utility entry; entries without vehicles count 0."""
    counts = t["vehicles"].groupBy("utility_company_id").agg(F.count("*").alias("vehicle_count"))
    return (
        t["utility_companies"]
        .join(counts, "utility_company_id", "left")
        .select("utility_company_id", "utility_company_name", F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count"))
    )


def utility_member_counts(t: Tables) -> DataFrame:
    """Vehicles served by each single utility of the pipe-joined lists.

    Fact rows are first counted per utility entry (a handful of rows), and
    only those counts are split and exploded. Utilities that no vehicle has
    are absent.
    """
    per_entry = utility_vehicle_counts(t).where("utility_company_name IS NOT NULL AND vehicle_count > 0")
    pieces = F.array_distinct(F.filter(F.split("utility_company_name", r"\|"), lambda p: p != ""))
    exploded = per_entry.select(F.explode(pieces).alias("utility"), "vehicle_count")
    return exploded.groupBy("utility").agg(F.sum("vehicle_count").alias("vehicle_count"))


def vehicles_without_utility(t: Tables) -> DataFrame:
    missing = t["utility_companies"].where(F.col("utility_company_name").isNull()).select("utility_company_id")
    return t["vehicles"].join(missing, "utility_company_id", "left_semi").select(
        "dol_vehicle_id", "postal_code", "fips_code"
    )


# ------------------------------------------------------------------ statistics


def range_stats_by_make(t: Tables) -> DataFrame:
    """Range statistics per make; the exact median keeps one counter per distinct range value."""
    rows = vehicles_with_range(t)
    return rows.groupBy("make").agg(
        F.count("*").alias("vehicles"),
        F.min("electric_range").alias("min_range"),
        F.max("electric_range").alias("max_range"),
        (F.sum("electric_range").cast("double") / F.count("electric_range")).alias("mean_range"),
        F.median("electric_range").cast("double").alias("median_range"),
    )


def msrp_by_model_year(t: Tables) -> DataFrame:
    rows = fact_with_types(t).where(F.col("base_msrp") > 0)
    return rows.groupBy("model_year").agg(
        F.count("*").alias("priced_vehicles"),
        (F.sum("base_msrp").cast("double") / F.count("base_msrp")).alias("mean_msrp"),
        F.max("base_msrp").alias("max_msrp"),
    )


def eligibility_by_model_year(t: Tables, keys: tuple[str, ...] = ("cafv1", "cafv2", "cafv3")) -> DataFrame:
    """Vehicles per model year split by eligibility key; other keys and null go to other_count."""
    rows = fact_with_types(t)
    counts = [F.count_if(F.col("cafv_id") == k).alias(k) for k in keys]
    agg = rows.groupBy("model_year").agg(F.count("*").alias("_n"), *counts)
    other = F.col("_n")
    for k in keys:
        other = other - F.col(k)
    return agg.select("model_year", *keys, other.alias("other_count"))


def district_registrations(t: Tables) -> DataFrame:
    rows = fact_with_location_and_types(t)
    return rows.groupBy("legislative_district").agg(
        F.count("*").alias("vehicle_count"), F.count_if(_is_bev()).alias("bev_count")
    )


def new_models_by_year(t: Tables) -> DataFrame:
    """First model year of each (make, model) and its vehicles, via two small aggregates."""
    per_year = fact_with_types(t).groupBy("make", "model", "model_year").agg(F.count("*").alias("n"))
    first = per_year.groupBy("make", "model").agg(F.min(F.struct("model_year", "n")).alias("f"))
    return first.select(
        "make", "model", F.col("f.model_year").alias("first_model_year"), F.col("f.n").alias("first_year_vehicles")
    )


def zip_vehicle_counts(t: Tables) -> DataFrame:
    per_zip = fact_with_types(t).groupBy("postal_code").agg(
        F.count("*").alias("vehicle_count"), F.count_if(_is_bev()).alias("bev_count")
    )
    return (
        t["location_info"]
        .join(per_zip, "postal_code", "left")
        .select(
            "postal_code",
            "latitude",
            "longitude",
            F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count"),
            F.coalesce("bev_count", F.lit(0)).alias("bev_count"),
        )
    )


# ------------------------------------------------------------------ income and location audits


def registrations_per_income(t: Tables) -> DataFrame:
    counts = t["vehicles"].groupBy("fips_code").agg(F.count("*").alias("vehicle_count"))
    counties = t["county_income"].select("fips_code", "percapita_income").distinct()
    return counties.join(counts, "fips_code", "left").select(
        "fips_code", "percapita_income", F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count")
    )


def county_income_rank(t: Tables, income: DataFrame) -> DataFrame:
    """Counties ranked by income within their state (ties share a rank), with vehicles by FIPS."""
    counties = income.where(F.col("state").isNotNull()).select("fips_code", "county", "state", "percapita_income").distinct()
    w = Window.partitionBy("state").orderBy(F.desc_nulls_last("percapita_income"))
    ranked = counties.withColumn("income_rank", F.rank().over(w).cast("int"))
    counts = t["vehicles"].groupBy("fips_code").agg(F.count("*").alias("vehicle_count"))
    return ranked.join(counts, "fips_code", "left").select(
        "fips_code", "county", "state", "percapita_income", "income_rank", F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count")
    )


def zip_county_conflicts(t: Tables, enriched: DataFrame) -> DataFrame:
    """Enriched rows whose own FIPS differs from the FIPS their ZIP code resolves to."""
    loc = t["location_info"].select("postal_code", F.col("fips_code").alias("zip_fips"))
    rows = enriched.join(loc, "postal_code", "inner").where(~F.col("fips_code").eqNullSafe(F.col("zip_fips")))
    return rows.select("source_file", "source_line", "postal_code", F.col("fips_code").alias("vehicle_fips"), "zip_fips")


def locations_missing_coordinates(t: Tables) -> DataFrame:
    loc = t["location_info"]
    return loc.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select("postal_code", "county", "city")


def unmasked_vin_audit(t: Tables) -> DataFrame:
    vin = F.col("vin")
    problem = (
        F.when(vin.isNull(), "null")
        .when(~vin.startswith("xxxxxx"), "unmasked")
        .when(F.length(vin) != 10, "length")
    )
    return t["vehicles"].select("dol_vehicle_id", "vin", problem.alias("problem")).where(F.col("problem").isNotNull())
