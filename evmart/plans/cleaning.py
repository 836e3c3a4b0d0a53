"""Cleaning jobs: income for one year, registration lines, and their join.

Decimals are kept wider than declared while the warehouse is built (so the
width checks can see an oversized value instead of the job failing on a
cast); ``declared_types`` narrows them when a table is returned or published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import (
    county_from_label,
    integer_text,
    latitude_from_point,
    longitude_from_point,
    mask_vin,
    scaled_income,
    state_from_label,
    zero_pad,
)
from evmart.session import stored
from evmart.sources.income import with_request_keys

FIRST_INCOME_YEAR = 2010
LAST_INCOME_YEAR = 2024
DEFAULT_INCOME_YEAR = 2022
DEFAULT_LINE_CODE = 1

CLEAN_COLUMNS = [
    ("source_file", "string"),
    ("source_line", "bigint"),
    ("dol_vehicle_id", "string"),
    ("vin", "string"),
    ("county", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postal_code", "string"),
    ("model_year", "string"),
    ("make", "string"),
    ("model", "string"),
    ("ev_type", "string"),
    ("cafv_eligibility", "string"),
    ("electric_range", "decimal(10,1)"),
    ("base_msrp", "decimal(10,2)"),
    ("legislative_district", "string"),
    ("longitude", "decimal(10,6)"),
    ("latitude", "decimal(10,6)"),
    ("utility", "string"),
    ("census_tract_2020", "string"),
]
INCOME_COLUMNS = [
    ("fips_code", "string"),
    ("income_year", "string"),
    ("percapita_income", "decimal(10,2)"),
    ("county", "string"),
    ("state", "string"),
]
ENRICHED_COLUMNS = CLEAN_COLUMNS + INCOME_COLUMNS[:3]


def declared_types(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared Spark types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def check_income_year(year: int, first: int = FIRST_INCOME_YEAR, last: int = LAST_INCOME_YEAR) -> int:
    year = int(year)
    if not first <= year <= last:
        raise ValueError(f"income year {year} is outside {first}..{last}")
    return year


def latest_response(responses: DataFrame, year: int, line_code: int = DEFAULT_LINE_CODE) -> DataFrame:
    """The successful response for (line code, year) with the latest fetch time.

    Ties on fetch time go to the larger response id: a top-1, not a sort of
    the whole table.
    """
    keyed = with_request_keys(responses).where(
        F.col("BEAAPI.Results.Data").isNotNull()
        & (F.col("request_year") == F.lit(str(year)))
        & (F.col("line_code") == F.lit(int(line_code)))
    )
    return keyed.orderBy(F.desc("fetched_at"), F.desc("response_id")).limit(1)


def clean_income(
    responses: DataFrame, year: int, line_code: int = DEFAULT_LINE_CODE, divisor: int = 100, check: bool = True
) -> DataFrame:
    """County rows of the chosen response: padded FIPS, year, scaled income, county, state.

    Fails when no response qualifies, when the chosen one has no row for the year, or when a kept value is not an integer.
    ``divisor`` scales the raw figure (the API reports thousands of dollars
    for line code 1 and dollars for line code 3; the warehouse keeps the
    historical /100 scaling so figures stay comparable between loads).
    """
    year = check_income_year(year)
    chosen = latest_response(responses, year, line_code)
    elements = chosen.select(F.explode("BEAAPI.Results.Data").alias("e")).where(
        F.col("e.TimePeriod") == F.lit(str(year))
    )
    if check and elements.isEmpty():
        raise ValueError(f"the latest successful income response for year {year}, line code {line_code} has no rows, or there is none")
    return elements.select(
        zero_pad(F.col("e.GeoFips"), 5).alias("fips_code"),
        F.col("e.TimePeriod").alias("income_year"),
        scaled_income(F.col("e.DataValue"), divisor, "income value is not an integer: ").alias("percapita_income"),
        county_from_label(F.col("e.GeoName")).alias("county"),
        state_from_label(F.col("e.GeoName")).alias("state"),
    )


LINE_KEY = ["source_file", "source_line"]


def remove_repeated_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, source_line); a line read twice is kept once (its copies are identical).

    The repeated lines are found from the two key columns alone. All other
    lines pass through without being moved.
    """
    repeated = stored(raw.groupBy(*LINE_KEY).count().where(F.col("count") > 1).select(*LINE_KEY))
    once = raw.join(repeated, LINE_KEY, "left_anti")
    return once.unionByName(raw.join(repeated, LINE_KEY, "left_semi").distinct())


def clean_registrations(raw: DataFrame) -> DataFrame:
    """One normalised row per registration line that has a ZIP code; a line read twice is one line."""
    return normalised(remove_repeated_lines(raw.where(F.col("postal_code").isNotNull())))


def normalised(lines: DataFrame) -> DataFrame:
    """Registration lines in the form that the warehouse is built from.

    Codes become integer text (leading zeros go), the VIN is masked and the
    location point is split into longitude and latitude. A kept line without
    a census tract stops the job.
    """
    tract = F.col("census_tract_2020")
    return lines.select(
        "source_file",
        "source_line",
        F.col("dol_vehicle_id").cast("string").alias("dol_vehicle_id"),
        mask_vin("vin_1_10").alias("vin"),
        "county",
        "city",
        "state",
        integer_text("postal_code").alias("postal_code"),
        F.col("model_year").cast("string").alias("model_year"),
        "make",
        "model",
        F.col("electric_vehicle_type").alias("ev_type"),
        "cafv_eligibility",
        F.col("electric_range").cast("decimal(20,1)").alias("electric_range"),
        F.col("base_msrp").cast("decimal(20,2)").alias("base_msrp"),
        F.coalesce(F.col("legislative_district").cast("string"), F.lit("")).alias("legislative_district"),
        longitude_from_point("vehicle_location").alias("longitude"),
        latitude_from_point("vehicle_location").alias("latitude"),
        F.col("electric_utility").alias("utility"),
        F.when(tract.isNull(), F.raise_error(F.lit("census tract missing on a registration with a ZIP code")))
        .otherwise(integer_text(tract))
        .alias("census_tract_2020"),
    )


def enrich(clean: DataFrame, income: DataFrame) -> DataFrame:
    """Attach FIPS code and income by exact county and state (inner join).

    Unmatched rows drop; a registration that matches k income rows yields k
    rows. Income has one row per county, so Spark broadcasts it and the
    registrations are never shuffled for this join.
    """
    keys = income.select("county", "state", "fips_code", "income_year", "percapita_income")
    return clean.join(keys, ["county", "state"], "inner").select(*[name for name, _ in ENRICHED_COLUMNS])


def income_join_dropped(clean: DataFrame, income: DataFrame) -> DataFrame:
    """Cleaned registrations that the income join drops (no equal county and state)."""
    keys = income.select("county", "state").distinct()
    return clean.join(keys, ["county", "state"], "left_anti").select(
        "source_file", "source_line", "dol_vehicle_id", "county", "state"
    )


def latest_per_line_code_year(responses: DataFrame) -> DataFrame:
    """Successful responses ranked per (line code, year): latest fetch first."""
    keyed = with_request_keys(responses).where(F.col("BEAAPI.Results.Data").isNotNull())
    w = Window.partitionBy("line_code", "request_year").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return keyed.withColumn("_recency", F.row_number().over(w))
