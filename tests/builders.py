"""Builders for small hand-made inputs.

All names, places, utilities and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from evmart.schema import INCOME_RESPONSES_SCHEMA, REGISTRATIONS_SCHEMA

# The edge fixture: eight registration lines of one file, each exercising a rule.
# (line, id, vin, county, city, state, zip, year, make, model, type, eligibility,
#  range, msrp, district, location, utility, tract)
EDGE_LINES = [
    (2, 101, "AAAAAA0001", "Alder", "Northport", "WA", "98001", 2024, "TESLA", "CYBERTRUCK", "BEV", "Unknown",
     0.0, 0.0, 43, "POINT (-122.3 47.6)", "GRID||COOP, INC", 53033000100),
    (3, 102, "AAAAAA0002", "Birch", "Southport", "WA", "98001", 2024, "TESLA", "CYBERTRUCK", "BEV", "Unknown",
     0.0, 0.0, 30, "POINT (-122.2 47.3)", "CITY POWER", 53053000200),
    (4, 103, "AAAAAA0003", "Birch", "Lakeside", "WA", "98402", 2020, "KIA", "NIRO", "PHEV", "Not eligible",
     26.0, 0.0, 27, "POINT (-122.44 47.25)", "CITY POWER", 53053000300),
    (5, 104, "AAAAAA0004", "Birch", "Lakeside", "WA", "98402", 2020, "KIA", "NIRO", "BEV", "Eligible",
     239.0, 38500.0, 27, "POINT (-122.44 47.25)", None, 53053000300),
    (6, 105, "AAAAAA0005", None, None, "BC", None, 2011, "NISSAN", "LEAF", "BEV", "Eligible",
     73.0, 0.0, None, None, None, None),
    (7, 106, "AAAAAA0006", "Nowhere", "Faraway", "OR", "97001", 1999, "FORD", "RANGER", "BEV", "Eligible",
     74.0, 0.0, None, "POINT (-120.7 44.9)", "ORPHAN POWER", 41065000600),
    (8, 107, "AAAAAA0007", "Cedar", "Eastham", "CT", "06103", 2020, "TESLA", "MODEL 3", "BEV", "Eligible",
     None, None, None, None, "OUT OF STATE", 9003000700),
    (9, 108, "AAAAAA0008", "Dogwood", "Twin City", "VA", "22030", 2020, "TESLA", "MODEL 3", "BEV", "Eligible",
     322.0, 0.0, None, "POINT (-77.3 38.8)", "OUT OF STATE", 51059000800),
]

# (GeoFips, GeoName, DataValue) of the edge fixture's income response for 2022.
EDGE_INCOME = [
    ("53033", "Alder, WA", "1234567"),
    ("53053", "Birch, WA", "500000"),
    ("9003", "Cedar, CT", "99"),
    ("51919", "Dogwood, Twin City + Park, VA*", "750050"),
    ("41001", "Elm, OR", "0"),
]


def registration_rows(lines, source_file: str = "chunk_000.csv") -> list[tuple]:
    return [(source_file, *line) for line in lines]


def registrations_df(spark, lines=EDGE_LINES, source_file: str = "chunk_000.csv"):
    return spark.createDataFrame(registration_rows(lines, source_file), REGISTRATIONS_SCHEMA)


def income_response(
    response_id: int,
    elements,
    year: str = "2022",
    line_code: str = "1",
    fetched_at: dt.datetime = dt.datetime(2023, 11, 30, 12, 0, 0),
    error: tuple[str, str] | None = None,
) -> tuple:
    params = [("DATASETNAME", "REGIONAL"), ("LINECODE", line_code), ("YEAR", year), ("GEOFIPS", "COUNTY")]
    data = None
    if error is None:
        data = [("CODE-1", fips, name, year, "Thousands of dollars", "3", value, None) for fips, name, value in elements]
    return (response_id, fetched_at, ((params,), ("Personal income", "Thousands of dollars", data, error)))


def income_df(spark, responses=None):
    if responses is None:
        responses = [income_response(1, EDGE_INCOME)]
    return spark.createDataFrame(responses, INCOME_RESPONSES_SCHEMA)
