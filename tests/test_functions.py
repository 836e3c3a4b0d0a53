"""Column functions on edge values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from evmart.functions import (
    county_from_label,
    format_key,
    integer_text,
    latitude_from_point,
    longitude_from_point,
    mask_vin,
    scaled_income,
    state_from_label,
    vehicle_label,
    zero_pad,
)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_zero_pad_never_truncates(spark):
    assert one(spark, lambda c: zero_pad(c, 5), "9003") == "09003"
    assert one(spark, lambda c: zero_pad(c, 5), "1234567") == "1234567"


def test_label_parts(spark):
    label = "Dogwood, Twin City + Park, VA*"
    assert one(spark, county_from_label, label) == "Dogwood"
    assert one(spark, state_from_label, label) == "VA"
    assert one(spark, state_from_label, "No comma") is None
    assert one(spark, county_from_label, ", WA") is None
    assert one(spark, state_from_label, "Alder,   WA**") == "WA"


def test_codes_and_masking(spark):
    assert one(spark, integer_text, "06103") == "6103"
    assert one(spark, integer_text, "43.0") == "43"
    assert one(spark, integer_text, 53033000100, "bigint") == "53033000100"
    assert one(spark, mask_vin, "5YJ3E1EA7K") == "xxxxxxEA7K"
    assert one(spark, mask_vin, "ABC") == "ABC"


def test_coordinates_assume_the_north_western_quadrant(spark):
    assert one(spark, longitude_from_point, "POINT (-122.3 47.6)") == Decimal("-122.300000")
    assert one(spark, latitude_from_point, "POINT (-122.3 47.6)") == Decimal("47.600000")
    assert one(spark, longitude_from_point, "POINT (-122 47)") is None
    assert one(spark, latitude_from_point, "POINT (151.2 -33.8)") is None
    assert one(spark, longitude_from_point, "POINT (151.2 -33.8)") == Decimal("-33.800000")


def test_income_scaling_and_keys(spark):
    assert one(spark, lambda c: scaled_income(c), "1234567") == Decimal("12345.67")
    assert one(spark, lambda c: scaled_income(c), "(NA)") is None
    assert one(spark, lambda c: format_key("vm", c, 4), 12, "int") == "vm0012"
    assert one(spark, lambda c: format_key("vm", c, 4), 12345, "int") == "vm12345"
    assert one(spark, lambda c: format_key("cafv", c, 1), 3, "int") == "cafv3"
    row = spark.createDataFrame([("2020", None, "NIRO")], "y string, m string, d string")
    assert row.select(vehicle_label("y", "m", "d")).first()[0] == "2020 NIRO"


def test_raw_income_documents_read_like_the_stored_responses(spark, tmp_path):
    import json

    from evmart.plans.cleaning import clean_income
    from evmart.sources.income import income_elements, read_income_json

    # An API response document made up for the test.
    doc = {
        "BEAAPI": {
            "Request": {"RequestParam": [{"ParameterName": "LINECODE", "ParameterValue": "1"},
                                         {"ParameterName": "YEAR", "ParameterValue": "2022"}]},
            "Results": {
                "Statistic": "Personal income",
                "UnitOfMeasure": "Thousands of dollars",
                "Data": [
                    {"Code": "X-1", "GeoFips": "9003", "GeoName": "Cedar, CT", "TimePeriod": "2022", "DataValue": "99"},
                    {"Code": "X-1", "GeoFips": "53033", "GeoName": "Alder, WA*", "TimePeriod": "2022", "DataValue": "1234567"},
                ],
            },
        }
    }
    (tmp_path / "response_2022.json").write_text(json.dumps(doc, indent=2))
    responses = read_income_json(spark, str(tmp_path))
    assert income_elements(responses).count() == 2
    rows = sorted(tuple(r) for r in clean_income(responses, 2022).collect())
    assert rows == [("09003", "2022", Decimal("0.99"), "Cedar", "CT"), ("53033", "2022", Decimal("12345.67"), "Alder", "WA")]
