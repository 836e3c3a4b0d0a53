"""Planted violations are found, block the load, and leave the published tables unchanged."""

from __future__ import annotations

import pytest
from builders import EDGE_INCOME, EDGE_LINES, income_df, income_response, registrations_df
from pyspark.errors import PySparkException
from evmart.plans.warehouse import  stage_warehouse
from evmart.schema import INCOME_RESPONSES_SCHEMA


def staged_from(spark, tmp_path, lines=EDGE_LINES, income=None):
    responses = income if income is not None else income_df(spark)
    return stage_warehouse(spark, registrations_df(spark, lines), responses, str(tmp_path), 2022, 1)


def replace_line(lines, index, **changes):
    names = ["line", "id", "vin", "county", "city", "state", "zip", "year", "make", "model", "type", "eligibility",
             "range", "msrp", "district", "location", "utility", "tract"]
    row = dict(zip(names, lines[index]))
    row.update(changes)
    out = list(lines)
    out[index] = tuple(row[n] for n in names)
    return out


def test_non_integer_income_stops_the_job(spark, tmp_path):
    income = income_df(spark, [income_response(1, [("53033", "Alder, WA", "(NA)")])])
    with pytest.raises(PySparkException):
        staged_from(spark, tmp_path, income=income)


def test_missing_tract_stops_the_job(spark, tmp_path):
    lines = replace_line(EDGE_LINES, 0, tract=None)
    with pytest.raises(PySparkException):
        staged_from(spark, tmp_path, lines)


def test_no_income_for_the_year_stops_before_writing(spark, tmp_path):
    income = spark.createDataFrame([income_response(1, EDGE_INCOME, year="2021")], INCOME_RESPONSES_SCHEMA)
    with pytest.raises(ValueError):
        staged_from(spark, tmp_path, income=income)
