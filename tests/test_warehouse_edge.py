"""The warehouse built from eight hand-made lines, checked against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import EDGE_LINES, income_df, registrations_df
from pyspark.sql import functions as F

from evmart.plans import reports as Q
from evmart.plans.cleaning import clean_income
from evmart.plans.warehouse import input_state, stage_warehouse


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    return stage_warehouse(spark, registrations_df(spark), income_df(spark), root, 2022, 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_county_income_pads_and_scales(staged):
    got = rows(staged.declared("county_income"), "fips_code", "percapita_income")
    assert got == [
        ("09003", Decimal("0.99")),
        ("41001", Decimal("0.00")),
        ("51919", Decimal("7500.50")),
        ("53033", Decimal("12345.67")),
        ("53053", Decimal("5000.00")),
    ]


def test_vehicle_types_sorted_with_ties_by_first_appearance(staged):
    got = rows(staged.declared("vehicle_types"), "vehicle_type_id", "model_year", "make", "model", "ev_type")
    assert got == [
        ("vm0001", "1999", "FORD", "RANGER", "BEV"),
        ("vm0002", "2020", "KIA", "NIRO", "PHEV"),
        ("vm0003", "2020", "KIA", "NIRO", "BEV"),
        ("vm0004", "2020", "TESLA", "MODEL 3", "BEV"),
        ("vm0005", "2024", "TESLA", "CYBERTRUCK", "BEV"),
    ]


def test_first_seen_dimensions(staged):
    assert rows(staged.declared("cafv_eligibility"), "cafv_id", "cafv_eligibility") == [
        ("cafv1", "Unknown"),
        ("cafv2", "Not eligible"),
        ("cafv3", "Eligible"),
    ]
    assert sorted(rows(staged.declared("utility_companies"), "utility_company_id", "utility_company_name")) == [
        ("uc001", "GRID||COOP, INC"),
        ("uc002", "CITY POWER"),
        ("uc003", None),
        ("uc004", "ORPHAN POWER"),
        ("uc005", "OUT OF STATE"),
    ]


def test_location_info_takes_the_first_row_of_each_zip(staged):
    loc = {r["postal_code"]: r for r in staged.declared("location_info").collect()}
    assert sorted(loc, reverse=True) == ["98402", "98001", "6103", "22030"]
    assert loc["98001"]["county"] == "Alder"
    assert loc["6103"]["legislative_district"] == ""
    assert loc["6103"]["latitude"] is None and loc["6103"]["longitude"] is None
    assert loc["6103"]["census_tract_2020"] == "9003000700"
    assert loc["98001"]["longitude"] == Decimal("-122.300000")
    assert loc["98001"]["latitude"] == Decimal("47.600000")


def test_fact_rows_keys_and_masking(staged):
    fact = {r["dol_vehicle_id"]: r for r in staged.declared("vehicles").collect()}
    assert sorted(fact) == ["101", "102", "103", "104", "107", "108"]
    assert fact["102"]["fips_code"] == "53053"
    assert fact["104"]["utility_company_id"] == "uc003"
    assert fact["101"]["vin"] == "xxxxxx0001"
    assert fact["103"]["vehicle_type_id"] == "vm0002"
    assert fact["107"]["electric_range"] is None


def test_reports_go_through_the_zip_county(staged):
    by_county = [tuple(r) for r in Q.model_count_by_county(staged.tables, "CYBERTRUCK", "WA").collect()]
    assert by_county == [("Alder", 2)]
    top = [(r["vehicle_name"], r["average_range"]) for r in Q.top_range_models(staged.tables, 10).collect()]
    assert top == [("2020 TESLA MODEL 3", 322.0), ("2020 KIA NIRO", 132.5)]


def test_lines_read_twice_count_once(spark, tmp_path):
    doubled = EDGE_LINES + EDGE_LINES[:2]
    staged = stage_warehouse(spark, registrations_df(spark, doubled), income_df(spark), str(tmp_path), 2022, 1)
    assert staged.tables["vehicles"].count() == 6
    assert staged.clean.count() == 7


def test_keys_do_not_depend_on_partitioning(spark, tmp_path):
    raw = registrations_df(spark)
    a = stage_warehouse(spark, raw.repartition(1), income_df(spark), str(tmp_path / "a"), 2022, 1)
    b = stage_warehouse(spark, raw.repartition(7).sortWithinPartitions("dol_vehicle_id", ascending=False),
                        income_df(spark), str(tmp_path / "b"), 2022, 1)
    for name in ["vehicle_types", "cafv_eligibility", "utility_companies", "location_info", "vehicles"]:
        assert sorted(map(tuple, a.tables[name].collect())) == sorted(map(tuple, b.tables[name].collect()))


def test_lines_read_twice_count_once(spark, small_dir):
    from evmart.plans.cleaning import remove_repeated_lines
    from evmart.sources import read_registrations

    raw = read_registrations(spark, f"{small_dir}/registrations.parquet")
    once = sorted(map(tuple, remove_repeated_lines(raw).collect()), key=str)
    assert once == sorted(map(tuple, raw.distinct().collect()), key=str)
    assert len(once) == raw.select("source_file", "source_line").distinct().count() < raw.count()


def test_utilities_without_vehicles_have_no_member_count(staged):
    assert "ORPHAN POWER" not in {r.utility for r in Q.utility_member_counts(staged.tables).collect()}


def test_an_income_response_without_rows_stops_the_build(spark):
    empty = income_df(spark).withColumn("BEAAPI", F.col("BEAAPI").withField("Results.Data", F.slice("BEAAPI.Results.Data", 1, 0)))
    with pytest.raises(ValueError, match="no rows"):
        clean_income(empty, 2022)


def test_changed_input_files_are_another_input(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(3).write.parquet(path)
    before = input_state(spark, path)
    assert input_state(spark, path) == before
    spark.range(2).write.mode("append").parquet(path)
    assert input_state(spark, path) != before
