"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from evmart import jobs
from evmart.operators.ordering import sequence_numbers
from evmart.plans import cleaning as C
from evmart.plans import registrations as R
from evmart.plans import reports as Q
from evmart.plans import warehouse as W
from evmart.plans.registrations import latest_line_per_vehicle
from evmart.sources import read_registrations
from evmart.sources.registrations import csv_records


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(plan: str) -> list[str]:
    """The partitioning argument of every Exchange node of a formatted plan."""
    return re.findall(r"\(\d+\) Exchange\n(?:.*\n)*?Arguments: ([^\n]*)", plan)


@pytest.fixture(scope="module")
def staged(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


def test_fact_build_only_broadcasts(staged):
    t = staged.tables
    fact = W.fact_vehicles(staged.enriched, t["vehicle_types"], t["cafv_eligibility"], t["utility_companies"])
    plan = plan_of(fact)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert exchanges(plan) == []


def test_cleaning_moves_only_repeated_lines(spark, small_dir):
    raw = read_registrations(spark, f"{small_dir}/registrations.parquet")
    plan = plan_of(C.clean_registrations(raw))
    assert len(re.findall(r"BroadcastHashJoin LeftAnti", plan)) == 1 and "SortMergeJoin" not in plan
    assert len(exchanges(plan)) == 1 and "IsNotNull(postal_code)" in plan  # of the repeated lines, to count them once


def test_csv_lines_that_are_whole_records_are_numbered_in_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name\n"x, y"\nz\n')
    records = csv_records(spark, str(tmp_path))
    union = records._jdf.queryExecution().sparkPlan()
    assert union.nodeName() == "Union" and "Window" not in union.children().apply(0).toString()
    assert sorted(map(tuple, records.collect())) == [("a.csv", 1, "name"), ("a.csv", 2, '"x, y"'), ("a.csv", 3, "z")]


def test_repeated_ids_are_found_from_the_ids_alone(spark, small_dir, monkeypatch):
    stored, plans = R.stored, []
    monkeypatch.setattr(R, "stored", lambda rows: plans.append(plan_of(rows)) or stored(rows))
    R.repeated_vehicle_ids(read_registrations(spark, f"{small_dir}/registrations.parquet"))
    assert "dol_vehicle_id" in plans[0] and "source_line" not in plans[0]
    assert all("LeftSemi" in plan for plan in plans[1:])


def test_latest_lines_and_first_rows_need_no_sort_of_whole_rows(spark, small_dir, staged):
    raw = read_registrations(spark, f"{small_dir}/registrations.parquet")
    for df in (latest_line_per_vehicle(raw), W.location_info(staged.enriched)):
        plan = plan_of(df)
        # Rows are joined to the few that matter before any aggregate sorts them.
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_reports_prune_the_fact_scan_and_push_filters(staged):
    plan = plan_of(Q.model_count_by_county(staged.tables, "NOMAD", "WA"))
    fact_scan = [line for line in plan.splitlines() if "ReadSchema: struct<vehicle_type_id" in line]
    assert fact_scan and all("vin" not in line for line in fact_scan)
    assert "EqualTo(state,WA)" in plan and "EqualTo(model,NOMAD)" in plan
    assert "SortMergeJoin" not in plan


def test_first_row_per_zip_combines_before_the_shuffle(staged):
    plan = plan_of(W.location_info(staged.enriched))
    assert "partial_min" in plan


def test_numbering_never_uses_a_single_partition(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    numbered = sequence_numbers(df, [F.col("k").asc()], "n")
    assert not any("SinglePartition" in e for e in exchanges(plan_of(numbered)))
    got = sorted((r.k, r.n) for r in numbered.collect())
    assert [n for _, n in got] == list(range(1, 1001))
