"""Jobs over the registration lines: sketches against exact answers, the sample, the upsert."""

from __future__ import annotations

import math

import pytest
from builders import EDGE_LINES, registrations_df
from pyspark.sql import functions as F

from evmart import jobs
from evmart.plans import registrations as R
from evmart.sources import read_registrations


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_registrations(spark, f"{small_dir}/registrations.parquet")


def test_approx_distinct_within_five_percent(spark, raw):
    approx = {(r.state, r.county): r.approx_vehicles for r in R.approx_distinct_vehicles_by_county(raw).collect()}
    exact = {
        (r.state, r.county): r.n
        for r in raw.groupBy("state", "county").agg(F.count_distinct("dol_vehicle_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_sit_near_their_rank(spark, small_dir):
    clean = jobs.clean_registrations(spark, small_dir).where("electric_range > 0")
    values = {}
    for r in clean.select("make", F.col("electric_range").cast("double").alias("x")).collect():
        values.setdefault(r.make, []).append(r.x)
    for r in jobs.approx_range_quantiles_by_make(spark, small_dir).collect():
        xs = sorted(values[r.make])
        n = len(xs)
        assert r.vehicles == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark, raw):
    n = raw.count()
    got = {(r.make, r.model): r.estimated_count for r in R.approx_top_models(raw).collect()}
    exact = {(r.make, r.model): r["count"] for r in raw.groupBy("make", "model").count().collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
        if c < 0.005 * n:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.005 * n


def test_stratified_sample_bounds(spark, small_dir):
    clean = jobs.clean_registrations(spark, small_dir)
    sizes = {(r.state, r.county): r["count"] for r in clean.groupBy("state", "county").count().collect()}
    sample = R.sample_registrations_by_county(clean)
    assert sample.count() == sample.select("source_file", "source_line").distinct().count()
    drawn = {(r.state, r.county): r["count"] for r in sample.groupBy("state", "county").count().collect()}
    for key, n in sizes.items():
        k = drawn.get(key, 0)
        m = 0.01 * n
        assert 1 <= k <= max(1, m + 4 * math.sqrt(m) + 2)
        assert k >= m - 4 * math.sqrt(m) - 2


def test_latest_line_per_vehicle_is_order_independent(spark):
    first = list(EDGE_LINES)
    correction = (30,) + (101,) + EDGE_LINES[1][2:]
    lines = first + [correction, correction]
    raw = registrations_df(spark, lines)
    whole = {r.dol_vehicle_id: r.source_line for r in R.latest_line_per_vehicle(raw).collect()}
    assert whole[101] == 30 and len(whole) == 8
    part1, part2 = registrations_df(spark, lines[:4]), registrations_df(spark, lines[4:])
    step = R.latest_line_per_vehicle(R.latest_line_per_vehicle(part2).unionByName(part1))
    assert {r.dol_vehicle_id: r.source_line for r in step.collect()} == whole


def test_repeated_ids_report_contents(spark):
    correction = (30, 101) + EDGE_LINES[1][2:]
    repeat = (31, 102) + EDGE_LINES[1][2:]
    raw = registrations_df(spark, EDGE_LINES + [correction, repeat, repeat])
    got = {r.dol_vehicle_id: (r.lines, r.distinct_contents, r.first_line) for r in R.repeated_vehicle_ids(raw).collect()}
    assert got == {101: (2, 2, 2), 102: (2, 1, 3)}


def test_county_label_mismatches_match_a_brute_force_search(spark, small_dir):
    import unicodedata

    def norm(text):
        return unicodedata.normalize("NFC", text).strip().casefold()

    clean = jobs.clean_registrations(spark, small_dir).where("county is not null and state is not null")
    income = [(r.county, r.state) for r in jobs.clean_income(spark, small_dir).collect() if r.county and r.state]
    exact = set(income)
    counts = {}
    for r in clean.groupBy("county", "state").count().collect():
        counts[(r.county, r.state)] = r["count"]
    expected = {}
    for (county, state), n in counts.items():
        if (county, state) in exact:
            continue
        near = sorted(c for c, s in income if norm(c) == norm(county) and norm(s) == norm(state))
        expected[(county, state)] = (n, near[0] if near else None)
    got = {(r.county, r.state): (r.row_count, r.near_county) for r in jobs.county_label_mismatches(spark, small_dir).collect()}
    assert got == expected


def test_county_label_mismatch_finds_decomposed_and_padded_names(spark):
    from evmart.plans.registrations import county_label_mismatches

    # County names made up for the test.
    decomposed, composed = "Belle Rivie\u0300re", "Belle Rivi\u00e8re"
    clean = spark.createDataFrame(
        [("Alder ", "WA"), (decomposed, "WA"), ("Alder", "WA"), ("Nowhere", "OR"), ("alder", "wa")],
        "county string, state string",
    )
    income = spark.createDataFrame([("Alder", "WA"), (composed, "WA")], "county string, state string")
    got = {(r.county, r.state): (r.row_count, r.near_county) for r in county_label_mismatches(clean, income).collect()}
    assert got == {
        ("Alder ", "WA"): (1, "Alder"),
        (decomposed, "WA"): (1, composed),
        ("Nowhere", "OR"): (1, None),
        ("alder", "wa"): (1, "Alder"),
    }
