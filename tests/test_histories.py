"""Histories, report updates, dependencies between columns and charging sites, on small made-up inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from builders import EDGE_LINES, income_df, registrations_df
from evmart.plans.charging_sites import place_charging_sites
from evmart.plans.dependencies import column_dependencies
from evmart.plans.report_updates import stored_reports, update_reports
from evmart.plans.warehouse import stage_warehouse
from evmart.schema import REGISTRATION_COLUMNS, REGISTRATIONS_SCHEMA


def with_city(line: tuple, city: str | None) -> tuple:
    return (*line[:4], city, *line[5:])


def test_updated_reports_name_the_changed_figures(spark, tmp_path):
    def tables(name, lines):
        return stage_warehouse(spark, registrations_df(spark, lines), income_df(spark), str(tmp_path / name)).tables

    root, old = str(tmp_path / "reports"), tables("old", EDGE_LINES)
    assert update_reports(spark, old, root).count() == stored_reports(spark, root).count()
    assert update_reports(spark, old, root).isEmpty()
    fewer = [line for line in EDGE_LINES if line[1] != 104]  # the NIRO with a range of 239
    changed = {tuple(row) for row in update_reports(spark, tables("new", fewer), root).collect()}
    assert changed == {("model_count", "WA", "Birch", "NIRO", None, 2.0, 1.0), ("mean_range", None, None, None, "2020 KIA NIRO", 132.5, 26.0)}


def test_dependencies_are_those_of_a_plain_search(spark):
    draw, columns = random.Random(2), ["county", "city", "state", "make"]
    rows = []
    for i in range(400):
        city = draw.randrange(12)
        county = city // 3 if draw.random() > 0.005 else 9
        rows.append({"source_file": "f", "source_line": i, "city": str(city), "county": str(county), "state": draw.choice("ab"), "make": f"{county}{city % 2}"})
        if draw.random() < 0.15:
            rows[-1][draw.choice(columns)] = draw.choice([None, "x"])
    table = spark.createDataFrame([tuple(row.get(c) for c in REGISTRATION_COLUMNS) for row in [*rows, rows[0]]], REGISTRATIONS_SCHEMA)
    for tolerance in (0.01, 0.3):
        expected = {}
        for column in columns:
            for size in range(4):
                for members in combinations(sorted(set(columns) - {column}), size):
                    if any(dependent == column and set(known) <= set(members) for dependent, known in expected):
                        continue
                    groups = defaultdict(Counter)
                    for row in rows:
                        if None not in (key := tuple(row[m] for m in members)) and row[column] is not None:
                            groups[key][row[column]] += 1
                    n = sum(sum(group.values()) - max(group.values()) for group in groups.values())
                    if n <= tolerance * len(rows):
                        expected[column, members] = n
        found = {(r["dependent"], tuple(filter(None, r["determinants"].split(",")))): r["exceptions"] for r in column_dependencies(table, [columns], tolerance).collect()}
        assert found == expected


def test_sites_are_chosen_as_one_after_the_other(spark):
    draw = random.Random(4)
    places = [(round(-179.9 + draw.random() * 4, 4) - (0 if i % 2 else -355.5), round(60 + draw.random() * 3, 4)) for i in range(60)]
    places = [(lon if lon < 0 else lon - 360, lat) for lon, lat in places]  # the reader takes western longitudes only
    vehicles = Counter(draw.choices(places, k=300))
    lines = [{"source_file": "f", "source_line": i, "dol_vehicle_id": i, "electric_vehicle_type": "Battery (BEV)", "vehicle_location": f"POINT ({lon:.4f} {lat:.4f})"} for i, (lon, lat) in enumerate(vehicles.elements())]
    lines += [{"source_file": "f", "source_line": 900, "dol_vehicle_id": 900, "electric_vehicle_type": "Hybrid (PHEV)", "vehicle_location": "POINT (-100.5 40.5)"}]
    raw = spark.createDataFrame([tuple(line.get(c) for c in REGISTRATION_COLUMNS) for line in lines], REGISTRATIONS_SCHEMA)

    def km(a, b):
        (x, y), (u, v) = ([math.radians(n) for n in point] for point in (a, b))
        return 6371 * math.acos(min(1, math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)))

    left, expected = dict(vehicles), []
    while left:
        served = {site: [p for p in left if km(site, p) <= 50] for site in vehicles}
        site = min(served, key=lambda s: (-sum(left[p] for p in served[s]), s))
        expected.append((*site, sum(left.pop(p) for p in served[site])))
    found = place_charging_sites(raw, 50).orderBy("site").collect()
    assert [(float(r["longitude"]), float(r["latitude"]), r["newly_served"]) for r in found] == expected
    assert [r["site"] for r in found] == list(range(1, len(found) + 1)) and found[-1]["served_share"] == 1
    assert place_charging_sites(raw.where("false")).isEmpty()
