"""Loads from raw files, with lines set aside or keys kept, and the comparison of versions."""

from __future__ import annotations

from builders import EDGE_LINES, income_df, registrations_df
from evmart.plans.registrations import county_fleet_changes, release_anonymous_counts, repair_vehicle_names
from evmart.plans.versions import warehouse_diff
from evmart.plans.warehouse import stage_warehouse
from evmart.schema import REGISTRATION_CSV_HEADERS
from evmart.sources import read_registrations


def changed(line: tuple, number: int, **values) -> tuple:
    """A line at another place of the file, with other values in some columns."""
    names = ["source_line", "dol_vehicle_id", *list(REGISTRATION_CSV_HEADERS.values())[1:]]
    return tuple({**dict(zip(names, line, strict=True)), "source_line": number, **values}.values())


def test_csv_fields_and_positions_survive_splits(spark, tmp_path):
    # Made-up fields: line breaks, quotes, commas, outer blanks and texts that stand for a missing value.
    cities = ['New\nTown\n\nHill', 'The "Pines"', " Alder ", "Río, Bajo", "n/a", "-NaN", "", "nano"]
    names = list(REGISTRATION_CSV_HEADERS)[::-1]
    for name, header in (("a.csv", names), ("b.csv", names[3:] + names[:3])):
        rows = [",".join(header)]
        for i in range(400):
            values = dict.fromkeys(names, "1") | {"DOL Vehicle ID": str(i), "City": '"' + cities[i % 8].replace('"', '""') + '"'}
            rows.append(",".join(values[h] for h in header))
        (tmp_path / name).write_bytes(("\r\n" if name == "b.csv" else "\n").join(rows).encode() + b"\n\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_registrations(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    kept = [*cities[:4], None, None, None, "nano"]
    found = {(r.source_file, r.source_line): (r.dol_vehicle_id, r.city, r.model_year) for r in got}
    assert len(got) == 800
    assert found == {(f, i + 2): (i, kept[i % 8], 1) for f in ("a.csv", "b.csv") for i in range(400)}


def test_versions_differ_where_rows_do(spark, tmp_path):
    old = stage_warehouse(spark, registrations_df(spark), income_df(spark), str(tmp_path / "a")).tables
    lines = [changed(EDGE_LINES[0], 2, base_msrp=5.0), *EDGE_LINES[2:], changed(EDGE_LINES[2], 30, dol_vehicle_id=300)]
    new = stage_warehouse(spark, registrations_df(spark, lines), income_df(spark), str(tmp_path / "b")).tables
    assert warehouse_diff(old, old).isEmpty()
    got = {(r.table_name, r.key1, r.change) for r in warehouse_diff(old, new).collect()}
    assert got == {("vehicles", "101", "changed"), ("vehicles", "102", "removed"), ("vehicles", "300", "added")}


def test_names_follow_the_vin_pattern(spark):
    lines = [changed(EDGE_LINES[2], 40 + i, vin_1_10="ABCDEFGH12", model=m) for i, m in enumerate(["NIRO", "NIRO", "Niro ", None])]
    lines.append(changed(EDGE_LINES[2], 50, vin_1_10="ABCDEFG", model="OTHER"))
    got = [(r.source_line, r.model, r.right_model) for r in repair_vehicle_names(registrations_df(spark, lines)).collect()]
    assert sorted(got) == [(42, "Niro ", "NIRO"), (43, None, "NIRO")]


def test_fleet_changes_balance(spark, small_dir):
    old, new = (read_registrations(spark, f"{small_dir}/{n}.parquet") for n in ("previous_registrations", "registrations"))
    rows = county_fleet_changes(old, new).collect()
    assert all(r.vehicles_after == r.vehicles_before + r.added + r.moved_in - r.moved_out - r.gone for r in rows)
    assert sum(r.moved_in for r in rows) == sum(r.moved_out for r in rows) > 0


def test_released_groups_are_large_enough(spark, small_dir):
    from evmart import jobs

    clean = jobs.clean_registrations(spark, small_dir)
    rows = release_anonymous_counts(clean, 3).collect()
    assert all(r.vehicle_count >= 3 for r in rows if r.level != "none")
    assert sum(r.vehicle_count for r in rows) == clean.select("dol_vehicle_id").distinct().count()
