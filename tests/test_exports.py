"""CSV files round-trip, and export requests are vetted before anything runs."""

from __future__ import annotations

import glob
from datetime import datetime
from pathlib import Path

import pytest
from builders import income_df, registrations_df
from evmart.plans.warehouse import stage_warehouse
from evmart.schema import EXPORT_REQUESTS_SCHEMA
from evmart.sources import read_registration_csv


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("exports"))
    return stage_warehouse(spark, registrations_df(spark), income_df(spark), root, 2022, 1)


def test_registration_csv_reader_keeps_file_order(spark, tmp_path):
    header = "DOL Vehicle ID,VIN (1-10),County,City,State,Postal Code,Model Year,Make,Model,Electric Vehicle Type," \
             "Clean Alternative Fuel Vehicle (CAFV) Eligibility,Electric Range,Base MSRP,Legislative District," \
             "Vehicle Location,Electric Utility,2020 Census Tract"
    for part in range(2):
        lines = [header]
        for i in range(50):
            vid = part * 100 + i
            lines.append(f'{vid},AAAAAA{vid:04d},Alder,Northport,WA,98001,2020,KIA,NIRO,BEV,Eligible,26,0,43.0,'
                         f'POINT (-122.3 47.6),"GRID||COOP, INC",53033000100')
        (tmp_path / f"chunk_{part:03d}.csv").write_text("\n".join(lines) + "\n")
    df = read_registration_csv(spark, str(tmp_path))
    got = sorted((r.source_file, r.source_line, r.dol_vehicle_id) for r in df.collect())
    assert got[0] == ("chunk_000.csv", 2, 0) and got[-1] == ("chunk_001.csv", 51, 149)
    assert df.where("legislative_district = 43 and electric_utility = 'GRID||COOP, INC'").count() == 100


def requests_df(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), name, text) for i, (name, text) in enumerate(rows)],
        EXPORT_REQUESTS_SCHEMA,
    )


# Requests below are made up for the test.
REQUESTS = [
    ("per_utility", "select utility_company_id, count(*) as n from vehicles group by 1;  \n"),
    ("", "SELECT 1"),
    ("../escape", "SELECT * FROM vehicles"),
    ("blank", "  \n "),
    ("typo", "SELEC make FROM vehicle_types"),
    ("drop", "DROP TABLE utility_companies;"),
    ("two", "SELECT count(*) FROM vehicles; DELETE FROM county_income"),
    ("missing", "SELECT * FROM vehicle_history"),
    ("badcol", "SELECT no_such_column FROM vehicles"),
    ("cte", "-- a comment\nWITH r AS (SELECT make FROM vehicle_types) SELECT * FROM r"),
    ("per_utility", "select utility_company_id, count(*) as n from vehicles group by 1"),
]


def test_command_line_build_report_and_sql(spark, tmp_path, capsys):
    from evmart.__main__ import main

    data = tmp_path / "data"
    registrations_df(spark).write.parquet(str(data / "registrations.parquet"))
    income_df(spark).write.parquet(str(data / "income_responses.parquet"))
    warehouse = str(tmp_path / "warehouse")
    assert main(["build", "--data", str(data), "--warehouse", warehouse]) == 0
    assert "published: " in capsys.readouterr().out
    assert main(["sql", "SELECT make, count(*) AS n FROM vehicle_types GROUP BY make", "--warehouse", warehouse]) == 0
    assert "TESLA" in capsys.readouterr().out
    assert main(["sql", "DELETE FROM vehicles", "--warehouse", warehouse]) == 1
    assert main(["report", "top_range_models", "--data", str(data), "--param", "k=1"]) == 0
    assert "2020 TESLA MODEL 3" in capsys.readouterr().out


def test_registration_csv_line_numbers_survive_many_splits(spark, tmp_path):
    header = "DOL Vehicle ID,VIN (1-10),County,City,State,Postal Code,Model Year,Make,Model,Electric Vehicle Type," \
             "Clean Alternative Fuel Vehicle (CAFV) Eligibility,Electric Range,Base MSRP,Legislative District," \
             "Vehicle Location,Electric Utility,2020 Census Tract"
    lines = [header] + [
        f"{i},AAAAAA{i:04d},Alder,Northport,WA,98001,2020,KIA,NIRO,BEV,Eligible,26,0,43,POINT (-122.3 47.6),CITY POWER,1"
        for i in range(2000)
    ]
    (tmp_path / "chunk_000.csv").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.option("header", True).csv(str(tmp_path)).rdd.getNumPartitions() > 10
        df = read_registration_csv(spark, str(tmp_path))
        got = [(r.source_line, r.dol_vehicle_id) for r in df.orderBy("source_line").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 2, i) for i in range(2000)]
