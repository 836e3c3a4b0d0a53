"""Every job with expected-result SQL returns the same rows as that SQL, on the smallest sample tables."""

from __future__ import annotations

import pytest
from compare import differences, duckdb_connection, rows_of_duckdb, rows_of_spark

from evmart import jobs
from evmart.oracle import oracle_queries

SQL = oracle_queries()


def test_expected_sql_exists_for_core_jobs():
    for name in ["clean_registrations", "vehicle_types", "fact_vehicles", "location_info", "not_null_violations"]:
        assert name in SQL


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, small_dir, name):
    con = duckdb_connection(small_dir)
    expected = rows_of_duckdb(con, SQL[name])
    actual = rows_of_spark(getattr(jobs, name)(spark, small_dir))
    assert differences(actual, expected) == ""


# The default model and makes do not occur in the sample tables, so the same
# statements are also checked with a model and a make that do.
PRESENT = [
    ("model_registrations", {"model": "NOMAD"}, [("'CYBERTRUCK'", "'NOMAD'")]),
    ("model_count_by_county", {"model": "NOMAD"}, [("'CYBERTRUCK'", "'NOMAD'")]),
    ("model_count_top5", {"model": "NOMAD"}, [("'CYBERTRUCK'", "'NOMAD'")]),
    ("types_by_make", {"make": "BRAMWELL"}, [("'FORD'", "'BRAMWELL'")]),
    ("models_by_make", {"make": "BRAMWELL"}, [("'TESLA'", "'BRAMWELL'")]),
]
