"""Invariants of a build on the sample tables: dense keys, complete fact rows, masked VINs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evmart import jobs


@pytest.fixture(scope="module")
def staged(spark, data_root):
    return jobs.warehouse(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize(
    "table,key,prefix",
    [("vehicle_types", "vehicle_type_id", "vm"), ("cafv_eligibility", "cafv_id", "cafv"),
     ("utility_companies", "utility_company_id", "uc")],
)
def test_keys_are_dense_from_one(staged, table, key, prefix):
    numbers = sorted(int(r[0][len(prefix):]) for r in staged.tables[table].select(key).collect())
    assert numbers == list(range(1, len(numbers) + 1))


def test_fact_has_one_row_per_enriched_row_and_joins_back(staged):
    t = staged.tables
    enriched = staged.enriched
    assert t["vehicles"].count() == enriched.count()
    restored = (
        t["vehicles"]
        .join(t["vehicle_types"], "vehicle_type_id")
        .join(t["cafv_eligibility"], "cafv_id")
        .join(t["utility_companies"], "utility_company_id")
        .select("dol_vehicle_id", "model_year", "make", "model", "ev_type", "cafv_eligibility",
                F.col("utility_company_name").alias("utility"))
    )
    original = enriched.select("dol_vehicle_id", "model_year", "make", "model", "ev_type", "cafv_eligibility", "utility")
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0


def test_no_visible_vin_prefix(staged):
    vins = staged.tables["vehicles"].select("vin")
    assert vins.where(~F.col("vin").startswith("xxxxxx") & (F.length("vin") >= 6)).count() == 0


def test_every_fact_row_has_a_location_and_a_type(staged):
    t = staged.tables
    assert t["vehicles"].join(t["location_info"], "postal_code", "left_anti").count() == 0
    assert t["vehicles"].join(t["vehicle_types"], "vehicle_type_id", "left_anti").count() == 0
