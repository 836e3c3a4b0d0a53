"""Comparing two versions of the warehouse.

Generated keys differ from load to load, so rows are identified by what they
mean, and fact rows by the attributes that their keys stand for.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What identifies a row of each table. The fact table's is its vehicle.
IDENTITIES = {
    "county_income": ["fips_code"],
    "location_info": ["postal_code"],
    "cafv_eligibility": ["cafv_eligibility"],
    "utility_companies": ["utility_company_name"],
    "vehicle_types": ["model_year", "make", "model", "ev_type"],
    "vehicles": ["dol_vehicle_id"],
}
GENERATED_KEYS = ["vehicle_type_id", "cafv_id", "utility_company_id"]


def _meanings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key1 to key4, content) of all rows, without generated keys."""
    vehicles = tables["vehicles"]
    for key, dimension in zip(GENERATED_KEYS, ("vehicle_types", "cafv_eligibility", "utility_companies"), strict=True):
        vehicles = vehicles.join(tables[dimension], key, "left")
    parts = []
    for name, identity in IDENTITIES.items():
        rows = vehicles if name == "vehicles" else tables[name]
        keys = [F.col(identity[i]) if i < len(identity) else F.lit(None).cast("string") for i in range(4)]
        content = sorted(c for c in rows.columns if c not in [*identity, *GENERATED_KEYS])
        values = F.array(*[F.col(c).cast("string") for c in content]).cast("array<string>")
        parts.append(rows.select(F.lit(name).alias("table_name"), *[k.alias(f"key{i + 1}") for i, k in enumerate(keys)], values.alias("content")))
    return reduce(DataFrame.unionByName, parts)


def warehouse_diff(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Identities whose rows were added, removed or changed between two versions, repeats counted."""
    keys = ["table_name", "key1", "key2", "key3", "key4"]
    old, new = (_meanings(tables).withColumns({"old": F.lit(a), "new": F.lit(1 - a)}) for tables, a in ((before, 1), (after, 0)))
    counts = old.unionByName(new).groupBy(*keys, "content").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    rows = counts.groupBy(*keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return rows.where("differs").select(*keys, change.alias("change"))
