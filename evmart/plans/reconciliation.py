"""What becomes of every line of the extract on its way into the warehouse, and how lines can be placed that it drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.functions import zero_pad
from evmart.plans.cleaning import LINE_KEY, remove_repeated_lines
from evmart.plans.registrations import normalised_label
from evmart.session import stored


def load_reconciliation(raw: DataFrame, income: DataFrame) -> DataFrame:
    """Account for all lines, file by file.

    Each line counts under the first reason that keeps it out of the fact
    table, or as loadable. Unlike the load, this never stops at a fault.
    """
    matches = stored(income.groupBy("county", "state").agg(F.count("*").alias("matches")))
    lines = remove_repeated_lines(raw.select(*LINE_KEY, "postal_code", "census_tract_2020", "county", "state")).join(matches, ["county", "state"], "left")
    fate = F.when(F.col("postal_code").isNull(), "no_zip").when(F.col("census_tract_2020").isNull(), "no_tract")
    lines = lines.withColumn("fate", fate.when(F.col("matches").isNull(), "no_income").otherwise("loadable_lines"))

    def having(name: str) -> Column:
        return F.count_if(F.col("fate") == name).alias(name)

    counted = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        (F.greatest(F.max("source_line") - 1, F.lit(0)) - F.count_if(F.col("source_line") > 1)).alias("missing_lines"),
        *map(having, ["no_zip", "no_tract", "no_income", "loadable_lines"]),
        F.coalesce(F.sum(F.when(F.col("fate") == "loadable_lines", F.col("matches"))), F.lit(0)).alias("fact_rows"),
    )
    read = raw.groupBy("source_file").agg(F.count("*").alias("rows_read"))
    return read.join(counted, "source_file").select(
        "source_file", "rows_read", (F.col("rows_read") - F.col("lines")).alias("repeated_rows"),
        "missing_lines", "no_zip", "no_tract", "no_income", "loadable_lines", "fact_rows",
    )


def one_county(rows: DataFrame, *keys: str) -> DataFrame:
    """The FIPS code of each key that has exactly one."""
    codes = F.count_distinct("fips_code").alias("codes")
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(codes, F.min("fips_code").alias("fips_code")).where("codes = 1").drop("codes")


def enrich_without_loss(raw: DataFrame, income: DataFrame) -> DataFrame:
    """Every line with the income of its county, found by the first rule that names exactly one.

    'exact': equal county and state; 'near': equal but for case, outer blanks
    and Unicode form; 'tract': the census tract lies in the county. Places are
    matched once for each distinct pair of names, so lines are never moved.
    """
    income = stored(income.select("county", "state", "fips_code", "percapita_income"))
    lines = remove_repeated_lines(raw.select(*LINE_KEY, "dol_vehicle_id", "county", "state", "census_tract_2020"))
    label = {name: normalised_label(name).alias(f"near_{name}") for name in ("county", "state")}
    near = one_county(income.select("fips_code", *label.values()), "near_county", "near_state")
    exact = one_county(income, "county", "state").withColumnRenamed("fips_code", "exact")
    names = stored(lines.select("county", "state").dropna().distinct()).select("county", "state", *label.values())
    by_name = names.join(exact, ["county", "state"], "left").join(near.withColumnRenamed("fips_code", "near"), ["near_county", "near_state"], "left")
    by_name = stored(by_name.select("county", "state", "exact", "near").where("exact IS NOT NULL OR near IS NOT NULL"))

    codes = income.select("fips_code").distinct().groupBy(F.left("fips_code", F.lit(5)).alias("prefix")).agg(F.collect_set("fips_code").alias("codes"))
    tract = zero_pad(F.col("census_tract_2020").cast("string"), 11)
    placed = lines.withColumn("tract", tract).join(by_name, ["county", "state"], "left").join(stored(codes), F.left("tract", F.lit(5)) == F.col("prefix"), "left")
    within = F.filter("codes", lambda code: F.startswith(F.col("tract"), code))
    placed = placed.withColumn("within", F.when(F.size(within) == 1, within[0]))
    fips_code = F.coalesce("exact", "near", "within")
    rule = F.when(F.col("exact").isNotNull(), "exact").when(F.col("near").isNotNull(), "near").when(F.col("within").isNotNull(), "tract").otherwise("none")
    largest = stored(income.groupBy("fips_code").agg(F.max("percapita_income").cast("decimal(10,2)").alias("percapita_income")))
    placed = placed.select(*LINE_KEY, "dol_vehicle_id", fips_code.alias("fips_code"), rule.alias("matched_by"))
    return placed.join(largest, "fips_code", "left").select(*LINE_KEY, "dol_vehicle_id", "fips_code", "percapita_income", "matched_by")
