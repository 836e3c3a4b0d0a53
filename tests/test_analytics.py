"""ZIP-linked county clusters, location hot spots and range imputation, against simple brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from evmart import jobs
from evmart.operators.graph import connected_components
from evmart.plans import modeling as M


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for group, node in pairs:
        find(node)
        by_group.setdefault(group, []).append(node)
    for nodes in by_group.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        least = min(nodes)
        for node in nodes:
            out[node] = (least, len(nodes))
    return out


def test_components_of_a_very_long_chain(spark):
    links = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    got = connected_components(links, "a", "b")
    assert got.count() == 3001 and got.where("component != 0").isEmpty()


def test_components_on_sample_tables(spark, small_dir):
    clean = jobs.clean_registrations(spark, small_dir).where("county is not null and state is not null")
    pairs = [(r.postal_code, (r.state, r.county)) for r in clean.select("postal_code", "state", "county").distinct().collect()]
    expected = union_find_components(pairs)
    got = {(r.state, r.county): ((r.component_state, r.component_county), r.component_size)
           for r in jobs.zip_county_components(spark, small_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_imputation_beats_the_make_and_type_baseline(spark, data_root, folder):
    data_dir = str(data_root / folder)
    tables = jobs.warehouse(spark, data_dir).tables
    known = tables["vehicles"].where("electric_range > 0").join(tables["vehicle_types"], "vehicle_type_id")
    labels = known.select("vehicle_type_id", "make", "model", "ev_type", F.col("electric_range").cast("double").alias("y"))
    types = sorted(r.vehicle_type_id for r in labels.select("vehicle_type_id").distinct().collect())
    rng = random.Random(11)
    held = set(rng.sample(types, len(types) // 5))
    held_df = spark.createDataFrame([(t,) for t in held], "vehicle_type_id string")
    train = labels.join(F.broadcast(held_df), "vehicle_type_id", "left_anti")
    test = labels.join(F.broadcast(held_df), "vehicle_type_id", "left_semi")

    hidden = F.when(~F.col("vehicle_type_id").isin(held), F.col("electric_range"))
    predicted = M.impute_missing_range({**tables, "vehicles": tables["vehicles"].withColumn("electric_range", hidden)})
    model_err = test.join(predicted, "vehicle_type_id").agg(F.avg(F.abs(F.col("y") - F.col("predicted_range")))).first()[0]

    by_make_type = train.groupBy("make", "ev_type").agg(F.avg("y").alias("b1"))
    by_type = train.groupBy("ev_type").agg(F.avg("y").alias("b2"))
    base = test.join(by_make_type, ["make", "ev_type"], "left").join(by_type, "ev_type", "left")
    base_err = base.agg(F.avg(F.abs(F.col("y") - F.coalesce("b1", "b2")))).first()[0]
    assert model_err <= base_err

    full = jobs.impute_missing_range(spark, data_dir)
    assert full.where("predicted_range < 0 or predicted_range is null").count() == 0
    assert full.select("vehicle_type_id").distinct().count() == full.count()
