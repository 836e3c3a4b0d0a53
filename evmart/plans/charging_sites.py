"""Where to build fast chargers, and in which order, until every battery vehicle has one nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import latitude_from_point, longitude_from_point
from evmart.plans.registrations import latest_line_per_vehicle
from evmart.session import stored

EARTH_KM = 6371.0
POINT = ["longitude", "latitude"]


def surface_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance along the surface of the earth, taken as a sphere."""
    lat_a, lat_b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2)) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def points_nearby(points: DataFrame, km: float) -> DataFrame:
    """(site, point, weight) for all points at most ``km`` apart, each with itself included.

    Space is cut into cubes with sides as long as the greatest straight
    distance, so a point's neighbours lie in its own cube or one next to it.
    This holds near the poles and across the date line too.
    """
    lon, lat = F.radians(F.col("point.longitude").cast("double")), F.radians(F.col("point.latitude").cast("double"))
    side = max(2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)) * 1.000001, 0.001)
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(EARTH_KM * axis / side).alias(name) for axis, name in zip(place, "xyz", strict=True)]
    cubes = points.select("point", "weight", *cube)
    sites = cubes.select(F.col("point").alias("site"), "x", "y", "z")
    for axis in "xyz":
        sites = sites.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    ends = [F.col(f"{end}.{axis}").cast("double") for end in ("site", "point") for axis in POINT]
    return sites.join(cubes, ["x", "y", "z"]).where(surface_km(*ends) <= km).select("site", "point", "weight")


def place_charging_sites(raw: DataFrame, km: float = 50.0) -> DataFrame:
    """Sites in the order in which each serves most vehicles that none before it does.

    Only the next best site counts in each step, but steps far apart don't
    touch each other. A site that beats all others that reach any of its
    unserved vehicles will be chosen with just these, whatever is chosen
    elsewhere before it. Each round therefore chooses all such sites at once.
    """
    columns = ["dol_vehicle_id", "source_file", "source_line", "electric_vehicle_type", "vehicle_location"]
    latest = latest_line_per_vehicle(raw.select(*columns)).where(F.contains("electric_vehicle_type", F.lit("(BEV)")))
    located = latest.select(longitude_from_point("vehicle_location").alias("longitude"), latitude_from_point("vehicle_location").alias("latitude"))
    points = stored(located.dropna().groupBy(F.struct(*POINT).alias("point")).agg(F.count("*").alias("weight")))
    reach = stored(points_nearby(points, km))
    chosen = None
    while not reach.isEmpty():
        served = reach.groupBy("site").agg(F.sum("weight").alias("served"), F.count("*").alias("points"))
        ranked = stored(reach.join(served, "site"))
        best = ranked.groupBy("point").agg(F.min(F.struct(-F.col("served"), "site"))["site"].alias("best"))
        wins = ranked.join(best, "point").where("site = best").groupBy("site", "served", "points").agg(F.count("*").alias("won"))
        new = stored(wins.where("won = points").select("site", "served"))
        chosen = new if chosen is None else chosen.unionByName(new)
        gone = reach.join(new, "site", "left_semi").select("point").distinct()
        reach = stored(reach.join(gone, "point", "left_anti"))
    if chosen is None:
        return raw.sparkSession.createDataFrame([], "site int, longitude decimal(10,6), latitude decimal(10,6), newly_served long, served_share double")
    # However many vehicles there are, only so many sites fit on the earth that none serves another: one task can order them.
    order = Window.orderBy(F.desc("served"), "site")
    so_far = F.sum("served").over(order.rowsBetween(Window.unboundedPreceding, 0))
    place = [F.col(f"site.{axis}").cast("decimal(10,6)").alias(axis) for axis in POINT]
    share = so_far / F.sum("served").over(Window.partitionBy())
    return chosen.select(F.row_number().over(order).alias("number"), *place, F.col("served").alias("newly_served"), share.alias("served_share")).withColumnRenamed("number", "site")
