"""Which columns of the extract determine which others, apart from a few exceptions.

This checks how the warehouse splits the extract into tables: a column belongs
into the table whose key determines it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.plans.cleaning import LINE_KEY, remove_repeated_lines
from evmart.session import stored

PLACE = ["postal_code", "county", "city", "state", "legislative_district", "vehicle_location", "electric_utility", "census_tract_2020"]
VEHICLE = ["model_year", "make", "model", "electric_vehicle_type", "cafv_eligibility", "electric_range", "base_msrp"]


def exceptions(values: DataFrame, candidates: Sequence[tuple[tuple[int, ...], int]]) -> dict[int, int]:
    """For each candidate, a set of columns and another column, the fewest lines to leave out so that it holds.

    ``values`` has the distinct rows as arrays of text, and ``n``, how many
    lines each stands for. Lines without a value in any of the columns don't
    count. All candidates are measured in one pass.
    """
    listed = ", ".join(f"struct({i} AS id, cast(array({', '.join(map(str, members))}) AS array<int>) AS members, {column} AS column)" for i, (members, column) in enumerate(candidates))
    rows = values.select("n", "row", F.explode(F.expr(f"array({listed})")).alias("c"))
    rows = rows.select("n", F.col("c.id").alias("id"), F.expr("transform(c.members, i -> row[i])").alias("key"), F.expr("row[c.column]").alias("value"))
    rows = rows.where("value IS NOT NULL AND NOT exists(key, x -> x IS NULL)")
    counts = rows.groupBy("id", "key", "value").agg(F.sum("n").alias("n"))
    # Of the lines that agree in the set, those with the commonest value may stay.
    left_out = counts.groupBy("id", "key").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("id").agg(F.sum("n").alias("n"))
    found = dict(left_out.collect())  # a row for each candidate
    return {i: found.get(i, 0) for i in range(len(candidates))}


def column_dependencies(raw: DataFrame, groups: Sequence[Sequence[str]] = (PLACE, VEHICLE), tolerance: float = 0.01) -> DataFrame:
    """Minimal sets of columns that determine another one of their group, with at most ``tolerance`` of all lines as exceptions.

    Small sets are tried first; a set is left out once part of it will do.
    Lines are first reduced to their distinct values, so the search doesn't
    grow with repeated ones.
    """
    lines = stored(remove_repeated_lines(raw.select(*LINE_KEY, *[column for group in groups for column in group])))
    allowed = lines.count() * tolerance
    found = []
    for group in groups:
        row = F.array(*[F.col(column).cast("string") for column in group]).alias("row")
        values = stored(lines.groupBy(*group).agg(F.count("*").alias("n")).select(row, "n"))
        minimal: dict[int, list[set[int]]] = {column: [] for column in range(len(group))}
        for size in range(len(group)):
            candidates = [
                (members, column)
                for column, sets in minimal.items()
                for members in combinations([i for i in range(len(group)) if i != column], size)
                if not any(part <= set(members) for part in sets)
            ]
            if not candidates:
                break
            for i, n in exceptions(values, candidates).items():
                members, column = candidates[i]
                if n <= allowed:
                    minimal[column].append(set(members))
                    found.append((group[column], ",".join(sorted(group[m] for m in members)), n))
    return raw.sparkSession.createDataFrame(found, "dependent string, determinants string, exceptions long")
