"""Joins of facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_lookup(facts: DataFrame, dimension: DataFrame, on: Sequence[str], keep: Sequence[str], how: str = "inner") -> DataFrame:
    """Add ``keep`` columns of ``dimension`` by null-safe equality on ``on``.

    Null matches null, so a fact row whose attribute is missing still finds
    the dimension member that stands for "missing". Spark knows the size of a
    stored dimension and broadcasts it if it is small.
    """
    keys = dimension.select(*[F.col(c).alias(f"_dim_{c}") for c in on], *keep)
    return facts.join(keys, reduce(and_, [facts[c].eqNullSafe(keys[f"_dim_{c}"]) for c in on]), how).drop(*[f"_dim_{c}" for c in on])
