"""Joins on group keys where null is a group of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two per-group results on ``keys`` with null-safe equality.

    Spark still plans this as a hash-partitioned equi-join (the null flag
    becomes part of the key); the output has the keys once.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"_rk_{k}" for k in keys])
