"""Joins on composite keys where NULL either matches NULL or matches nothing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]
) -> Column:
    """``left.k <=> right.k`` for every key pair: NULL keys match each other."""
    conds = [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(left_keys, right_keys)]
    return reduce(lambda a, b: a & b, conds)


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` equal no row of ``keys_df``; a NULL key never matches."""
    renamed = keys_df.select(*[keys_df[k].alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [df[k] == renamed[f"__k_{k}"] for k in keys])
    return df.join(renamed, cond, "left_anti")

