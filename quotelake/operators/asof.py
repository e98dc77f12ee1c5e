"""Look up the latest known value at a time, such as the exchange rate on a payment day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.keys import null_safe_join_condition


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str, columns: Sequence[str]) -> DataFrame:
    """``left`` with ``columns`` of the latest ``right`` row whose ``on`` is not after its own, within ``by``.

    ``right`` holds at most one row per ``by`` and ``on``. NULL keys match nothing; without a match the columns
    are NULL. Every distinct (key, time) of ``left`` is looked up once, so a key with very many rows is as cheap as
    any other: a window over one key holds its distinct times, which for days is the length of the calendar.
    Rows then fetch their answer with an equality join.
    """
    keys = [*by, on]
    known = right.select(*keys, F.struct(*columns).alias("__found"))
    asked = left.select(*keys).distinct().withColumn("__found", F.lit(None).cast(known.schema["__found"].dataType))
    times = known.unionByName(asked).dropna(subset=keys).groupBy(*keys).agg(F.any_value("__found", True).alias("__found"))
    latest = F.last("__found", ignorenulls=True).over(Window.partitionBy(*by).orderBy(on))
    answers = times.select(*[F.col(k).alias(f"__{k}") for k in keys], latest.alias("__latest"))
    joined = left.join(answers, null_safe_join_condition(left, answers, keys, [f"__{k}" for k in keys]), "left")
    return joined.select(*left.columns, *[F.col(f"__latest.{c}").alias(c) for c in columns])
