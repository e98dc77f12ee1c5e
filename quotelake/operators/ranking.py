"""Ranking within groups: number rows, keep one row per key, newest rows.

``deduplicate`` is ``row_number() = 1`` over a window. Catalyst plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task keeps only its best row per
key before anything moves: a hot key costs one row per map task, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.keys import null_safe_join_condition
from quotelake.sources.lake import new_run_root

_RANK = "__rank"


def order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    """Columns for ordering; names sort ascending with NULLs first, as SQL does."""
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column], name: str = "n"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` (NULLs form their own group)."""
    w = Window.partitionBy(*keys).orderBy(*order_columns(order_by))
    return df.withColumn(name, F.row_number().over(w))


def deduplicate(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group by ``order_by``; all columns unchanged."""
    return number_rows(df, keys, order_by, _RANK).where(F.col(_RANK) == 1).drop(_RANK)


def latest_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_columns(order_by)).limit(n)


def number_rows_spread(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], name: str = "n"
) -> DataFrame:
    """``number_rows`` for groups too large for one task; ``order_by`` must make rows unique.

    Rows are sorted globally by (keys, order) with a range shuffle, which cuts a hot group across several tasks,
    and stored with the task and the place they got: sorting again could cut elsewhere. A row's number is its
    place in its task's run of the group plus the size of the group's runs in earlier tasks. Those running
    totals come from a small aggregate with one row per (group, task); a join brings them back. The stored table
    lies in the lake's folder of this run.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*keys, *order_columns(order_by))
    path = f"{new_run_root(spark, 'numbered')}/sorted"
    ordered.withColumns({"__task": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}).write.parquet(path)
    rows = spark.read.parquet(path)
    runs = rows.groupBy(*keys, "__task").agg(F.count(F.lit(1)).alias("__size"), F.min("__place").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    runs = runs.select(*[F.col(k).alias(f"__run_{k}") for k in keys], F.col("__task").alias("__run___task"), "__first", "__before")
    same = [*keys, "__task"]
    joined = rows.join(runs, null_safe_join_condition(rows, runs, same, [f"__run_{k}" for k in same]))
    number = (F.col("__before") + F.col("__place") - F.col("__first") + 1).cast("int")
    return joined.select(*df.columns, number.alias(name))
