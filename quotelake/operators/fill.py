"""Copy header fields from the first record of a group onto every record of the group.

Providers send the currency header (code, codein, name) in the first record of a response only,
or send stale values later on. The fill replaces each listed column, on every row, with the value
of the group's first row by ``order_by`` - NULL included, so it is not a forward fill.

The first row is found with an aggregate (``min_by`` over the ordering struct), which Spark
combines map-side, and joined back on the group keys. A group that holds a large share of the rows
therefore never lands in one task: the aggregate is partial, and the join of the records against
one header row per key is split by adaptive skew-join handling when a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.keys import null_safe_join_condition

_HEADER = "__header"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_row_header(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """One row per ``by`` group with the ``columns`` of its first row by ``order_by``."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*_cols(order_by)))
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(first.alias(_HEADER)).select(
        *by, *[F.col(f"{_HEADER}.{c}").alias(c) for c in columns]
    )


def fill_from_first(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``columns`` on every row with the values of the first row of its ``by`` group.

    Column order and types are kept. With no ``by`` the whole table is one group and each filled
    value is a scalar subquery over the single header row.
    """
    header = first_row_header(df, columns, order_by, by)
    if not by:
        return df.select(*[header.select(c).scalar().alias(c) if c in columns else F.col(c) for c in df.columns])
    renamed = header.select(*[F.col(k).alias(f"__by_{k}") for k in by], *[F.col(c).alias(f"__first_{c}") for c in columns])
    rest = df.drop(*columns)
    cond = null_safe_join_condition(rest, renamed, by, [f"__by_{k}" for k in by])
    joined = rest.join(renamed, cond, "left")
    return joined.select(
        *[F.col(f"__first_{c}").alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def first_values(df: DataFrame, columns: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Exactly one row: ``columns`` of the table's first row by ``order_by``; NULLs are not skipped."""
    return first_row_header(df, columns, order_by)
