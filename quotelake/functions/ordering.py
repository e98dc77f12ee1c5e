"""Orderings packed into one fixed-width DECIMAL(38,0), so ``min_by``/``max_by`` hash-aggregate.

``min_by``/``max_by`` over a struct ordering force Spark into a sort-based aggregate, because
the aggregation buffer is not fixed-width. For the ordering "instant, then id" one decimal does:
microseconds since the epoch need at most 18 digits for years 1-9999, and an id shifted by 2^63
lies in [0, 2^64), which needs 20, so ``micros * 10^20 + shifted id`` orders exactly like the
pair and fits in 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place value of the instant, the shift making ids non-negative, and the largest id (as text,
# since they exceed what a literal long can hold).
ID_SPAN = str(10**20)
ID_SHIFT = str(2**63)
ID_MAX = str(2**63 - 1)


def instant_then_id(ts: str, id_col: str, lowest_id_last: bool = False) -> Column:
    """DECIMAL(38,0) ordering by ``ts`` then ``id_col`` (ascending, or descending id if asked).

    With ``lowest_id_last=True`` the lowest id of an instant gets the largest key, so ``max_by``
    picks the latest instant and, among its rows, the lowest id.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)") * F.lit(ID_SPAN).cast("decimal(38,0)")
    ident = F.col(id_col).cast("decimal(20,0)")
    if lowest_id_last:
        shifted = F.lit(ID_MAX).cast("decimal(20,0)") - ident
    else:
        shifted = ident + F.lit(ID_SHIFT).cast("decimal(20,0)")
    return micros + shifted
