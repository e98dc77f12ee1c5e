"""Typing provider text as numbers.

Providers send prices as text such as ``'5.25'``, ``' 5.25 '``, ``'1e3'``, ``'n/a'``, ``''`` or ``'5,25'``.
Only a plain decimal number (optional sign, optional exponent) is a number; everything else is NULL.
A plain cast would also accept ``'Infinity'`` or ``'1.5d'`` and, under ANSI mode, raise on the rest,
so the text is matched first and cast only when it is a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent: 5, 5.25, .5, 5., -1.2e-7.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_or_null(text: Column | str) -> Column:
    """DOUBLE denoted by ``text`` after trimming blanks, else NULL."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast("double"))
