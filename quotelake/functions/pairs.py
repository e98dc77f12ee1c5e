"""Currency pair names as people type them: ``'eur-brl'``, ``' EUR/BRL '``, ``'EUR-BRL'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_TEXT = r"^[A-Z]{3}-[A-Z]{3}\z"


def normalize_pair(pair: Column | str) -> Column:
    """``CODE-CODEIN`` in upper case, '/' read as '-', or NULL if it is not two three-letter codes."""
    p = F.col(pair) if isinstance(pair, str) else pair
    norm = F.translate(F.upper(F.trim(p)), "/", "-")
    return F.when(norm.rlike(PAIR_TEXT), norm)
