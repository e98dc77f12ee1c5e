"""Reusable DataFrame transforms. Each takes DataFrames and returns a lazy DataFrame."""

from quotelake.operators.asof import as_of_join
from quotelake.operators.fill import fill_from_first, first_values, first_row_header
from quotelake.operators.ranking import deduplicate, latest_rows, number_rows, order_columns
from quotelake.operators.keys import anti_join_keys, null_safe_join_condition

__all__ = [
    "as_of_join",
    "fill_from_first",
    "first_values",
    "first_row_header",
    "deduplicate",
    "latest_rows",
    "number_rows",
    "order_columns",
    "anti_join_keys",
    "null_safe_join_condition",
]
