"""Column expressions shared by every job. All but those over JSON bodies run inside Spark's generated code."""

from quotelake.functions.numbers import DECIMAL_TEXT, decimal_or_null
from quotelake.functions.times import (
    epoch_seconds,
    epoch_to_instant,
    epoch_to_wall_clock,
    epoch_utc_day,
    format_epoch,
    instant_utc_day,
    local_day,
    parse_offset_timestamp,
    seconds_between,
)
from quotelake.functions.pairs import normalize_pair
from quotelake.functions.json import body_fields, body_outcome, body_records

__all__ = [
    "DECIMAL_TEXT",
    "decimal_or_null",
    "epoch_seconds",
    "epoch_to_instant",
    "epoch_to_wall_clock",
    "epoch_utc_day",
    "format_epoch",
    "instant_utc_day",
    "local_day",
    "parse_offset_timestamp",
    "seconds_between",
    "normalize_pair",
    "body_fields",
    "body_outcome",
    "body_records",
]
