"""Raw quote records to bronze quotes.

Steps, each a lazy transform:

1. fill the header (code, codein, name) of every record from the first record of its fetch
   (lowest ``pos``, then lowest ``record_id``), NULL values included;
2. type the six price fields as DOUBLE (decimal text only) and the epoch text as an instant;
3. keep one quote per (code, codein, day): the latest instant, then the lowest
   feed_id, fetch_id, pos, record_id. NULL keys form their own group; codes are compared as sent.

Only the final sort for presentation is a global operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import decimal_or_null, epoch_seconds, epoch_to_instant, epoch_utc_day, local_day
from quotelake.operators import deduplicate, fill_from_first
from quotelake.operators.ranking import number_rows_spread
from quotelake.tables import BRONZE_COLUMNS, HEADER_FIELDS, PRICE_FIELDS

# Which record of a fetch is its first, and which quote of a group wins.
FETCH_ORDER = ("pos", "record_id")
BRONZE_KEYS = ("code", "codein", "day")


def bronze_order() -> list[Column]:
    """Latest instant first (NULL last), then lowest feed_id, fetch_id, pos, record_id."""
    return [F.col("datetime").desc_nulls_last(), "feed_id", "fetch_id", "pos", "record_id"]


def newest_first() -> list[Column]:
    """Presentation order of bronze tables: newest first, NULL last, then ids."""
    return [F.col("datetime").desc_nulls_last(), F.col("feed_id"), F.col("fetch_id"), F.col("pos"), F.col("record_id")]


def fill_header(records: DataFrame, by: Sequence[str] = ("fetch_id",), order_by: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """Header fields of each record replaced by those of the first record of its fetch."""
    return fill_from_first(records, HEADER_FIELDS, order_by=order_by, by=by)


def type_prices(df: DataFrame) -> DataFrame:
    """The six price fields as DOUBLE: decimal text after trimming, else NULL."""
    return df.withColumns({c: decimal_or_null(c) for c in PRICE_FIELDS})


def type_quotes(df: DataFrame, tz: str | None = None) -> DataFrame:
    """Prices as DOUBLE plus ``datetime`` (instant of the epoch text) and ``day`` (its UTC date).

    With ``tz`` given, ``local_day`` (the date on that zone's wall clock) is added as well.
    ``timestamp`` stays the text that was sent.
    """
    secs = epoch_seconds("timestamp")
    extra = {"datetime": epoch_to_instant(secs), "day": epoch_utc_day(secs)}
    if tz is not None:
        extra["local_day"] = local_day(secs, tz)
    return type_prices(df).withColumns(extra)


def typed_records(records: DataFrame, tz: str | None = None) -> DataFrame:
    """Every raw record, header-filled per fetch and typed; nothing is dropped."""
    return type_quotes(fill_header(records), tz)


def bronze_from_typed(typed: DataFrame, keys: Sequence[str] = BRONZE_KEYS, order: Sequence[Column | str] | None = None) -> DataFrame:
    """One row per ``keys`` group of typed records, by the bronze order unless ``order`` is given."""
    return deduplicate(typed, keys, order if order is not None else bronze_order())


def bronze_quotes(records: DataFrame) -> DataFrame:
    """Bronze quotes of raw records: one per (code, codein, UTC day), unsorted."""
    return bronze_from_typed(typed_records(records)).select(*BRONZE_COLUMNS)


def bronze_rows_with_day(records: DataFrame) -> DataFrame:
    """Bronze quotes plus their UTC ``day``, the input of the bronze reports."""
    return bronze_from_typed(typed_records(records)).select(*BRONZE_COLUMNS, "day")


def bronze_local_day(records: DataFrame, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Bronze quotes with days cut on the wall clock of ``tz``: one per (code, codein, local_day)."""
    typed = typed_records(records, tz)
    return bronze_from_typed(typed, ("code", "codein", "local_day")).select(*BRONZE_COLUMNS, "local_day")


def bronze_quotes_per_feed(records: DataFrame, with_day: bool = False) -> DataFrame:
    """One typed quote per (feed_id, code, codein, UTC day), so providers can be compared."""
    order = [F.col("datetime").desc_nulls_last(), "fetch_id", "pos", "record_id"]
    kept = bronze_from_typed(typed_records(records), ("feed_id", "code", "codein", "day"), order)
    return kept.select(*BRONZE_COLUMNS, *(["day"] if with_day else []))


def rank_in_bronze_groups(records: DataFrame) -> DataFrame:
    """Every typed record numbered within its (code, codein, day) group in the bronze order."""
    needed = typed_records(records).select("record_id", *BRONZE_KEYS, "datetime", "feed_id", "fetch_id", "pos")
    return number_rows_spread(needed, BRONZE_KEYS, bronze_order(), "n").select("record_id", *BRONZE_KEYS, "n")


def _running_winners(typed: DataFrame, within: Sequence[Column | str]) -> DataFrame:
    """Records that were the first of their group, in the bronze order, among all landed up to their own landing."""
    rank = F.struct(
        F.col("datetime").isNull(), -F.unix_micros("datetime"), "feed_id", "fetch_id", "pos", "record_id"
    )
    so_far = Window.partitionBy(*within).orderBy("landed_at")  # records that land together see one another
    return typed.withColumn("__best", F.min(rank).over(so_far)).where(F.col("__best") == rank).drop("__best")


def bronze_quote_history(records: DataFrame) -> DataFrame:
    """Every version of each bronze quote with the span of landing times in which it was current.

    A version ends when a record that comes before it in the bronze order lands; the open ones
    (``valid_to`` NULL) are the bronze quotes. Winners are found per landing hour first, since a record that loses
    within its hour is never current: so a pair-day that very many records enter is spread over tasks.
    """
    typed = typed_records(records).where(F.col("landed_at").isNotNull())
    hour = F.floor(F.unix_seconds("landed_at") / 3600)
    winners = _running_winners(_running_winners(typed, [*BRONZE_KEYS, hour]), BRONZE_KEYS)
    following = F.lead("landed_at").over(Window.partitionBy(*BRONZE_KEYS).orderBy("landed_at"))
    return winners.select(
        "record_id", "feed_id", "code", "codein", "day", "datetime", "ask", "bid",
        F.col("landed_at").alias("valid_from"), following.alias("valid_to"),
    )


def checked_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Typed records with clean codes, the currencies' names and ``reasons``, why one can't be a silver quote.

    Codes lose outer blanks and a-z become A-Z. The list of currencies is looked up by code.
    """
    clean = lambda c: F.translate(F.trim(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    typed = typed_records(records).withColumns({c: clean(c) for c in ("code", "codein")})
    listed = deduplicate(codes, ["code"], ["name"])
    for code, name in (("code", "base_name"), ("codein", "quote_name")):
        typed = typed.join(listed.select(F.col("code").alias(code), F.col("name").alias(name)), code, "left")
    faults = {
        "unknown_code": F.col("base_name").isNull(),
        "unknown_codein": F.col("quote_name").isNull(),
        "no_datetime": F.col("datetime").isNull(),
        "bid_not_positive": ~F.coalesce(F.col("bid") > 0, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in faults.items()]))
    return typed.withColumn("reasons", reasons)


def silver_quotes(checked: DataFrame) -> DataFrame:
    """One valid quote per pair and UTC day of ``checked_records``."""
    valid = checked.where(F.size("reasons") == 0)
    return bronze_from_typed(valid).select(
        "code", "codein", "day", "base_name", "quote_name", "datetime", "ask", "bid", "high", "low", "feed_id", "record_id"
    )
