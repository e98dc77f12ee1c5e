"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame. Jobs that must store a layer
(raw, bronze, quarantine, merges) live in ``quotelake.plans.lake_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import decimal_or_null, epoch_seconds, epoch_to_instant, format_epoch, local_day, parse_offset_timestamp
from quotelake.operators import deduplicate, first_values, latest_rows
from quotelake.plans import bronze as B
from quotelake.plans import catalog as C
from quotelake.plans import records as R
from quotelake.plans import reports as P
from quotelake.plans import responses as S
from quotelake.tables import HEADER_FIELDS, PRICE_FIELDS, read_table

SAO_PAULO = "America/Sao_Paulo"


def target_order() -> list:
    """How the target table orders versions of one key: most recently written, then lowest id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("quote_id")]


TARGET_KEYS = ("code", "codein", "day")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_records")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bronze_rows_with_day(_records(spark, tables_dir))


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "currency_codes")


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_feeds")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_quotes")


# --- feed catalogue -------------------------------------------------------------------------

def pair_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's free-typed pair normalised to CODE-CODEIN and checked against the currency list."""
    return C.pair_normalization(_feeds(spark, tables_dir), _codes(spark, tables_dir))


def feed_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every catalogued feed, found before requests are built."""
    return C.feed_catalog_validation(_feeds(spark, tables_dir), _codes(spark, tables_dir))


# --- raw record audits ----------------------------------------------------------------------

def fill_from_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with code, codein and name copied from the first record of their fetch."""
    filled = B.fill_header(_records(spark, tables_dir))
    return filled.select("record_id", "fetch_id", "pos", *HEADER_FIELDS)


def first_values_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header values of the very first raw record of the table, by fetch and position."""
    return first_values(_records(spark, tables_dir), HEADER_FIELDS, ["fetch_id", "pos", "record_id"])


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records numbered within their pair and UTC day in the order the dedup step keeps them."""
    return B.rank_in_bronze_groups(_records(spark, tables_dir))


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six price fields of each raw record typed from text to DOUBLE."""
    return _records(spark, tables_dir).select("record_id", *[decimal_or_null(c).alias(c) for c in PRICE_FIELDS])


def format_epoch_utc(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each record's epoch text rendered as 'yyyy-MM-dd HH:mm:ss' on the wall clock of ``tz``."""
    recs = _records(spark, tables_dir)
    return recs.select("record_id", format_epoch(epoch_seconds("timestamp"), tz).alias("datetime_text"))


def parse_create_date(spark: SparkSession, tables_dir: str, offset: str = "-03:00") -> DataFrame:
    """The provider's local create_date text read as an instant at its fixed UTC offset."""
    recs = _records(spark, tables_dir).where(F.col("create_date").isNotNull())
    return recs.select("record_id", "create_date", parse_offset_timestamp("create_date", offset).alias("created"))


def calendar_day(spark: SparkSession, tables_dir: str, tz: str = SAO_PAULO) -> DataFrame:
    """Each record's instant and its calendar day on the wall clock of ``tz``."""
    secs = epoch_seconds("timestamp")
    return _records(spark, tables_dir).select(
        "record_id", epoch_to_instant(secs).alias("datetime"), local_day(secs, tz).alias("local_day")
    )


def daily_bid_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday summary per pair and UTC day over every typed record."""
    return R.daily_bid_range(B.typed_records(_records(spark, tables_dir)))


def provider_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the bids of different feeds disagree on the same pair and day."""
    return R.provider_disagreement(B.bronze_quotes_per_feed(_records(spark, tables_dir), with_day=True))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and price column, texts that fail to type as numbers."""
    return R.cast_failure_report(_records(spark, tables_dir))


def epoch_unit_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose epoch text is not usable seconds, per feed and fault kind."""
    return R.epoch_unit_anomalies(_records(spark, tables_dir))


def header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose own header disagrees with their fetch's first record."""
    return R.header_conflicts(_records(spark, tables_dir))


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed more than once for the same fetch and position."""
    return R.replayed_records(_records(spark, tables_dir))


def distinct_quotes_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each feed's landed data repeats."""
    return R.distinct_quotes_per_feed(_records(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than a day after their quote instant."""
    return R.late_landings(_records(spark, tables_dir))


def daily_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, fetches, feeds and replays landed per UTC day."""
    return R.daily_landing_volume(_records(spark, tables_dir))


def stale_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active feeds more than seven days behind the newest quote of all feeds."""
    return R.stale_feeds(_feeds(spark, tables_dir), _records(spark, tables_dir))


def approx_distinct_pairs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct pairs quoted per UTC day."""
    return R.approx_distinct_pairs_per_day(B.typed_records(_records(spark, tables_dir)))


def approx_bid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile bid per pair over every typed record."""
    return R.approx_bid_quantiles(B.typed_records(_records(spark, tables_dir)))


def approx_heavy_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds holding at least one percent of all landed records."""
    return R.heavy_feeds(_records(spark, tables_dir))


# --- bronze and its reports -----------------------------------------------------------------

def bronze_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` bronze quotes built from stored raw records; nothing is written."""
    return latest_rows(B.bronze_quotes(_records(spark, tables_dir)), B.newest_first(), n)


def bronze_local_day(spark: SparkSession, tables_dir: str, tz: str = SAO_PAULO) -> DataFrame:
    """Bronze quotes deduplicated by the calendar day of ``tz`` instead of UTC."""
    return B.bronze_local_day(_records(spark, tables_dir), tz)


def bronze_quotes_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed quote per feed, pair and UTC day."""
    return B.bronze_quotes_per_feed(_records(spark, tables_dir))


def unknown_currency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency codes used in bronze quotes that the currency list lacks."""
    return P.unknown_currency_codes(_bronze(spark, tables_dir), _codes(spark, tables_dir))


def currency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed currency, the pairs quoting it and the days covered."""
    return P.currency_coverage(_bronze(spark, tables_dir), _codes(spark, tables_dir))


def price_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quotes whose prices contradict each other or are not positive."""
    return P.price_sanity_violations(_bronze(spark, tables_dir))


def fiat_weekend_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quotes of fiat pairs dated on a weekend."""
    return P.fiat_weekend_quotes(_bronze(spark, tables_dir), _codes(spark, tables_dir))


def latest_quote_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent bronze quote of every pair."""
    return P.latest_quote_per_pair(_bronze(spark, tables_dir))


def monthly_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics per pair from bronze quotes."""
    return P.monthly_pair_summary(_bronze(spark, tables_dir))


def spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative bid-ask spread per pair from bronze quotes."""
    return P.spread_stats(_bronze(spark, tables_dir))


def crossrate_triangulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct bronze rates against rates implied through a third currency the same day."""
    return P.crossrate_triangulation(_bronze(spark, tables_dir))


def pct_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed day-over-day bid change against the provider's pctChange."""
    return P.pct_change_check(_bronze(spark, tables_dir))


def missing_quote_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pair-days that have no bronze quote."""
    return P.missing_quote_days(_bronze(spark, tables_dir), _codes(spark, tables_dir))


def bid_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bid for every day of each pair's span, the last known bid carried forward."""
    return P.bid_forward_fill(_bronze(spark, tables_dir))


def bronze_quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each bronze quote with the landing-time span in which it was current."""
    return B.bronze_quote_history(_records(spark, tables_dir))


def rolling_bid_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages and volatility of every pair, day by day."""
    return P.rolling_bid_stats(_bronze(spark, tables_dir))


# --- the daily_quotes target table ----------------------------------------------------------

def target_latest(daily: DataFrame) -> DataFrame:
    """The target table reduced to its most recently written row per (code, codein, day)."""
    return deduplicate(daily, TARGET_KEYS, target_order())


def deduplicate_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_quotes with one row per pair and day: the most recently written version."""
    return target_latest(_daily(spark, tables_dir)).select(
        "quote_id", "code", "codein", "day", "bid", "datetime", "updated_at"
    )


def latest_daily_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` rows of daily_quotes (ties by lowest quote_id, NULL instants last)."""
    order = [F.col("datetime").desc_nulls_last(), F.col("quote_id")]
    return latest_rows(_daily(spark, tables_dir), order, n).select("quote_id", "code", "codein", "day", "bid", "datetime")


def daily_quotes_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-days of daily_quotes holding more than one row."""
    daily = _daily(spark, tables_dir)
    return (
        daily.groupBy(*TARGET_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("bid").alias("distinct_bids"),
            F.max("updated_at").alias("latest_update"),
            F.sort_array(F.collect_list("quote_id")).alias("quote_ids"),
        )
        .where(F.col("rows") > 1)
    )


def bronze_vs_target_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-by-key differences between fresh bronze quotes and daily_quotes before a merge."""
    return P.bronze_vs_target_diff(_bronze(spark, tables_dir), target_latest(_daily(spark, tables_dir)))


# --- responses ------------------------------------------------------------------------------

def response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and record count of every fetched response."""
    return S.response_validation(_responses(spark, tables_dir))


def oversized_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses with more records than days requested."""
    return S.oversized_responses(_responses(spark, tables_dir))


def feed_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch history of every catalogued feed."""
    return S.feed_fetch_summary(_responses(spark, tables_dir), _feeds(spark, tables_dir))


def provider_daily_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch success rate per provider."""
    return S.provider_daily_success(_responses(spark, tables_dir), _feeds(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile response latency per provider."""
    return S.latency_quantiles(_responses(spark, tables_dir), _feeds(spark, tables_dir))


def infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union schema of the quote records found in response bodies."""
    return S.infer_record_schema(_responses(spark, tables_dir))


def schema_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys and JSON kinds each provider sends."""
    return S.schema_by_provider(_responses(spark, tables_dir), _feeds(spark, tables_dir))


def bronze_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that cannot become valid bronze quotes, with their reasons (nothing written)."""
    return R.bronze_rejects(_records(spark, tables_dir))


def crossrate_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rates for every pair reachable through chains of quoted bronze pairs."""
    return P.crossrate_closure(_bronze(spark, tables_dir))


# --- single DataFrame steps of the bronze build, as queries of their own ----------------------

def drop_landing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records without the columns bronze does not keep (create_date, landed_at)."""
    return _records(spark, tables_dir).drop("create_date", "landed_at")


def derive_typed_bid(spark: SparkSession, tables_dir: str, layer: str = "bronze") -> DataFrame:
    """Raw records with the bid typed in place and a constant layer label appended."""
    recs = _records(spark, tables_dir)
    return recs.withColumns({"bid": decimal_or_null("bid"), "layer": F.lit(layer)}).select(
        "record_id", "fetch_id", "pos", "bid", "layer"
    )


def header_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records at position 0 of their fetch, the ones that carry the header."""
    return _records(spark, tables_dir).where(F.col("pos") == 0)


def bronze_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze quote, newest first (NULL instants last), ties by feed, fetch, position, record."""
    return B.bronze_quotes(_records(spark, tables_dir)).orderBy(*B.newest_first()).select(
        "record_id", "feed_id", "fetch_id", "pos", "datetime"
    )


def infer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every distinct response's array body, columns and types inferred from the data."""
    from quotelake.sources.bodies import infer_record_table

    return infer_record_table(S.dedupe_responses(_responses(spark, tables_dir)))


def feed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table of the fetch job: active feeds without catalogue problems, one per definition."""
    return C.request_table(_feeds(spark, tables_dir), _codes(spark, tables_dir))


def pair_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: days covered and quoted, feeds quoting it, and its latest bronze bid."""
    records = _records(spark, tables_dir)
    return P.pair_inventory(B.bronze_rows_with_day(records), B.bronze_quotes_per_feed(records))


def pair_day_revisions(spark: SparkSession, tables_dir: str, window_days: int = 20) -> DataFrame:
    """Pair-days that records landed in the last ``window_days`` days (before the newest landing) revised."""
    records = _records(spark, tables_dir)
    window_micros = window_days * 86400 * 1_000_000
    cutoff = records.agg(F.max(F.unix_micros("landed_at")) - window_micros).scalar()
    before = B.bronze_rows_with_day(records.where(F.unix_micros("landed_at") <= cutoff))
    return P.pair_day_revisions(before, B.bronze_rows_with_day(records))
