"""Every batch job against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from quotelake.plans import jobs as J
from quotelake.plans import lake_jobs as LJ
from quotelake.plans import reference_sql as Q
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_dir

CASES = [
    ("bronze_preview", J.bronze_preview, Q.BRONZE_PREVIEW),
    ("bronze_quotes_per_feed", J.bronze_quotes_per_feed, Q.BRONZE_QUOTES_PER_FEED),
    ("number_rows", J.number_rows, Q.NUMBER_ROWS),
    ("fill_from_first", J.fill_from_first, Q.FILL_FROM_FIRST),
    ("first_values", J.first_values_of_table, Q.FIRST_VALUES),
    ("cast_numeric", J.cast_numeric, Q.CAST_NUMERIC),
    ("format_epoch", J.format_epoch_utc, Q.FORMAT_EPOCH),
    ("calendar_day", J.calendar_day, Q.CALENDAR_DAY),
    ("parse_create_date", J.parse_create_date, Q.PARSE_CREATE_DATE),
    ("daily_bid_range", J.daily_bid_range, Q.DAILY_BID_RANGE),
    ("monthly_pair_summary", J.monthly_pair_summary, Q.MONTHLY_PAIR_SUMMARY),
    ("spread_stats", J.spread_stats, Q.SPREAD_STATS),
    ("latest_quote_per_pair", J.latest_quote_per_pair, Q.LATEST_QUOTE_PER_PAIR),
    ("price_sanity_violations", J.price_sanity_violations, Q.PRICE_SANITY_VIOLATIONS),
    ("fiat_weekend_quotes", J.fiat_weekend_quotes, Q.FIAT_WEEKEND_QUOTES),
    ("unknown_currency_codes", J.unknown_currency_codes, Q.UNKNOWN_CURRENCY_CODES),
    ("currency_coverage", J.currency_coverage, Q.CURRENCY_COVERAGE),
    ("pct_change_check", J.pct_change_check, Q.PCT_CHANGE_CHECK),
    ("provider_disagreement", J.provider_disagreement, Q.PROVIDER_DISAGREEMENT),
    ("crossrate_triangulation", J.crossrate_triangulation, Q.CROSSRATE_TRIANGULATION),
    ("missing_quote_days", J.missing_quote_days, Q.MISSING_QUOTE_DAYS),
    ("bid_forward_fill", J.bid_forward_fill, Q.BID_FORWARD_FILL),
    ("deduplicate", J.deduplicate_daily_quotes, Q.DEDUPLICATE),
    ("latest_rows", J.latest_daily_rows, Q.LATEST_ROWS),
    ("daily_quotes_key_conflicts", J.daily_quotes_key_conflicts, Q.DAILY_QUOTES_KEY_CONFLICTS),
    ("bronze_vs_target_diff", J.bronze_vs_target_diff, Q.BRONZE_VS_TARGET_DIFF),
    ("daily_landing_volume", J.daily_landing_volume, Q.DAILY_LANDING_VOLUME),
    ("cast_failure_report", J.cast_failure_report, Q.CAST_FAILURE_REPORT),
    ("epoch_unit_anomalies", J.epoch_unit_anomalies, Q.EPOCH_UNIT_ANOMALIES),
    ("header_conflicts", J.header_conflicts, Q.HEADER_CONFLICTS),
    ("replayed_records", J.replayed_records, Q.REPLAYED_RECORDS),
    ("distinct_quotes_per_feed", J.distinct_quotes_per_feed, Q.DISTINCT_QUOTES_PER_FEED),
    ("late_landings", J.late_landings, Q.LATE_LANDINGS),
    ("bronze_rejects", J.bronze_rejects_report, Q.BRONZE_REJECTS),
    ("stale_feeds", J.stale_feeds, Q.STALE_FEEDS),
    ("pair_normalization", J.pair_normalization, Q.PAIR_NORMALIZATION),
    ("feed_catalog_validation", J.feed_catalog_validation, Q.FEED_CATALOG_VALIDATION),
    ("response_validation", J.response_validation, Q.RESPONSE_VALIDATION),
    ("oversized_responses", J.oversized_responses, Q.OVERSIZED_RESPONSES),
    ("feed_fetch_summary", J.feed_fetch_summary, Q.FEED_FETCH_SUMMARY),
    ("provider_daily_success", J.provider_daily_success, Q.PROVIDER_DAILY_SUCCESS),
    ("bronze_local_day", J.bronze_local_day, Q.BRONZE_LOCAL_DAY),
    ("drop_columns", J.drop_landing_columns, Q.DROP_LANDING_COLUMNS),
    ("derive_columns", J.derive_typed_bid, Q.DERIVE_TYPED_BID),
    ("filter_equal", J.header_records, Q.HEADER_RECORDS),
    ("sort_descending", J.bronze_newest_first, Q.BRONZE_NEWEST_FIRST),
    ("feed_requests", J.feed_requests, Q.FEED_REQUESTS),
    ("pair_inventory", J.pair_inventory, Q.PAIR_INVENTORY),
    ("pair_day_revisions", J.pair_day_revisions, Q.PAIR_DAY_REVISIONS),
    ("bronze_quote_history", J.bronze_quote_history, Q.BRONZE_QUOTE_HISTORY),
    ("rolling_bid_stats", J.rolling_bid_stats, Q.ROLLING_BID_STATS),
    ("silver_quotes", LJ.silver_quotes, Q.SILVER_QUOTES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def test_bronze_quotes_matches_reference_sql(spark):
    tables = data_dir("sf0.01")
    from quotelake.plans.bronze import bronze_quotes
    from quotelake.tables import read_table

    assert_same(bronze_quotes(read_table(spark, tables, "quote_records")), duckdb_over(tables), Q.BRONZE_QUOTES)


def test_number_rows_does_not_sort_twice(spark):
    """Every record gets its number even if Spark may not reuse the sorted rows."""
    tables = data_dir("sf0.1")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert_same(J.number_rows(spark, tables), duckdb_over(tables), Q.NUMBER_ROWS)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
