"""Incremental bronze runs against a full rebuild, including a header that arrives late."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

from pyspark.sql import functions as F

from quotelake.plans import lake_jobs as LJ
from quotelake.plans.bronze import bronze_quotes
from quotelake.sources import lake
from quotelake.tables import QUOTE_FIELDS

COLS = (
    "record_id long, fetch_id long, feed_id long, pos long, landed_at timestamp, ask string, bid string, code string, "
    "codein string, create_date string, high string, low string, name string, pctChange string, timestamp string, varBid string"
)


def _rec(rid, fetch, pos, landed_day, ts, code=None, codein=None, bid="1.0"):
    return (rid, fetch, 1, pos, dt.datetime(2025, 1, landed_day), "1.1", bid, code, codein, None, "1.2", "0.9", None, "0.1", ts, "0.01")


def test_rerun_after_a_partial_append_lands_each_record_once(spark):
    # Responses made up for the test; the first run's append is cut short after one record.
    responses = spark.createDataFrame(
        [
            (1, 7, dt.datetime(2025, 1, 2), 200, '[{"code":"EUR","bid":"5.1"},{"bid":"5.2"},{"bid":"5.3"}]'),
            (2, 7, dt.datetime(2025, 1, 2), 200, '[{"code":"USD","bid":"4.9"}]'),
        ],
        "response_id long, feed_id long, received_at timestamp, status int, body string",
    )
    root = tempfile.mkdtemp(prefix="rawinc-")
    partial = spark.createDataFrame([(1, 7, 0)], "response_id long, feed_id long, pos long")
    partial = partial.select("response_id", "feed_id", "pos", *[F.lit(None).cast("string").alias(c) for c in QUOTE_FIELDS])
    partial = partial.withColumn("code", F.lit("EUR")).withColumn("bid", F.lit("5.1"))
    partial = partial.withColumn(LJ.RUN, F.lit(0))
    lake.append_table(partial, lake.table_path(root, "raw", LJ.RAW_TABLE), partition_by=[LJ.RUN])
    LJ.append_new_responses(spark, responses, root, dt.datetime(2025, 1, 3))
    raw = lake.read_path(spark, lake.table_path(root, "raw", LJ.RAW_TABLE))
    assert sorted((r.response_id, r.pos, r.bid) for r in raw.collect()) == [(1, 0, "5.1"), (1, 1, "5.2"), (1, 2, "5.3"), (2, 0, "4.9")]
