"""Streaming jobs on small made-up inputs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from quotelake.streaming import jobs as SJ

RESPONSES = "response_id long, feed_id long, requested_at timestamp, received_at timestamp, num_days int, status int, body string, error string"


def _responses(spark, rows):
    t = dt.datetime(2025, 1, 2, 12)
    return spark.createDataFrame([(rid, 7, t, t, 5, status, body, None) for rid, status, body in rows], RESPONSES)


def test_raw_landing_stream_lands_each_response_once_across_restarts(spark):
    # Responses made up for the test; response 1 arrives again after the restart.
    first = [(1, 200, '[{"code":"EUR","bid":"5.1"},{"bid":"5.2"}]'), (2, 500, "<html>"), (3, 200, "[]")]
    second = [(1, 200, '[{"code":"EUR","bid":"5.1"},{"bid":"5.2"}]'), (4, 200, '[{"code":"USD","bid":4.9}]')]
    root = tempfile.mkdtemp(prefix="stream-")
    source, checkpoint = f"{root}/incoming", f"{root}/_checkpoint"
    for rows in (first, second):
        df = _responses(spark, rows)
        df.write.mode("append").parquet(source)
        SJ.start_raw_landing(spark, source, df.schema, root, checkpoint).awaitTermination()
    raw = SJ.read_streamed_raw(spark, root)
    assert sorted((r.response_id, r.pos, r.bid) for r in raw.collect()) == [(1, 0, "5.1"), (1, 1, "5.2"), (4, 0, "4.9")]


def test_feed_health_stream_counts_a_response_once(spark):
    first = [(1, 200, "[]"), (2, None, None)]
    second = [(1, 200, "[]"), (3, 200, '[{"bid":"1"}]')]
    root = tempfile.mkdtemp(prefix="stream-")
    source, checkpoint = f"{root}/incoming", f"{root}/_checkpoint"
    for rows in (first, second):
        df = _responses(spark, rows)
        df.write.mode("append").parquet(source)
        SJ.start_feed_health(spark, source, df.schema, root, checkpoint).awaitTermination()
    (row,) = SJ.read_monitor(spark, root, "feed_health").collect()
    assert (row.feed_id, row.responses, row.ok, row.failed) == (7, 3, 2, 1)


RECORDS = (
    "record_id long, fetch_id long, feed_id long, pos long, landed_at timestamp, ask string, bid string, code string, "
    "codein string, create_date string, high string, low string, name string, pctChange string, timestamp string, varBid string"
)


def _landed(spark, rows):
    # Records made up for the test: (record_id, fetch_id, feed_id, landing time).
    return spark.createDataFrame(
        [(rid, fetch, feed, 0, at, None, None, None, None, None, None, None, None, None, None, None) for rid, fetch, feed, at in rows],
        RECORDS,
    )


def test_hourly_counts_merge_batches_exactly(spark):
    h = dt.datetime(2025, 1, 2, 10)
    first = [(1, 100, 7, h.replace(minute=5)), (2, 100, 7, h.replace(minute=6)), (3, 101, 8, h.replace(hour=11))]
    second = [(4, 100, 7, h.replace(minute=50)), (5, 102, 7, h.replace(minute=55))]
    root = tempfile.mkdtemp(prefix="stream-")
    source, checkpoint = f"{root}/incoming", f"{root}/_checkpoint"
    for rows in (first, second):
        df = _landed(spark, rows)
        df.write.mode("append").parquet(source)
        SJ.start_hourly_landing_counts(spark, source, df.schema, root, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in SJ.read_monitor(spark, root, "hourly_landing").collect())
    assert got == [(h, 4, 2, 1), (h.replace(hour=11), 1, 1, 1)]
