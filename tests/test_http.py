"""The fetch step with made-up transports: retries are bounded and failures become error rows."""

from __future__ import annotations

import sys
import tempfile

import pytest
from pyspark import cloudpickle

from quotelake.sources import http, lake

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Made up for the test: fails, then answers 503, then 200, per URL; one URL never answers."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        if "down" in url:
            raise ConnectionRefusedError("refused")
        if n == 0:
            raise TimeoutError("timed out")
        if n == 1:
            return 503, "<html>busy</html>"
        return 200, '[{"code":"EUR"}]'


def test_fetch_one_retries_then_answers():
    t = FlakyTransport()
    assert http.fetch_one("https://x.example/a/5", t, 1.0, retries=2, backoff=0) == (200, '[{"code":"EUR"}]', None)
    status, body, error = http.fetch_one("https://x.example/b/5", FlakyTransport(), 1.0, retries=1, backoff=0)
    assert (status, body, error) == (503, "<html>busy</html>", None)
    status, body, error = http.fetch_one("https://down.example/5", FlakyTransport(), 1.0, retries=2, backoff=0)
    assert status is None and body is None and "refused" in error


def test_fetch_feeds_gives_one_row_per_request(spark):
    feeds = spark.createDataFrame(
        [(1, "https://x.example/json/daily/EUR-BRL", 5), (2, "https://down.example/json", 3), (3, None, 5), (4, "https://x.example/", None)],
        "feed_id long, url string, num_days int",
    )
    out = {r.feed_id: r for r in http.fetch_feeds(feeds, transport=FlakyTransport(), retries=2, backoff=0, parallelism=2).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].request_url == "https://x.example/json/daily/EUR-BRL/5" and out[1].status == 200 and out[1].error is None
    assert out[2].status is None and out[2].error
    assert out[3].request_url is None and out[3].error and out[4].request_url is None


def api(url, timeout, headers):
    """Made up for the test: answers by the key sent along."""
    if headers.get("key") == "none":
        raise TimeoutError("timed out")
    return (200, '[{"code":"EUR","codein":"BRL","bid":"5.1","timestamp":"1704304800","volume":7},{"bid":"5.2","timestamp":"1704304700"}]') if (
        headers.get("key") == "good") else (403, '{"error":"key"}')


FEEDS = "feed_id long, url string, num_days int, active boolean, headers map<string,string>"


def test_refresh_fetches_once_lands_and_builds_bronze(spark):
    from quotelake.plans.lake_jobs import fetch_to_bronze

    url = "https://x.example/EUR-BRL"
    feeds = spark.createDataFrame(
        [(1, url, 5, True, {"key": "good"}), (2, url, 5, True, {"key": "bad"}), (3, url, 5, True, None), (4, url, 5, True, {"key": "none"}),
         (5, url, 5, False, {"key": "good"}), (6, "ftp://x", 5, True, {"key": "good"}), (7, url, None, True, {"key": "good"}), (8, None, 5, True, None)],
        FEEDS,
    )
    root = tempfile.mkdtemp(prefix="refresh-")
    bronze = fetch_to_bronze(feeds, root, transport=api, retries=0)
    assert [(r.feed_id, r.pos, r.code, r.bid) for r in bronze.collect()] == [(1, 0, "EUR", 5.1)]
    answers = lake.read_table(spark, root, "landing", "feed_responses").collect()
    assert sorted((r.feed_id, r.status) for r in answers if r.status) == [(1, 200), (2, 403), (3, 403)]
    assert len({r.response_id for r in answers}) == 4 and all(r.requested_at for r in answers)
    assert lake.read_table(spark, root, "raw", "quote_records").count() == 2
    refused = lake.read_table(spark, root, "quarantine", "feed_responses").collect()
    assert sorted((r.feed_id, r.reason) for r in refused) == [(2, "http_error"), (3, "http_error"), (4, "timeout")]
    with pytest.raises(RuntimeError):
        fetch_to_bronze(feeds.where("feed_id = 2"), root, transport=api, retries=0)
    assert lake.read_table(spark, root, "raw", "quote_records").count() == 2
    assert lake.read_table(spark, root, "bronze", "quotes").count() == 1


def test_fields_beside_the_known_ones_reach_bronze(spark):
    from quotelake.plans.lake_jobs import land_raw, store_landed_bronze

    body = api("", 0, {"key": "good"})[1]
    responses = spark.createDataFrame([(1, 7, 200, body)], "response_id long, feed_id long, status int, body string")
    bronze = store_landed_bronze(land_raw(responses, tempfile.mkdtemp(prefix="extra-"), extra=True), tempfile.mkdtemp(prefix="extra-"))
    assert [[tuple(x) for x in r.extra] for r in bronze.collect()] == [[("volume", "7")]]
