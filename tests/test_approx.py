"""Approximate reports against exact answers, within the tolerances they promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.plans import bronze as B
from quotelake.plans import jobs as J
from quotelake.tables import read_table
from tests.conftest import data_dir

SCALE = "sf0.01"


def _rank_ok(values, estimate, q, tol):
    """``estimate`` is a value whose rank among ``values`` is within tol*n of q*n."""
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_distinct_pairs_per_day_within_five_percent(spark):
    tables = data_dir(SCALE)
    typed = B.typed_records(read_table(spark, tables, "quote_records"))
    exact = {
        r.day: r.c
        for r in typed.where("code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL")
        .groupBy("day").agg(F.count_distinct("code", "codein").alias("c")).collect()
    }
    est = {r.day: r.pairs for r in J.approx_distinct_pairs_per_day(spark, tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_bid_quantiles_within_one_percent_of_rank(spark):
    tables = data_dir(SCALE)
    typed = B.typed_records(read_table(spark, tables, "quote_records")).where(
        "code IS NOT NULL AND codein IS NOT NULL AND bid IS NOT NULL"
    )
    bids = {}
    for r in typed.select("code", "codein", "bid").collect():
        bids.setdefault((r.code, r.codein), []).append(r.bid)
    out = J.approx_bid_quantiles(spark, tables).collect()
    assert {(r.code, r.codein) for r in out} == set(bids)
    for r in out:
        vals = bids[(r.code, r.codein)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p95, 0.95, 0.01)


def test_latency_quantiles_within_one_percent_of_rank(spark):
    tables = data_dir(SCALE)
    resp = read_table(spark, tables, "feed_responses").dropDuplicates(["response_id"]).where("received_at IS NOT NULL")
    feeds = read_table(spark, tables, "quote_feeds").select("feed_id", "provider")
    lat = resp.join(feeds, "feed_id").select(
        "provider", ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1e6).alias("s")
    )
    per = {}
    for r in lat.collect():
        per.setdefault(r.provider, []).append(r.s)
    out = J.approx_latency_quantiles(spark, tables).collect()
    assert {r.provider for r in out} == set(per)
    for r in out:
        assert r.n == len(per[r.provider])
        assert _rank_ok(per[r.provider], r.p50, 0.5, 0.01) and _rank_ok(per[r.provider], r.p95, 0.95, 0.01)


def test_heavy_feeds_are_every_feed_over_one_percent(spark):
    tables = data_dir(SCALE)
    recs = read_table(spark, tables, "quote_records")
    n = recs.count()
    exact = {r.feed_id: r["count"] for r in recs.groupBy("feed_id").count().collect()}
    out = {r.feed_id: r.est_records for r in J.approx_heavy_feeds(spark, tables).collect()}
    assert {f for f, c in exact.items() if c >= 0.01 * n} <= set(out)
    assert all(exact[f] >= 0.009 * n and abs(out[f] - exact[f]) <= 0.001 * n for f in out)
