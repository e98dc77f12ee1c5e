"""Edge cases of the reusable operators on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions import decimal_or_null, epoch_seconds, epoch_to_instant, format_epoch, local_day, parse_offset_timestamp
from quotelake.operators import deduplicate, fill_from_first, first_values, latest_rows
from quotelake.operators.closure import rate_closure
from quotelake.plans.bronze import bronze_quotes


def test_fill_replaces_every_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 0, "EUR"), (1, 1, None), (1, 2, "USD"), (2, 0, None), (2, 1, "EUR")], "g long, pos long, code string"
    )
    got = {(r.g, r.pos): r.code for r in fill_from_first(df, ["code"], ["pos"], ["g"]).collect()}
    assert got == {(1, 0): "EUR", (1, 1): "EUR", (1, 2): "EUR", (2, 0): None, (2, 1): None}


def test_fill_keeps_types_and_is_unaffected_by_partitioning(spark):
    df = spark.createDataFrame([(1, 1, 10, None), (1, 0, 20, None), (2, 0, 30, None)], "g long, pos long, n long, s string")
    out = fill_from_first(df.repartition(3), ["n", "s"], ["pos"], ["g"])
    assert out.schema == df.schema
    assert sorted((r.g, r.pos, r.n) for r in out.collect()) == [(1, 0, 20), (1, 1, 20), (2, 0, 30)]


def test_fill_is_idempotent(spark):
    df = spark.createDataFrame([(1, 1, "B"), (1, 0, "A"), (2, 3, "C")], "g long, pos long, code string")
    once = fill_from_first(df, ["code"], ["pos"], ["g"])
    twice = fill_from_first(once, ["code"], ["pos"], ["g"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_first_values_does_not_skip_nulls_and_gives_one_row_on_empty(spark):
    df = spark.createDataFrame([(2, "X"), (1, None)], "pos long, code string")
    assert [tuple(r) for r in first_values(df, ["code"], ["pos"]).collect()] == [(None,)]
    assert [tuple(r) for r in first_values(df.limit(0), ["code"], ["pos"]).collect()] == [(None,)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=30))
def test_deduplicate_keeps_exactly_the_first_row_per_key(spark, rows):
    data = [(i, k, d, v) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, d long, v long")
    out = deduplicate(df, ["k", "d"], [F.col("v").desc(), "id"]).collect()
    expected = {}
    for i, k, d, v in data:
        best = expected.get((k, d))
        if best is None or (-v, i) < (-best[3], best[0]):
            expected[(k, d)] = (i, k, d, v)
    assert sorted((tuple(r) for r in out), key=repr) == sorted(expected.values(), key=repr)
    again = deduplicate(deduplicate(df, ["k", "d"], [F.col("v").desc(), "id"]), ["k", "d"], [F.col("v").desc(), "id"])
    assert sorted(again.collect()) == sorted(out)


def test_deduplicate_plans_a_group_limit_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    plan = deduplicate(df, ["k"], ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_rows_puts_null_last_and_limits(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 9), (4, 5)], "id long, t long")
    got = [r.id for r in latest_rows(df, [F.col("t").desc_nulls_last(), "id"], 3).collect()]
    assert got == [3, 2, 4]


def test_decimal_text_typing(spark):
    # Price texts made up for the test, with blanks, exponents, commas and junk.
    texts = [" 5.25 ", "1e3", "", "5,25", "abc", "n/a", "-0.5", ".5", "5.", "1_000", "1.5d", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_or_null("t").alias("v")).collect()]
    assert got == [5.25, 1000.0, None, None, None, None, -0.5, 0.5, 5.0, None, None, None, None]


def test_epoch_typing_and_zones_do_not_depend_on_session_zone(spark):
    texts = ["1699162200", "1699165800", " 1735744205.9 ", "1735744205000", "", None, "abc", "-1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    secs = epoch_seconds("t")
    q = df.select(
        secs.alias("s"), epoch_to_instant(secs).alias("ts"), format_epoch(secs, "UTC").alias("utc"),
        format_epoch(secs, "America/Sao_Paulo").alias("sp"), local_day(secs, "America/Sao_Paulo").alias("d"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([(r.s, r.utc, r.sp, r.d) for r in q.collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    rows = results[0]
    assert [r[0] for r in rows] == [1699162200, 1699165800, 1735744205, None, None, None, None, -1]
    assert rows[0][1] == "2023-11-05 05:30:00" and rows[1][1] == "2023-11-05 06:30:00"
    assert rows[2][2] == "2025-01-01 12:10:05" and rows[2][3] == dt.date(2025, 1, 1)


def test_create_date_is_read_at_fixed_offset(spark):
    df = spark.createDataFrame([("2025-01-01 12:00:00",), ("01/01/2025 12:00",), ("2025-13-01 00:00:00",)], "t string")
    got = [r.c for r in df.select(F.unix_seconds(parse_offset_timestamp("t")).alias("c")).collect()]
    assert got == [1735743600, None, None]


def _records(spark, rows):
    cols = "record_id long, fetch_id long, feed_id long, pos long, landed_at timestamp, ask string, bid string, code string, codein string, create_date string, high string, low string, name string, pctChange string, timestamp string, varBid string"
    return spark.createDataFrame(rows, cols)


def _rec(rid, fetch, pos, ts, code=None, codein=None, bid="1.0", feed=1):
    return (rid, fetch, feed, pos, dt.datetime(2025, 1, 5), "1.1", bid, code, codein, None, "1.2", "0.9", None, "0.1", ts, "0.01")


def test_bronze_keeps_latest_per_pair_and_day_with_header_from_first_record(spark):
    # Made-up fetches: 18:00 and 02:00 on 3 January, 18:00 on 2 January, and a tie at one instant.
    rows = [
        _rec(1, 10, 0, "1704304800", "EUR", "BRL"),
        _rec(2, 10, 1, "1704247200"),
        _rec(3, 10, 2, "1704218400"),
        _rec(4, 11, 0, "1704304800", "EUR", "USD"),
        _rec(5, 12, 0, "1704304800", "EUR", "BRL", feed=0),
        _rec(6, 13, 0, "abc", "EUR", "BRL"),
        _rec(7, 13, 1, ""),
    ]
    out = {r.record_id: r for r in bronze_quotes(_records(spark, rows)).collect()}
    assert set(out) == {5, 3, 4, 6}
    assert out[3].code == "EUR" and out[3].codein == "BRL" and out[6].datetime is None


def test_rate_closure_matches_breadth_first_search(spark):
    edges = [("A", "B", 2.0), ("B", "C", 3.0), ("C", "D", 5.0), ("D", "A", 0.5), ("B", "E", 1.0)]
    df = spark.createDataFrame([(dt.date(2025, 1, 1), a, b, r) for a, b, r in edges], "day date, code string, codein string, rate double")
    got = {(r.code, r.codein): (round(r.rate, 9), r.legs) for r in rate_closure(df).collect()}
    adj = {}
    for a, b, r in edges:
        adj.setdefault(a, []).append((b, r))
    expected = {}
    for start in {a for a, _, _ in edges}:
        frontier, seen = [(start, 1.0, 0)], {start}
        while frontier:
            nxt = []
            for node, rate, legs in frontier:
                for b, r in adj.get(node, []):
                    if b not in seen:
                        seen.add(b)
                        expected[(start, b)] = (round(rate * r, 9), legs + 1)
                        nxt.append((b, rate * r, legs + 1))
            frontier = nxt
    assert got == expected


def test_spread_numbering_equals_window_numbering_on_a_hot_group(spark):
    from quotelake.operators import number_rows
    from quotelake.operators.ranking import number_rows_spread

    hot = [("H", None, i, (i * 7919) % 1000) for i in range(3000)]
    cold = [("C", 1, i, i % 5) for i in range(20)] + [(None, None, 5000 + i, i) for i in range(5)]
    df = spark.createDataFrame(hot + cold, "k string, k2 long, id long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = number_rows_spread(df, ["k", "k2"], [F.col("v").desc(), "id"])
        window = number_rows(df, ["k", "k2"], [F.col("v").desc(), "id"])
        assert sorted(spread.select("id", "n").collect()) == sorted(window.select("id", "n").collect())
        assert spread.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copy_numbers_are_one_to_count_in_small_chunks(spark):
    from quotelake.sources.bodies import count_identical, spread_copy_numbers

    df = spark.createDataFrame([("a",)] * 10 + [("b",)] * 2 + [(None,)], "x string")
    out = spread_copy_numbers(count_identical(df), chunk=3)
    got = sorted((r.x or "", r.row_copy) for r in out.collect())
    assert got == sorted([("a", i) for i in range(1, 11)] + [("b", 1), ("b", 2), ("", 1)])


def test_deduplicate_keeps_an_input_column_named_rank_and_null_keys_group(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("K", 3, "c")], "k string, v long, rank string")
    out = sorted((tuple(r) for r in deduplicate(df, ["k"], [F.col("v").desc()]).collect()), key=repr)
    assert out == sorted([(None, 2, "b"), ("K", 3, "c")], key=repr)


def test_stored_bronze_reads_back_newest_first_with_null_instants_last(spark):
    import tempfile

    from quotelake.plans.lake_jobs import store_bronze

    rows = [
        _rec(1, 10, 0, "1704304800", "EUR", "BRL"),
        _rec(2, 11, 0, "1704218400", "EUR", "BRL"),
        _rec(3, 12, 0, "junk", "EUR", "BRL"),
        _rec(4, 13, 0, "1704400000", "USD", "BRL"),
    ]
    out = store_bronze(bronze_quotes(_records(spark, rows)), tempfile.mkdtemp(prefix="bronze-"))
    assert [r.record_id for r in out.collect()] == [4, 1, 2, 3]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4),
            st.integers(0, 3),
            st.sampled_from(["1704304800", "1704247200", "1704218400", "junk", None]),
            st.sampled_from(["EUR", "USD", " EUR", None]),
            st.sampled_from(["BRL", None]),
            st.sampled_from(["5.1", "n/a", "", " 4.9 ", None]),
        ),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 5),
)
def test_bronze_ignores_row_order_and_partitioning(spark, rows, parts):
    # Records made up for the test: a few fetches with missing headers, junk epochs and prices.
    data = [_rec(i, fetch, pos, ts, code, codein, bid) for i, (fetch, pos, ts, code, codein, bid) in enumerate(rows)]
    df = _records(spark, data)
    a = sorted((tuple(r) for r in bronze_quotes(df).collect()), key=repr)
    b = sorted((tuple(r) for r in bronze_quotes(df.orderBy(F.rand(7)).repartition(parts)).collect()), key=repr)
    assert a == b
    keys = [(r[4], r[5], r[14].date() if r[14] else None) for r in a]
    assert len(keys) == len(set(keys))


def test_packed_instant_id_key_orders_like_the_pair(spark):
    from quotelake.functions.ordering import instant_then_id

    rows = [(g, dt.datetime(1 + (i * 997) % 9998, 1 + i % 12, 1, i % 24), (i * 7919) % 41 - 20, float(i)) for g in range(3) for i in range(60)]
    rows += [(0, dt.datetime(9999, 12, 31, 23, 59, 59), -(2**63), -1.0), (0, dt.datetime(9999, 12, 31, 23, 59, 59), 2**63 - 1, -2.0)]
    df = spark.createDataFrame(rows, "g long, ts timestamp, id long, v double")
    out = df.groupBy("g").agg(
        F.min_by("v", instant_then_id("ts", "id")).alias("a"),
        F.min_by("v", F.struct("ts", "id")).alias("a_ref"),
        F.max_by("v", instant_then_id("ts", "id", lowest_id_last=True)).alias("b"),
        F.max_by("v", F.struct("ts", -F.col("id").cast("decimal(20,0)"))).alias("b_ref"),
    ).collect()
    assert all(r.a == r.a_ref and r.b == r.b_ref for r in out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE, a", min_size=0, max_size=12), min_size=1, max_size=40))
def test_decimal_typing_matches_the_decimal_grammar(spark, texts):
    import re

    decimal = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_or_null("t").alias("v")).collect()]
    expected = [float(t.strip(" ")) if decimal.fullmatch(t.strip(" ")) else None for t in texts]
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-. x", min_size=0, max_size=16), min_size=1, max_size=40))
def test_epoch_typing_matches_whole_seconds_rule(spark, texts):
    import re

    def expected(t):
        m = re.fullmatch(r"(-?[0-9]+)(\.[0-9]+)?", t.strip(" "))
        if not m:
            return None
        s = int(m.group(1))
        return s if -62135596800 <= s <= 253402300799 else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(epoch_seconds("t").alias("s")).collect()]
    assert got == [expected(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="abcEUR/- ", min_size=0, max_size=10), min_size=1, max_size=30))
def test_pair_normalisation_is_idempotent(spark, pairs):
    from quotelake.functions import normalize_pair

    df = spark.createDataFrame([(p,) for p in pairs], "p string")
    once = df.select(normalize_pair("p").alias("n"))
    twice = [r.n for r in once.select(normalize_pair("n").alias("n")).collect()]
    assert twice == [r.n for r in once.collect()]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.sampled_from(["A", "B", None])), min_size=1, max_size=30))
def test_fill_matches_brute_force(spark, rows):
    data = [(i, g, pos, v) for i, (g, pos, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, pos long, v string")
    first = {}
    for i, g, pos, v in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        first.setdefault(g, v)
    got = {r.id: r.v for r in fill_from_first(df, ["v"], ["pos", "id"], ["g"]).collect()}
    assert got == {i: first[g] for i, g, _, _ in data}
