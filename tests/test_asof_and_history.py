"""As-of lookups, quote history and rolling statistics on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.operators import as_of_join
from quotelake.plans import bronze as B
from quotelake.plans import reports as P
from tests.test_incremental import COLS

pairs = st.sampled_from(["A", "B", None])
days = st.integers(0, 12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(pairs, days | st.none()), min_size=1, max_size=30), st.dictionaries(st.tuples(pairs, days), st.integers(0, 9) | st.none(), max_size=15))
def test_as_of_join_matches_brute_force(spark, asked, known):
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(asked)], "id int, k string, t int")
    right = spark.createDataFrame([(k, t, v, t) for (k, t), v in known.items()], "k string, t int, v int, found_at int")
    expected = []
    for i, (k, t) in enumerate(asked):
        at = max((d for (key, d) in known if key == k and k is not None and t is not None and d <= t), default=None)
        expected.append((i, k, t, known.get((k, at)) if at is not None else None, at))
    assert sorted(as_of_join(left, right, ["k"], "t", ["v", "found_at"]).collect(), key=lambda r: r.id) == expected


def test_history_spans_neither_overlap_nor_leave_gaps(spark):
    at = lambda hour: dt.datetime(2025, 1, 5) + dt.timedelta(hours=hour)

    def rec(rid, hour, ts, bid="1.0"):  # made-up record of a fetch of its own
        return (rid, rid, 1, 0, at(hour), "1.1", bid, "EUR", "BRL", None, "1.2", "0.9", None, "0.1", ts, "0.01")

    rows = [
        rec(1, 0, "1704247200"), rec(2, 0.1, "1704247100"),  # 2 never wins
        rec(3, 5, "1704247300"), rec(4, 5, "1704247301"),  # land together: only 4 counts
        rec(5, 6, "1704247301"),  # a tie, won by the lower fetch
        rec(6, 7, "1704247400"), rec(7, 3, None),
    ]
    records = spark.createDataFrame(rows, COLS)
    got = sorted((r.record_id, r.valid_from, r.valid_to) for r in B.bronze_quote_history(records).collect())
    assert got == [(1, at(0), at(5)), (4, at(5), at(7)), (6, at(7), None), (7, at(3), None)]
    open_now = sorted(r[0] for r in got if r[2] is None)
    assert open_now == sorted(r.record_id for r in B.bronze_quotes(records).collect())


def test_rolling_windows_count_days_across_gaps(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    bids = {0: 1.0, 1: 2.0, 7: 4.0, 8: 5.0, 40: 3.0}
    bronze = spark.createDataFrame(
        [("A", "B", day(n), b) for n, b in bids.items()] + [("A", "B", day(3), 0.0), ("A", None, day(1), 1.0), ("A", "B", None, 1.0)],
        "code string, codein string, day date, bid double",
    )
    got = {(r.day - day(0)).days: r for r in P.rolling_bid_stats(bronze).collect()}
    assert set(got) == set(bids)
    assert [got[n].avg_7 for n in bids] == [1.0, 1.5, 3.0, 4.5, 3.0]
    assert [got[n].avg_30 for n in bids] == [1.0, 1.5, 7 / 3, 3.0, 3.0]
    changes = [math.log(2), math.log(2), math.log(5 / 4)]
    assert got[0].change is None and math.isclose(got[40].change, math.log(3 / 5))
    assert got[1].volatility_30 is None and got[40].volatility_30 is None
    assert math.isclose(got[8].volatility_30, statistics.stdev(changes))


def test_balances_run_on_through_months_without_payments(spark):
    day = dt.date
    daily = spark.createDataFrame(
        [(1, "A", "B", day(2025, 1, 5), 2.0, dt.datetime(2025, 1, 5)), (2, "A", "B", day(2025, 3, 9), 4.0, dt.datetime(2025, 3, 9))],
        "quote_id long, code string, codein string, day date, bid double, updated_at timestamp",
    )
    payments = spark.createDataFrame(  # made up: one before any quote, one without an amount, one in another pair
        [(10.0, "A", "B", day(2025, 1, 6)), (5.0, "A", "B", day(2025, 3, 31)), (7.0, "A", "B", day(2025, 1, 1)), (None, "A", "B", day(2025, 2, 1)), (1.0, "A", "C", day(2025, 2, 1))],
        "amount double, code string, codein string, pay_day date",
    )
    got = P.revalue_balances(P.convert_amounts(payments, daily), daily, day(2025, 4, 1)).orderBy("month").collect()
    assert [(r.month.month, r.balance, r.book_value, r.rate_day, r.market_value) for r in got] == [
        (1, 10.0, 20.0, day(2025, 1, 5), 20.0), (2, 10.0, 20.0, day(2025, 1, 5), 20.0),
        (3, 15.0, 40.0, day(2025, 3, 9), 60.0), (4, 15.0, 40.0, day(2025, 3, 9), 60.0),
    ]
