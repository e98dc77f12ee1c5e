"""Cross-rate triangulation on small made-up quotes."""

from __future__ import annotations

import datetime as dt
import tempfile
from itertools import product

from quotelake.plans.reports import crossrate_triangulation

QUOTES = "day date, code string, codein string, bid double"
DAY = dt.date(2025, 1, 2)


def _expected(quotes):
    """Every chain tried in turn."""
    bids = {(day, a, b): bid for day, a, b, bid in quotes if None not in (day, a, b, bid) and bid > 0}
    codes = {c for _, a, b in bids for c in (a, b)}
    for day, a, b, c in product({d for d, _, _ in bids}, codes, codes, codes):
        legs = [bids.get((day, *pair)) for pair in ((a, b), (b, c), (a, c))]
        if len({a, b, c}) == 3 and None not in legs:
            implied = legs[0] * legs[1]
            yield day, a, b, c, implied, legs[2], abs(implied - legs[2]) / legs[2]


def test_every_closed_chain_is_found_once(spark):
    # Nearly all currencies are quoted in BRL, some pairs both ways; the rest can't be part of a chain.
    quotes = [(DAY, f"C{i}", "BRL", 1.0 + i) for i in range(8)] + [(DAY, "BRL", f"C{i}", 1 / (2.0 + i)) for i in range(0, 8, 3)]
    quotes += [(DAY, "C1", "C2", 0.7), (DAY, "C2", "C1", 1.4), (DAY, "C3", "C0", 4.0), (DAY, "c1", "C2", 3.0), (DAY, "", "C1", 2.0), (DAY, "", "C2", 5.0)]
    quotes += [(DAY, "C4", "C5", 0.0), (DAY, "C5", "C6", None), (DAY, "C7", "C7", 1.0), (DAY, None, "C1", 2.0), (DAY, "C6", None, 2.0)]
    quotes += [(None, "C1", "C3", 2.0), (DAY + dt.timedelta(1), "C6", "C7", 2.0)]
    got = [tuple(r) for r in crossrate_triangulation(spark.createDataFrame(quotes, QUOTES)).collect()]
    expected = sorted(_expected(quotes))
    assert sorted(got) == expected and len(expected) == 7


def test_quotes_are_built_once_for_all_legs(spark, tmp_path):
    def noted(batches):
        for batch in batches:
            tempfile.mkstemp(dir=tmp_path)
            yield batch

    quotes = spark.createDataFrame([(DAY, "EUR", "USD", 1.1), (DAY, "USD", "BRL", 5.0), (DAY, "EUR", "BRL", 5.6)], QUOTES)
    assert crossrate_triangulation(quotes.coalesce(1).mapInArrow(noted, QUOTES)).count() == 1
    assert len(list(tmp_path.iterdir())) == 1
