"""Reports over bronze quotes (one typed quote per pair and UTC day).

Every function takes the bronze rows with their ``day`` column (``bronze_rows_with_day``) and
returns a lazy DataFrame. The currency list is a small reference table (one row per currency, it
does not grow with the quote data), so it is the only side these reports broadcast.
"""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators import as_of_join, deduplicate


PAIR = ("code", "codein")


def currency_list(codes: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct codes of the currency reference list, optionally of one kind, marked for broadcast."""
    if kind is not None:
        codes = codes.where(F.col("kind") == kind)
    return F.broadcast(codes.select("code").distinct())


def _with_pair(df: DataFrame) -> DataFrame:
    return df.where(F.col("code").isNotNull() & F.col("codein").isNotNull())


def unknown_currency_codes(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Code values used in bronze quotes (either side) that the currency list lacks."""
    values = bronze.select(
        F.explode(F.array_distinct(F.filter(F.array("code", "codein"), lambda c: c.isNotNull()))).alias("code_value"),
        "day",
    )
    listed = currency_list(codes)
    unknown = values.join(listed, values["code_value"] == listed["code"], "left_anti")
    return unknown.groupBy("code_value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def currency_coverage(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Per listed currency: distinct partners as base and as quote currency, and the days covered."""
    rows = _with_pair(bronze)
    sides = rows.select(
        F.col("code").alias("currency"), F.col("codein").alias("partner"), F.lit(True).alias("is_base"), "day"
    ).unionByName(
        rows.select(F.col("codein").alias("currency"), F.col("code").alias("partner"), F.lit(False).alias("is_base"), "day")
    )
    per_currency = sides.groupBy("currency").agg(
        F.count_distinct(F.when(F.col("is_base"), F.col("partner"))).alias("as_base"),
        F.count_distinct(F.when(~F.col("is_base"), F.col("partner"))).alias("as_quote"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    listed = codes.select("code", "kind")
    out = listed.join(per_currency, listed["code"] == per_currency["currency"], "left")
    as_base = F.coalesce("as_base", F.lit(0)).cast("bigint")
    as_quote = F.coalesce("as_quote", F.lit(0)).cast("bigint")
    return out.select(
        "code", "kind", as_base.alias("as_base"), as_quote.alias("as_quote"), "first_day", "last_day",
        ((as_base + as_quote) > 0).alias("quoted"),
    )


def price_sanity_violations(bronze: DataFrame) -> DataFrame:
    """One row per bronze quote and failed price check; comparisons with NULL never fail."""
    checks: list[tuple[str, Column]] = [
        ("low_above_high", F.col("low") > F.col("high")),
        ("bid_above_ask", F.col("bid") > F.col("ask")),
        ("bid_outside_range", (F.col("bid") < F.col("low")) | (F.col("bid") > F.col("high"))),
        ("nonpositive", (F.col("ask") <= 0) | (F.col("bid") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0)),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]), lambda c: c.isNotNull()
    )
    return bronze.select("record_id", "code", "codein", "day", F.explode(failed).alias("check_name"))


def fiat_pairs_only(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Bronze rows whose code and codein are both fiat currencies of the list."""
    fiat = currency_list(codes, "fiat")
    return bronze.join(fiat.select(F.col("code").alias("__b")), F.col("code") == F.col("__b"), "left_semi").join(
        fiat.select(F.col("code").alias("__q")), F.col("codein") == F.col("__q"), "left_semi"
    )


def fiat_weekend_quotes(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Bronze quotes of fiat pairs dated on a Saturday or Sunday (UTC)."""
    fiat = fiat_pairs_only(bronze, codes)
    return fiat.where(F.dayofweek("day").isin(1, 7)).select("record_id", "code", "codein", "day", "datetime")


def latest_quote_per_pair(bronze: DataFrame) -> DataFrame:
    """The most recent bronze quote of every pair (codes compared as sent)."""
    rows = _with_pair(bronze).where(F.col("datetime").isNotNull())
    order = [F.col("datetime").desc(), "feed_id", "fetch_id", "pos", "record_id"]
    return deduplicate(rows, list(PAIR), order).select(*PAIR, "datetime", "bid", "ask", "feed_id")


def monthly_pair_summary(bronze: DataFrame) -> DataFrame:
    """Per pair and UTC month: days quoted, mean bid, lowest low and highest high."""
    rows = _with_pair(bronze).where(F.col("day").isNotNull())
    return rows.groupBy(*PAIR, F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("bid").alias("avg_bid"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
    )


def spread_stats(bronze: DataFrame) -> DataFrame:
    """Relative bid-ask spread per pair over quotes with an ask and a positive bid."""
    rows = _with_pair(bronze).where(F.col("ask").isNotNull() & (F.col("bid") > 0))
    rel = (F.col("ask") - F.col("bid")) / F.col("bid")
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(rel).alias("avg_rel_spread"),
        F.max(rel).alias("max_rel_spread"),
        F.count(F.when(F.col("ask") < F.col("bid"), 1)).alias("negative"),
    )


def _linked_currencies(quotes: DataFrame) -> DataFrame:
    """Currencies ``x`` and ``y`` that quotes link on a day, once each, with the bids ``xy`` and ``yx`` (NULL if not quoted).

    A currency is a struct of its number of partners that day and its code; ``x`` is the lesser of the two.
    """
    no_bid = F.lit(None).cast("double")
    seen_from = lambda x, y, xy, yx: F.struct(F.col(x).alias("x"), F.col(y).alias("y"), xy.alias("xy"), yx.alias("yx"))
    both_ends = F.array(seen_from("code", "codein", F.col("bid"), no_bid), seen_from("codein", "code", no_bid, F.col("bid")))
    links = quotes.select("day", F.inline(both_ends)).groupBy("day", "x", "y").agg(F.max("xy").alias("xy"), F.max("yx").alias("yx"))
    partners = lambda c: F.count(F.lit(1)).over(Window.partitionBy("day", c)).alias("partners")
    currency = lambda c: F.struct(partners(c), F.col(c).alias("code"))
    return links.select("day", currency("x").alias("x"), currency("y").alias("y"), "xy", "yx").where("x < y")


def crossrate_triangulation(bronze: DataFrame) -> DataFrame:
    """Direct rates a-c against the rate implied through b (a-b times b-c) on the same day.

    Three currencies that are all linked are found once, from the one with the fewest partners: chains through a
    currency that nearly all others are quoted in would grow with the square of their number. Each order of the three
    whose quotes exist is a row.
    """
    quoted = F.col("day").isNotNull() & (F.col("bid") > 0) & (F.col("code") != F.col("codein"))
    quotes = _with_pair(bronze).where(quoted).select("day", "code", "codein", "bid").repartition("day")  # one per pair and day
    xy = _linked_currencies(quotes).repartition("day", "x")  # all joins read this one shuffle
    xz = xy.select("day", "x", F.col("y").alias("z"), F.col("xy").alias("xz"), F.col("yx").alias("zx"))
    yz = xy.select("day", F.col("x").alias("y"), F.col("y").alias("z"), F.col("xy").alias("yz"), F.col("yx").alias("zy"))
    linked = xy.join(xz, ["day", "x"]).where("y < z").join(yz, ["day", "y", "z"])
    orders = [
        F.struct(
            F.col(f"{a}.code").alias("a"), F.col(f"{b}.code").alias("b"), F.col(f"{c}.code").alias("c"),
            F.col(a + b).alias("ab"), F.col(b + c).alias("bc"), F.col(a + c).alias("direct"),
        )
        for a, b, c in permutations("xyz")
    ]
    implied = F.col("ab") * F.col("bc")
    return linked.select("day", F.inline(F.array(*orders))).where("ab IS NOT NULL AND bc IS NOT NULL AND direct IS NOT NULL").select(
        "day", "a", "b", "c", implied.alias("implied"), "direct",
        (F.abs(implied - F.col("direct")) / F.col("direct")).alias("rel_error"),
    )


def pct_change_check(bronze: DataFrame) -> DataFrame:
    """Day-over-day bid change per pair recomputed and compared with the provider's pctChange."""
    rows = _with_pair(bronze).where(F.col("day").isNotNull() & F.col("bid").isNotNull())
    w = Window.partitionBy(*PAIR).orderBy("day")
    prev = rows.withColumns({"prev_day": F.lag("day").over(w), "prev_bid": F.lag("bid").over(w)})
    computed = F.when(F.col("prev_bid") != 0, (F.col("bid") - F.col("prev_bid")) / F.col("prev_bid") * 100)
    return prev.where(F.col("prev_day").isNotNull()).select(
        *PAIR, "day", "prev_day", "bid", "prev_bid", computed.alias("computed_pct"), "pctChange",
        F.abs(computed - F.col("pctChange")).alias("abs_diff"),
    )


def _pair_calendar(rows: DataFrame) -> DataFrame:
    """Every calendar day from each pair's first to its last day (bounded by the pair's date span)."""
    spans = rows.groupBy(*PAIR).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return spans.select(*PAIR, F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))


def missing_quote_days(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Expected pair-days without a bronze quote: every day, or Monday to Friday for fiat pairs."""
    rows = _with_pair(bronze).where(F.col("day").isNotNull()).select(*PAIR, "day")
    calendar = _pair_calendar(rows)
    fiat = fiat_pairs_only(calendar.select(*PAIR).distinct(), codes).withColumn("fiat", F.lit(True))
    calendar = calendar.join(fiat, list(PAIR), "left")
    expected = calendar.where(F.col("fiat").isNull() | ~F.dayofweek("day").isin(1, 7))
    return expected.join(rows, list(PAIR) + ["day"], "left_anti").select(*PAIR, "day")


def bid_forward_fill(bronze: DataFrame) -> DataFrame:
    """A bid for every day of each pair's span, carrying the last known bid forward."""
    rows = _with_pair(bronze).where(F.col("day").isNotNull())
    known = rows.where(F.col("bid").isNotNull()).select(*PAIR, "day", F.struct(F.col("day").alias("d"), "bid").alias("known"))
    calendar = _pair_calendar(rows).join(known, list(PAIR) + ["day"], "left")
    w = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = calendar.withColumn("__src", F.last("known", ignorenulls=True).over(w))
    return carried.select(
        *PAIR, "day", F.col("__src.bid").alias("bid"), F.col("__src.d").alias("source_day"),
        (F.col("__src.d") != F.col("day")).alias("filled"),
    )


def bronze_vs_target_diff(bronze: DataFrame, target_latest: DataFrame) -> DataFrame:
    """Key-by-key comparison of new bronze quotes and the target's current rows (non-NULL keys only)."""
    keys = ["code", "codein", "day"]
    new = bronze.dropna(subset=keys).select(*keys, F.col("bid").alias("new_bid"), F.col("datetime").alias("new_dt"))
    old = target_latest.dropna(subset=keys).select(*keys, F.col("bid").alias("target_bid"), F.col("datetime").alias("target_dt"))
    both = new.withColumn("__new", F.lit(True)).join(old.withColumn("__old", F.lit(True)), keys, "full")
    differs = ~F.col("new_bid").eqNullSafe(F.col("target_bid")) | ~F.col("new_dt").eqNullSafe(F.col("target_dt"))
    status = (
        F.when(F.col("__old").isNull(), F.lit("only_new"))
        .when(F.col("__new").isNull(), F.lit("only_target"))
        .when(differs, F.lit("changed"))
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", "new_bid", "target_bid"
    )




def crossrate_closure(bronze: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per day, a rate for every pair reachable through chains of quoted pairs (positive bids)."""
    from quotelake.operators.closure import rate_closure

    edges = _with_pair(bronze).where(
        F.col("day").isNotNull() & (F.col("bid") > 0) & (F.col("code") != F.col("codein"))
    ).select("day", "code", "codein", F.col("bid").alias("rate"))
    return rate_closure(edges, max_rounds)


def pair_inventory(bronze: DataFrame, per_feed: DataFrame) -> DataFrame:
    """Per pair: first and last bronze day, days quoted, feeds quoting it, and the latest known bid.

    ``per_feed`` is the per-feed bronze table (one quote per feed, pair and day), from which the
    number of distinct feeds is taken.
    """
    rows = _with_pair(bronze)
    # The most recent non-NULL bid: rows without a bid or an instant get a NULL ordering, which max_by skips.
    priced = F.col("bid").isNotNull() & F.col("datetime").isNotNull()
    latest = F.max_by("bid", F.when(priced, F.col("datetime")))
    summary = rows.groupBy(*PAIR).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("days_quoted"),
        latest.alias("latest_bid"),
    )
    feeds = _with_pair(per_feed).groupBy(*PAIR).agg(F.count_distinct("feed_id").alias("feeds"))
    return summary.join(feeds, list(PAIR), "left").select(
        *PAIR, "first_day", "last_day", "days_quoted", F.coalesce("feeds", F.lit(0)).cast("bigint").alias("feeds"), "latest_bid"
    )


def pair_day_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pair-days whose kept bronze quote differs between two builds (non-NULL keys only).

    status is 'added' (only in ``after``), 'removed' (only in ``before``) or 'revised' (another
    record kept). Keys kept by the same record in both builds give no row.
    """
    keys = ["code", "codein", "day"]
    old = before.dropna(subset=keys).select(*keys, F.col("record_id").alias("old_record_id"), F.col("bid").alias("old_bid"))
    new = after.dropna(subset=keys).select(*keys, F.col("record_id").alias("new_record_id"), F.col("bid").alias("new_bid"))
    both = old.join(new, keys, "full")
    status = (
        F.when(F.col("old_record_id").isNull(), F.lit("added"))
        .when(F.col("new_record_id").isNull(), F.lit("removed"))
        .when(F.col("old_record_id") != F.col("new_record_id"), F.lit("revised"))
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", "old_record_id", "new_record_id", "old_bid", "new_bid"
    )


def rolling_bid_stats(bronze: DataFrame) -> DataFrame:
    """Per pair and quoted day: log change since the pair's last day, mean bids and volatility.

    Windows count calendar days, so a gap in the quotes shortens what a window holds, not what it means. A
    window over one pair never holds more rows than there are days.
    """
    rows = _with_pair(bronze).where(F.col("day").isNotNull() & (F.col("bid") > 0)).select(*PAIR, "day", "bid")
    by_day = Window.partitionBy(*PAIR).orderBy(F.unix_date("day"))
    days = lambda n: by_day.rangeBetween(1 - n, 0)
    changes = rows.withColumn("change", F.ln(F.col("bid") / F.lag("bid").over(by_day)))
    return changes.withColumns(
        {"avg_7": F.avg("bid").over(days(7)), "avg_30": F.avg("bid").over(days(30)), "volatility_30": F.stddev_samp("change").over(days(30))}
    )


def daily_rates(daily: DataFrame) -> DataFrame:
    """(code, codein, day, rate_day, rate): the most recently written bid of every pair and day."""
    quotes = daily.dropna(subset=[*PAIR, "day", "bid"])
    quotes = deduplicate(quotes, [*PAIR, "day"], [F.col("updated_at").desc_nulls_last(), "quote_id"])
    return quotes.select(*PAIR, "day", F.col("day").alias("rate_day"), F.col("bid").alias("rate"))


def convert_amounts(payments: DataFrame, daily: DataFrame) -> DataFrame:
    """``payments`` (amount, code, codein, pay_day, ...) converted at the latest daily quote known on their day.

    Adds rate_day, rate and converted, NULL if the pair has no quote up to that day. Of several quotes of one pair
    and day the most recently written counts. Codes are compared exactly and inverse pairs are not used.
    """
    rates = daily_rates(daily).withColumnRenamed("day", "pay_day")
    found = as_of_join(payments, rates, PAIR, "pay_day", ["rate_day", "rate"])
    return found.withColumn("converted", F.col("amount") * F.col("rate"))


def revalue_balances(converted: DataFrame, daily: DataFrame, until: dt.date) -> DataFrame:
    """Balance of every pair at each month end up to the month of ``until``: booked value and value at that day's rate.

    ``converted`` holds the payments of ``convert_amounts``; those without a positive, finite amount and rate don't
    count. Payments are summed per pair and month first, so what follows has one row per pair and month.
    """
    usable = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is greater than any number
    monthly = converted.where(usable("amount") & usable("rate")).groupBy(*PAIR, F.trunc("pay_day", "month").alias("month")).agg(
        F.sum("amount").alias("paid"), F.sum("converted").alias("booked")
    )
    months = F.sequence(F.min("month"), F.lit(until), F.expr("INTERVAL 1 MONTH"))
    spans = monthly.where(F.col("month") <= F.lit(until)).groupBy(*PAIR).agg(months.alias("months"))
    rows = spans.select(*PAIR, F.explode("months").alias("month")).join(monthly, [*PAIR, "month"], "left")
    so_far = Window.partitionBy(*PAIR).orderBy("month")
    rows = rows.select(
        *PAIR, "month", F.sum("paid").over(so_far).alias("balance"), F.sum("booked").over(so_far).alias("book_value"),
        F.last_day("month").alias("day"),
    )
    valued = as_of_join(rows, daily_rates(daily), PAIR, "day", ["rate_day", "rate"]).drop("day")
    return valued.withColumn("market_value", F.col("balance") * F.col("rate"))
