"""Reports over raw quote records as landed (text fields, one row per record).

These audit the raw layer: typing failures, unusable epochs, header drift, replays, repeats,
landing delays and volumes. Grouped counts are partial aggregates, so a feed holding a large
share of the records costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import decimal_or_null, epoch_seconds, epoch_to_instant, instant_utc_day, seconds_between
from quotelake.functions.ordering import instant_then_id
from quotelake.operators import first_row_header
from quotelake.plans.bronze import FETCH_ORDER, typed_records
from quotelake.tables import HEADER_FIELDS, PRICE_FIELDS, QUOTE_FIELDS


def with_datetime(records: DataFrame) -> DataFrame:
    """Records with ``datetime``, the instant of their epoch text (NULL when unusable)."""
    return records.withColumn("datetime", epoch_to_instant(epoch_seconds("timestamp")))


def daily_bid_range(typed: DataFrame) -> DataFrame:
    """Per pair and UTC day over all typed records: update count, first and last bid, extremes."""
    rows = typed.where(F.col("code").isNotNull() & F.col("codein").isNotNull() & F.col("datetime").isNotNull())
    return rows.groupBy("code", "codein", "day").agg(
        F.count_distinct("datetime").alias("n_times"),
        F.min_by("bid", instant_then_id("datetime", "record_id")).alias("first_bid"),
        F.max_by("bid", instant_then_id("datetime", "record_id", lowest_id_last=True)).alias("last_bid"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def provider_disagreement(per_feed: DataFrame) -> DataFrame:
    """Pair-days quoted by two or more feeds, with the spread of their bids.

    ``per_feed`` holds one typed quote per (feed_id, code, codein, day), as the per-feed bronze
    job keeps them; rows without a pair, day or bid take no part.
    """
    rows = per_feed.where(
        F.col("code").isNotNull() & F.col("codein").isNotNull() & F.col("day").isNotNull() & F.col("bid").isNotNull()
    )
    agg = rows.groupBy("code", "codein", "day").agg(
        F.count(F.lit(1)).alias("n_feeds"), F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid")
    )
    rel = F.when(F.col("min_bid") != 0, (F.col("max_bid") - F.col("min_bid")) / F.col("min_bid"))
    return agg.where(F.col("n_feeds") >= 2).withColumn("rel_diff", rel)


def cast_failure_report(records: DataFrame) -> DataFrame:
    """Per feed and price column: texts that do not type as numbers, an example and distinct count."""
    long = records.select("feed_id", *PRICE_FIELDS).unpivot(
        ["feed_id"], list(PRICE_FIELDS), "column_name", "text"
    )
    failed = long.where(F.col("text").isNotNull() & decimal_or_null("text").isNull())
    return failed.groupBy("feed_id", "column_name").agg(
        F.count(F.lit(1)).alias("failures"), F.min("text").alias("example"), F.count_distinct("text").alias("distinct_values")
    )


def epoch_kind(text: str = "timestamp"):
    """Fault kind of an epoch text after trimming, NULL when it is usable epoch seconds."""
    t = F.trim(F.col(text))
    return (
        F.when(F.col(text).isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("fraction"))
        .when(t.rlike(r"^[0-9]{13}\z"), F.lit("milliseconds"))
        .when(~t.rlike(r"^-?[0-9]{1,11}\z"), F.lit("other"))
    )


def epoch_unit_anomalies(records: DataFrame) -> DataFrame:
    """Records whose epoch text is not usable seconds, per feed and kind of fault."""
    kinds = records.select("feed_id", "timestamp", epoch_kind().alias("kind")).where(F.col("kind").isNotNull())
    return kinds.groupBy("feed_id", "kind").agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("example"))


def header_conflicts(records: DataFrame) -> DataFrame:
    """Records whose own header field differs from the one of their fetch's first record."""
    header = first_row_header(records, HEADER_FIELDS, FETCH_ORDER, ["fetch_id"])
    header = header.select("fetch_id", *[F.col(c).alias(f"first_{c}") for c in HEADER_FIELDS])
    joined = records.select("record_id", "fetch_id", *HEADER_FIELDS).join(header, "fetch_id", "left")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"), F.col(f"first_{c}").alias("first_value")) for c in HEADER_FIELDS]
    )
    exploded = joined.select("record_id", "fetch_id", F.inline(pairs))
    return exploded.where(
        F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("first_value"))
    )


def replayed_records(records: DataFrame) -> DataFrame:
    """(fetch_id, pos) landed more than once, with landing times and whether the payloads agree."""
    return (
        records.groupBy("fetch_id", "pos")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            (F.count_distinct(F.struct(*QUOTE_FIELDS)) == 1).alias("same_payload"),
        )
        .where(F.col("copies") > 1)
    )


def distinct_quotes_per_feed(records: DataFrame) -> DataFrame:
    """Per feed: records, fetches, distinct quote payloads and the share that repeats."""
    payload = F.struct("timestamp", "ask", "bid", "high", "low", "pctChange", "varBid")
    agg = records.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct(payload).alias("distinct_quotes"),
    )
    return agg.withColumn("repeat_share", 1 - F.col("distinct_quotes") / F.col("records"))


def late_landings(records: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Records stored more than ``max_delay_seconds`` after their quote instant."""
    rows = with_datetime(records).where(F.col("datetime").isNotNull())
    late = rows.withColumn("lateness_seconds", seconds_between("datetime", "landed_at"))
    micros = F.unix_micros("landed_at") - F.unix_micros("datetime")
    return late.where(micros > max_delay_seconds * 1_000_000).select(
        "record_id", "feed_id", "datetime", "landed_at", "lateness_seconds"
    )


def bronze_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become valid bronze quotes, with the sorted list of reasons."""
    bad_price = F.exists(
        F.array(*[F.col(c).isNotNull() & decimal_or_null(c).isNull() for c in PRICE_FIELDS]), lambda b: b
    )
    typed = typed_records(records.withColumn("__bad_price", bad_price))
    reasons = F.filter(
        F.array(
            F.when(F.col("__bad_price"), F.lit("bad_price")),
            F.when(F.col("datetime").isNull(), F.lit("no_datetime")),
            F.when(F.col("code").isNull() | F.col("codein").isNull(), F.lit("no_pair")),
        ),
        lambda r: r.isNotNull(),
    )
    return typed.select("record_id", "fetch_id", "feed_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def daily_landing_volume(records: DataFrame) -> DataFrame:
    """Per UTC landing day: records, fetches, feeds, and records replaying an earlier landing."""
    first = records.groupBy("fetch_id", "pos").agg(F.min("landed_at").alias("__first_landed"))
    marked = records.select("fetch_id", "pos", "feed_id", "landed_at").join(first, ["fetch_id", "pos"])
    return marked.groupBy(instant_utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("feed_id").alias("feeds"),
        F.count(F.when(F.col("landed_at") > F.col("__first_landed"), 1)).alias("replays"),
    )


def stale_feeds(feeds: DataFrame, records: DataFrame, max_days: int = 7) -> DataFrame:
    """Active feeds whose newest quote is missing or more than ``max_days`` behind the newest of all."""
    per_feed = with_datetime(records).groupBy("feed_id").agg(F.max("datetime").alias("last_datetime"))
    as_of = per_feed.agg(F.max("last_datetime")).scalar()
    active = feeds.where(F.col("active")).select("feed_id")
    joined = active.join(per_feed, "feed_id", "left").withColumn("as_of", as_of)
    behind = seconds_between("last_datetime", "as_of")
    return joined.where(F.col("last_datetime").isNull() | (behind > max_days * 86400)).select(
        "feed_id", "last_datetime", F.floor(behind / 86400).cast("bigint").alias("days_behind")
    )


def approx_distinct_pairs_per_day(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pairs per UTC day (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = typed.where(F.col("code").isNotNull() & F.col("codein").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct(F.xxhash64("code", "codein"), rsd).alias("pairs"))


def approx_bid_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact bid count and approximate median and 95th percentile per pair."""
    rows = typed.where(F.col("code").isNotNull() & F.col("codein").isNotNull() & F.col("bid").isNotNull())
    q = F.percentile_approx("bid", [0.5, 0.95], accuracy)
    return rows.groupBy("code", "codein").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "code", "codein", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def heavy_feeds(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Feeds holding at least ``share`` of all records, with their record counts.

    Counting per feed is a partial aggregate (one row per feed per map task), so the count is
    exact at no more cost than a sketch; the total is a scalar subquery over those counts.
    """
    per_feed = records.groupBy("feed_id").agg(F.count(F.lit(1)).alias("est_records"))
    total = per_feed.agg(F.sum("est_records")).scalar()
    return per_feed.where(F.col("est_records") >= total * share)
