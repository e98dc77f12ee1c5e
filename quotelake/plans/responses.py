"""Reports over fetched responses: outcomes, per-feed and per-provider health, payload schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import instant_utc_day
from quotelake.sources.bodies import (
    SUCCESS_OUTCOMES,
    classify_responses,
    count_identical,
    dedupe_responses,
    explode_records,
    record_fields,
    spread_copy_numbers,
)
from quotelake.tables import QUOTE_FIELDS


def response_validation(responses: DataFrame) -> DataFrame:
    """One row per response_id: its outcome, object records carried, and how many copies arrived."""
    classified = classify_responses(count_identical(responses, "copies"))
    return classified.select("response_id", "feed_id", "status", "outcome", "n_records", "copies")


def oversized_responses(responses: DataFrame) -> DataFrame:
    """Successful responses that returned more records than days requested."""
    classified = classify_responses(dedupe_responses(responses))
    return classified.where((F.col("outcome") == "ok") & (F.col("n_records") > F.col("num_days"))).select(
        "response_id", "feed_id", "num_days", "n_records"
    )


def _ok(col: str = "outcome"):
    return F.col(col).isin(*SUCCESS_OUTCOMES)


def feed_fetch_summary(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per catalogued feed: responses, successes, failures, records returned and last success."""
    classified = classify_responses(dedupe_responses(responses))
    per_feed = classified.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(_ok(), 1)).alias("ok"),
        F.count(F.when(~_ok(), 1)).alias("failed"),
        F.sum("n_records").alias("records"),
        F.max(F.when(_ok(), F.col("received_at"))).alias("last_ok_at"),
    )
    out = feeds.select("feed_id").join(per_feed, "feed_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "feed_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("responses", "ok", "failed", "records")],
        "last_ok_at",
    )


def provider_daily_success(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per provider and UTC request day: requests, successes and the success rate."""
    classified = classify_responses(dedupe_responses(responses)).join(feeds.select("feed_id", "provider"), "feed_id")
    agg = classified.groupBy("provider", instant_utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(_ok(), 1)).alias("succeeded")
    )
    return agg.withColumn("rate", F.col("succeeded") / F.col("requests"))


def latency_quantiles(responses: DataFrame, feeds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per provider: responses with a reply, and approximate median and 95th-percentile latency (s)."""
    rows = dedupe_responses(responses).where(F.col("received_at").isNotNull()).join(
        feeds.select("feed_id", "provider"), "feed_id"
    )
    latency = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    q = F.percentile_approx(latency, [0.5, 0.95], accuracy)
    return rows.groupBy("provider").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "provider", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def _kinds_agg():
    """Sorted JSON kinds of the non-null values; whole numbers are numbers."""
    kind = F.when(F.col("kind") == "integer", "number").when(F.col("kind") != "null", F.col("kind"))
    return F.sort_array(F.collect_set(kind))


def infer_record_schema(responses: DataFrame) -> DataFrame:
    """Union schema of all records in array bodies: per key, records having it, nulls and JSON kinds.

    Every row counts, copies included; copies of a response are collapsed first (a map-side
    count) so each distinct body is decoded once and its records weigh as many rows as it had.
    """
    distinct = responses.groupBy("response_id").agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("__copies"))
    fields = record_fields(distinct, ["response_id", "__copies"])
    return fields.groupBy("field").agg(
        F.sum(F.col("n") * F.col("__copies")).alias("n_records"),
        F.sum(F.when(F.col("kind") == "null", F.col("n") * F.col("__copies")).otherwise(0)).alias("n_null"),
        _kinds_agg().alias("kinds"),
    )


def schema_by_provider(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per provider and record key: records having it, its JSON kinds and when it was first/last seen."""
    rows = dedupe_responses(responses).join(feeds.select("feed_id", "provider"), "feed_id")
    fields = record_fields(rows, ["provider", "received_at"])
    return fields.groupBy("provider", "field").agg(
        F.sum("n").alias("n_records"),
        _kinds_agg().alias("kinds"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def json_records(responses: DataFrame) -> DataFrame:
    """Every row as given (copies numbered by ``row_copy``), decoded into one row per object element.

    Identical rows are counted first and each distinct body is decoded once; the copies are then
    restored with their numbers, spread over tasks.
    """
    distinct = count_identical(responses)
    records = explode_records(distinct, ["response_id", "feed_id", "__copies"])
    return spread_copy_numbers(records).select("response_id", "feed_id", "pos", *QUOTE_FIELDS, "row_copy")


def non_array_bodies(responses: DataFrame) -> DataFrame:
    """Report of response rows whose body is not a JSON array, with the reason."""
    classified = classify_responses(responses.withColumn("status", F.lit(200)))
    return classified.where(F.col("outcome").isin("unparsable", "not_array")).select(
        "response_id", "feed_id", F.col("outcome").alias("reason")
    )


def raw_records(responses: DataFrame, extra: bool = False, copies: bool = True) -> DataFrame:
    """Raw records of the responses that land: status 200, array bodies, copies of a response once.

    With ``extra`` a last column lists each record's fields beside the eleven known ones. Without
    ``copies`` no response is there twice, which saves a shuffle of the bodies.
    """
    landing = responses.where(F.col("status") == 200)
    landing = dedupe_responses(landing) if copies else landing
    return explode_records(landing, ["response_id", "feed_id"], extra=extra)


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that land no records for a reason other than an empty array, once each, with that reason."""
    failed = classify_responses(responses).where(~_ok())
    return failed.select("response_id", "feed_id", "status", F.col("outcome").alias("reason")).distinct()
