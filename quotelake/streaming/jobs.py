"""Streaming versions of the landing and bronze jobs.

* ``start_raw_landing`` - responses -> raw records, a response id landed once (stateful dedup);
  each batch is written into its own ``batch_id`` partition with dynamic partition overwrite, so
  replaying a batch after a failure rewrites the same rows instead of adding them again.
* ``start_bronze_upkeep`` - raw records -> day-partitioned bronze. Late records are never dropped: every
  UTC day that a batch touches is brought up to date (``quotelake.plans.upkeep``). An optional hook runs after
  each batch (the latest-quote table uses it).
* ``start_feed_health`` - running per-feed counts kept in the streaming state store, each batch
  publishing the complete result table.
* ``start_hourly_landing_counts`` - per-hour counts kept in lake tables rather than state: exact
  distinct fetches and feeds per hour, recounted for the days each batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import instant_utc_day
from quotelake.plans import lake_jobs as LJ
from quotelake.plans import upkeep
from quotelake.sources import lake
from quotelake.sources.bodies import SUCCESS_OUTCOMES, classify_responses
from quotelake.plans import responses as S
from quotelake.tables import RAW_COLUMNS

BATCH = upkeep.BATCH


def _file_stream(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- raw landing ----------------------------------------------------------------------------

def start_raw_landing(
    spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Land streamed responses into ``<root>/raw/quote_records``, each response id once."""
    raw_path = lake.table_path(root, "raw", LJ.RAW_TABLE)
    quarantine_path = lake.table_path(root, "quarantine", "feed_responses")
    responses = _file_stream(spark, source_dir, schema, max_files).dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stamp = F.lit(batch_id).cast("bigint")
        lake.overwrite_partitions(S.raw_records(batch).withColumn(BATCH, stamp), raw_path, [BATCH])
        lake.overwrite_partitions(S.quarantined_responses(batch).withColumn(BATCH, stamp), quarantine_path, [BATCH])
        batch.unpersist()

    return _run(responses.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_streamed_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table written by ``start_raw_landing``."""
    return lake.read_path(spark, lake.table_path(root, "raw", LJ.RAW_TABLE)).select(*RAW_COLUMNS)


# --- bronze upkeep --------------------------------------------------------------------------

def start_bronze_upkeep(
    spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
    after_batch: Callable[[SparkSession, str, upkeep.Days], None] | None = None,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``<root>/bronze/quotes`` equal to the bronze quotes of every raw record streamed so far.

    ``after_batch`` is called with the days that each batch changed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = upkeep.land_batch(batch, batch_id, root)
        if after_batch is not None:
            after_batch(spark, root, days)

    records = _file_stream(spark, source_dir, schema, max_files)
    return _run(records.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The table of latest quotes that ``upkeep.publish_latest_quotes`` keeps."""
    return lake.read_path(spark, lake.table_path(root, "serving", "latest_quotes"))


# --- monitors -------------------------------------------------------------------------------

def _publish_complete(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        lake.replace_table(batch, path)

    return write


def start_feed_health(
    spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Running fetch-health counts per feed at ``<root>/monitor/feed_health``; a response id counts once."""
    responses = _file_stream(spark, source_dir, schema, max_files).dropDuplicates(["response_id"])
    ok = F.col("outcome").isin(*SUCCESS_OUTCOMES)
    health = classify_responses(responses).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.max("received_at").alias("last_received_at"),
    )
    path = lake.table_path(root, "monitor", "feed_health")
    return _run(health.writeStream.outputMode("complete").foreachBatch(_publish_complete(path)), checkpoint, available_now)


def _utc_hour(ts: str):
    """Start of the UTC hour holding ``ts`` (epoch arithmetic, whatever the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def start_hourly_landing_counts(
    spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Records, fetches and feeds landed per UTC hour at ``<root>/monitor/hourly_landing``.

    No id sets are kept in state. Each batch writes its (hour, fetch, feed, records) rows to its
    own (day, batch) partition of a parts table, so a replayed batch rewrites them instead of
    counting twice; then the hours of the days the batch touched are recounted from the parts with
    distributed distinct counts, and the result (one row per hour) is replaced with those counts
    plus the untouched hours. An hour that holds a large share of all fetches is therefore counted
    across tasks, not in one state row.
    """
    parts_path = lake.table_path(root, "monitor", "_hourly_parts")
    result_path = lake.table_path(root, "monitor", "hourly_landing")
    parts_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()), T.StructField("fetch_id", T.LongType()),
            T.StructField("feed_id", T.LongType()), T.StructField("records", T.LongType()),
            T.StructField("day", T.DateType()), T.StructField(BATCH, T.LongType()),
        ]
    )
    result_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()), T.StructField("day", T.DateType()),
            T.StructField("records", T.LongType()), T.StructField("fetches", T.LongType()),
            T.StructField("feeds", T.LongType()),
        ]
    )
    records = _file_stream(spark, source_dir, schema, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(_utc_hour("landed_at").alias("window_start"), "fetch_id", "feed_id").agg(
            F.count(F.lit(1)).alias("records")
        ).withColumns({"day": instant_utc_day("window_start"), BATCH: F.lit(batch_id).cast("bigint")})
        lake.overwrite_partitions(parts, parts_path, ["day", BATCH])
        stored = lake.read_path(spark, parts_path, schema=parts_schema)
        days = F.broadcast(stored.where(F.col(BATCH) == batch_id).select(F.col("day").alias("__day")).distinct())
        touched = stored.join(days, stored["day"] == days["__day"], "left_semi")
        counts = touched.groupBy("window_start", "day").agg(
            F.sum("records").alias("records"),
            F.count_distinct("fetch_id").alias("fetches"),
            F.count_distinct("feed_id").alias("feeds"),
        )
        if lake.path_exists(spark, result_path):
            previous = lake.read_path(spark, result_path, schema=result_schema)
            kept = previous.join(days, previous["day"] == days["__day"], "left_anti")
            counts = kept.unionByName(counts)
        lake.replace_table(counts, result_path)

    return _run(records.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_monitor(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = lake.read_path(spark, lake.table_path(root, "monitor", name))
    if name == "hourly_landing":
        return table.select("window_start", "records", "fetches", "feeds")
    return table
