"""Jobs that store lake layers: raw landing, bronze, refreshes, merges and incremental runs.

Every job takes the input folder and a lake ``root`` (a fresh run folder under the session's
lake root when omitted), performs its writes, and returns the stored table read back, so what
a caller sees is what was committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import instant_utc_day
from quotelake.operators import anti_join_keys, deduplicate
from quotelake.plans import bronze as B
from quotelake.plans import catalog as C
from quotelake.plans import records as R
from quotelake.plans import responses as S
from quotelake.plans import upkeep
from quotelake.sources import http, lake
from quotelake.sources.bodies import classify_responses, explode_records
from quotelake.tables import BRONZE_COLUMNS, RAW_COLUMNS, read_table

RAW_TABLE = "quote_records"
BRONZE_TABLE = upkeep.BRONZE_TABLE
RUN = "run"
TARGET_COLUMNS = (
    "quote_id", "code", "codein", "day", "ask", "bid", "high", "low", "pctChange", "varBid", "datetime", "feed_id", "updated_at",
)
MEDALLION_BRONZE_COLUMNS = (
    "response_id", "feed_id", "pos", "ask", "bid", "code", "codein", "high", "low", "name", "pctChange", "timestamp",
    "varBid", "datetime",
)


def _root(spark: SparkSession, root: str | None) -> str:
    return root or lake.new_run_root(spark)


# --- raw layer ------------------------------------------------------------------------------

def land_raw(
    responses: DataFrame, root: str, fmt: str = "parquet", require_records: bool = False, extra: bool = False, copies: bool = True
) -> DataFrame:
    """Parse responses into raw records, replace the raw table and the quarantine of failed responses.

    With ``require_records`` a landing that yields no record fails before either table changes. For
    ``extra`` and ``copies`` see ``responses.raw_records``.
    """
    spark = responses.sparkSession
    records = S.raw_records(responses, extra, copies)
    raw_path = lake.table_path(root, "raw", RAW_TABLE)
    check = lake.require_rows("raw landing") if require_records else None
    lake.replace_table(records, raw_path, fmt, validate=check)
    lake.replace_table(S.quarantined_responses(responses), lake.table_path(root, "quarantine", "feed_responses"), fmt)
    return lake.read_path(spark, raw_path, fmt)


def raw_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land fetched response bodies as raw text records at ``<root>/raw/quote_records``."""
    return land_raw(read_table(spark, tables_dir, "feed_responses"), _root(spark, root))


def raw_landing_all_fields(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land raw records with every field the providers send, and build bronze that keeps them.

    Fields beside the eleven known ones are listed in ``extra``, so a new field never changes a table's columns.
    """
    root = _root(spark, root)
    raw = land_raw(read_table(spark, tables_dir, "feed_responses"), root, extra=True)
    store_landed_bronze(raw, root)
    return raw


# --- bronze layer ---------------------------------------------------------------------------

def store_bronze(bronze: DataFrame, root: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``<root>/bronze/quotes`` with ``bronze``; returns it read back, newest first.

    ``partition_by`` names columns of ``bronze`` (or ``month``, the first day of the quote's UTC
    month, which is then added) to partition the stored table by, so readers can prune.
    """
    spark = bronze.sparkSession
    path = lake.table_path(root, "bronze", BRONZE_TABLE)
    if "month" in partition_by and "month" not in bronze.columns:
        bronze = bronze.withColumn("month", F.trunc(instant_utc_day("datetime"), "month"))
    lake.replace_table(bronze, path, fmt, partition_by=partition_by)
    stored = lake.read_path(spark, path, fmt)
    return stored.select(*BRONZE_COLUMNS).orderBy(*B.newest_first())


def bronze_quotes(
    spark: SparkSession, tables_dir: str, root: str | None = None, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Build bronze quotes from the stored raw table (no fetching) and overwrite the bronze table."""
    records = read_table(spark, tables_dir, "quote_records")
    return store_bronze(B.bronze_quotes(records), _root(spark, root), partition_by=partition_by)


def landed_order() -> list:
    """Which of a group's landed records is its quote, and how the table is presented."""
    return [F.col("datetime").desc_nulls_last(), F.col("feed_id"), F.col("response_id"), F.col("pos")]


def bronze_from_landed(raw: DataFrame) -> DataFrame:
    """Bronze quotes of records landed from responses: fill per response, one per pair and UTC day.

    Columns that ``raw`` has beside the known ones are carried on.
    """
    others = [c for c in raw.columns if c not in RAW_COLUMNS]
    filled = B.fill_header(raw, by=("response_id",), order_by=("pos",))
    return deduplicate(B.type_quotes(filled), B.BRONZE_KEYS, landed_order()).select(*MEDALLION_BRONZE_COLUMNS, *others)


def store_landed_bronze(raw: DataFrame, root: str) -> DataFrame:
    """Replace the bronze table with the quotes of the landed records ``raw``; returns it, newest first."""
    path = lake.table_path(root, "bronze", BRONZE_TABLE)
    lake.replace_table(bronze_from_landed(raw), path)
    return lake.read_path(raw.sparkSession, path).orderBy(*landed_order())


def medallion_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land raw records, read the raw table back, then build and replace the bronze table.

    If no response yields a record the refresh fails and neither layer changes.
    """
    root = _root(spark, root)
    return store_landed_bronze(land_raw(read_table(spark, tables_dir, "feed_responses"), root, require_records=True), root)


def fetch_to_bronze(feeds: DataFrame, root: str | None = None, **fetch_options) -> DataFrame:
    """Refresh the lake from the feed catalogue ``feeds``: fetch, land raw records, build bronze from them.

    Every active feed with an http address and a day count is asked once. The answers are stored at
    ``<root>/landing/feed_responses`` with ids and times before anything is parsed, so landing, quarantine and
    bronze see the same answers and a refresh can be repeated without fetching. A feed that fails or answers
    something else than an array goes to the quarantine and stops no other. If no feed yields a record the
    refresh fails and neither layer changes. ``fetch_options`` are those of ``http.fetch_feeds``.
    """
    root = _root(feeds.sparkSession, root)
    stored = lake.table_path(root, "landing", "feed_responses")
    responses = http.fetch_and_store(http.sendable_requests(feeds), stored, **fetch_options)
    bronze = store_landed_bronze(land_raw(responses, root, require_records=True, copies=False), root)
    return bronze.drop("response_id")


SILVER_TABLE = "quotes"


def silver_quotes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build silver quotes from raw records: checked currency codes, one valid quote per pair and UTC day.

    Records that can't become a silver quote go to the quarantine with their reasons.
    """
    root = _root(spark, root)
    checked = B.checked_records(read_table(spark, tables_dir, "quote_records"), read_table(spark, tables_dir, "currency_codes"))
    path = lake.table_path(root, "silver", SILVER_TABLE)
    lake.replace_table(B.silver_quotes(checked), path)
    rejected = checked.where(F.size("reasons") > 0).select("record_id", "feed_id", "reasons")
    lake.replace_table(rejected, lake.table_path(root, "quarantine", "silver_rejects"))
    return lake.read_path(spark, path)


def bronze_rejects(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write raw records that cannot become valid bronze quotes to the quarantine; returns them."""
    root = _root(spark, root)
    rejects = R.bronze_rejects(read_table(spark, tables_dir, "quote_records"))
    path = lake.table_path(root, "quarantine", "bronze_rejects")
    lake.replace_table(rejects, path)
    return lake.read_path(spark, path)


# --- merging into an existing typed table -----------------------------------------------------

def as_target_rows(bronze_with_day: DataFrame) -> DataFrame:
    """Bronze quotes shaped as rows of the daily target table, stamped with the write time."""
    return bronze_with_day.select(
        F.col("record_id").alias("quote_id"), "code", "codein", "day", "ask", "bid", "high", "low", "pctChange",
        "varBid", "datetime", "feed_id", F.current_timestamp().alias("updated_at"),
    )


def upsert_by_key(target_path: str, new_rows: DataFrame, keys=("code", "codein", "day"), fmt: str = "parquet") -> DataFrame:
    """Merge ``new_rows`` into the table at ``target_path`` and commit the result atomically.

    Target rows whose key equals a new row's key are replaced; others stay, duplicates included;
    unmatched new rows are inserted. NULL keys never match. ``source`` tells 'target' or 'new'.
    """
    spark = new_rows.sparkSession
    target = lake.read_path(spark, target_path, fmt)
    kept = anti_join_keys(target, new_rows, list(keys)).withColumn("source", F.lit("target"))
    cols = [c for c in target.columns if c != "source"]
    merged = kept.select(*cols, "source").unionByName(new_rows.select(*cols).withColumn("source", F.lit("new")))
    lake.replace_table(merged, target_path, fmt)
    return lake.read_path(spark, target_path, fmt)


def bronze_upsert_into(spark: SparkSession, tables_dir: str, target_path: str) -> DataFrame:
    """Merge bronze quotes built from the raw records into the target table at ``target_path``."""
    new_rows = as_target_rows(B.bronze_rows_with_day(read_table(spark, tables_dir, "quote_records")))
    merged = upsert_by_key(target_path, new_rows)
    return merged.select(*TARGET_COLUMNS[:-1], "source", "updated_at")


def overwrite_days(target_path: str, new_rows: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Replace in the day-partitioned table at ``target_path`` only the days present in ``new_rows``.

    New rows without a day are not written. Returns the table with ``source``: 'new' for rows of
    replaced days, 'target' for the untouched ones.
    """
    spark = new_rows.sparkSession
    dated = new_rows.where(F.col("day").isNotNull())
    lake.overwrite_partitions(dated, target_path, ["day"], fmt)
    table = lake.read_path(spark, target_path, fmt)
    days = dated.select(F.col("day").alias("__new_day")).distinct().withColumn("__is_new", F.lit(True))
    marked = table.join(days, table["day"] == days["__new_day"], "left")
    return marked.withColumn("source", F.when(F.col("__is_new"), "new").otherwise("target")).drop("__new_day", "__is_new")


def bronze_day_partitions_into(spark: SparkSession, tables_dir: str, target_path: str) -> DataFrame:
    """Replace, in the day-partitioned target, the days present in fresh bronze quotes."""
    new_rows = as_target_rows(B.bronze_rows_with_day(read_table(spark, tables_dir, "quote_records")))
    out = overwrite_days(target_path, new_rows)
    return out.select("quote_id", "code", "codein", "day", "bid", "datetime", "feed_id", "source", "updated_at")


# --- incremental runs with a persisted progress marker -------------------------------------------

MARKER_SCHEMA = T.StructType([T.StructField("committed_upto", T.TimestampType()), T.StructField("run_at", T.TimestampType())])


def read_marker(spark: SparkSession, marker_path: str):
    """The newest committed position of an incremental job, or None before its first run."""
    if not lake.path_exists(spark, marker_path):
        return None
    return lake.read_path(spark, marker_path, schema=MARKER_SCHEMA).agg(F.max("committed_upto")).first()[0]


def commit_marker(spark: SparkSession, marker_path: str, upto) -> None:
    """Append a progress row; the marker only ever moves forward."""
    row = spark.createDataFrame([(upto,)], "committed_upto timestamp").withColumn("run_at", F.current_timestamp())
    lake.append_table(row, marker_path)


def _window(df: DataFrame, column: str, after, upto) -> DataFrame:
    cond = F.col(column).isNotNull()
    if after is not None:
        cond = cond & (F.col(column) > F.lit(after))
    if upto is not None:
        cond = cond & (F.col(column) <= F.lit(upto))
    return df.where(cond)


def _run_number(after) -> int:
    """Number of the run that starts behind the marker ``after``: a run that is repeated keeps its number."""
    return 0 if after is None else int((after - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))


def append_new_responses(spark: SparkSession, responses: DataFrame, root: str, upto=None, commit: bool = True) -> DataFrame:
    """One incremental landing run: responses received after the committed marker, up to ``upto``.

    Records and refused responses go to a folder of this run in the raw table and the quarantine; earlier
    runs are neither read nor changed. A run that stopped anywhere starts behind the same marker, so it rewrites its
    own folders: nothing is missing and nothing there twice. Then the marker moves to ``upto``. Copies of a
    response are received at the same time, so they meet in one run. Returns the new records.
    """
    marker = lake.table_path(root, "_state", "raw_incremental")
    after = read_marker(spark, marker)
    batch = _window(responses, "received_at", after, upto)
    run = F.lit(_run_number(after)).cast("bigint")
    records = S.raw_records(batch)
    lake.overwrite_partitions(records.withColumn(RUN, run), lake.table_path(root, "raw", RAW_TABLE), [RUN])
    refused = S.quarantined_responses(batch).withColumn(RUN, run)
    lake.overwrite_partitions(refused, lake.table_path(root, "quarantine", "feed_responses"), [RUN])
    if commit:
        commit_marker(spark, marker, upto if upto is not None else batch.agg(F.max("received_at")).first()[0])
    return records


def refresh_bronze_increment(spark: SparkSession, records: DataFrame, root: str, upto=None, commit: bool = True) -> None:
    """One incremental bronze run over raw records landed after the committed marker, up to ``upto``.

    Reads the new records and the quotes of the days they touch; see ``upkeep``. Rerunning a run gives the same table, so a
    stop before the marker is committed is harmless.
    """
    marker = lake.table_path(root, "_state", "bronze_incremental")
    after = read_marker(spark, marker)
    new = _window(records, "landed_at", after, upto)
    upkeep.land_batch(new, _run_number(after), root)
    if commit:
        commit_marker(spark, marker, upto if upto is not None else new.agg(F.max("landed_at")).first()[0])


# --- catalogue ------------------------------------------------------------------------------

def feed_catalog_validation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Problems of every catalogued feed; the request table written beside them excludes invalid feeds."""
    root = _root(spark, root)
    feeds = read_table(spark, tables_dir, "quote_feeds")
    codes = read_table(spark, tables_dir, "currency_codes")
    lake.replace_table(C.request_table(feeds, codes), lake.table_path(root, "config", "feed_requests"))
    return C.feed_catalog_validation(feeds, codes)


def json_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records of every array body (copies numbered); bodies that are not arrays are reported."""
    root = _root(spark, root)
    responses = read_table(spark, tables_dir, "feed_responses")
    lake.replace_table(S.non_array_bodies(responses), lake.table_path(root, "quarantine", "non_array_bodies"))
    return S.json_records(responses)


# --- stored JSON files ----------------------------------------------------------------------

def land_json_folder(spark: SparkSession, folder: str, catalog: DataFrame, root: str | None = None) -> DataFrame:
    """Raw records from a folder holding one JSON response file per response.

    Each file is read whole and decoded with the declared eleven text fields (no schema
    inference). The response id is the file's name or its ``response_id=<id>`` folder; feed_id
    comes from ``catalog`` (response_id, feed_id). The files are opened once and kept together in the landing
    layer, as opening many small files takes longer than decoding them. Files that are not JSON arrays give no
    rows and are written to the quarantine.
    """
    root = _root(spark, root)
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    from_dir = F.regexp_extract(path, r"response_id=([0-9]+)/", 1)
    from_name = F.regexp_extract(path, r"/([0-9]+)\.json$", 1)
    rid = F.when(from_dir != "", from_dir).otherwise(F.when(from_name != "", from_name)).cast("bigint")
    bodies = files.select(rid.alias("response_id"), F.col("value").alias("body"), path.alias("file_path"))
    ids = catalog.select("response_id", "feed_id").dropDuplicates(["response_id"])
    together = lake.table_path(root, "landing", "json_files")
    lake.replace_table(bodies.join(ids, "response_id", "left"), together)
    bodies = lake.read_path(spark, together)
    classified = classify_responses(bodies.withColumn("status", F.lit(200)))
    bad = classified.where(F.col("outcome").isin("unparsable", "not_array")).select(
        "response_id", "file_path", F.col("outcome").alias("reason")
    )
    lake.replace_table(bad, lake.table_path(root, "quarantine", "json_files"))
    return explode_records(bodies, ["response_id", "feed_id"]).select(*RAW_COLUMNS)


