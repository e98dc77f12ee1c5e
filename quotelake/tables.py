"""Names and schemas of the lake's tables, and reading them from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven quote fields of a provider record, as the raw layer stores them (all text).
QUOTE_FIELDS = (
    "ask", "bid", "code", "codein", "create_date", "high", "low", "name", "pctChange", "timestamp", "varBid",
)
# Header fields: sent in a response's first record only, copied onto the others.
HEADER_FIELDS = ("code", "codein", "name")
# Price and change fields typed to DOUBLE in the bronze layer.
PRICE_FIELDS = ("ask", "bid", "high", "low", "pctChange", "varBid")

QUOTE_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

# Columns of a bronze quote built from stored raw records.
BRONZE_COLUMNS = (
    "record_id", "fetch_id", "feed_id", "pos", "code", "codein", "name",
    "ask", "bid", "high", "low", "pctChange", "varBid", "timestamp", "datetime",
)
# Columns of a raw record landed from a response body.
RAW_COLUMNS = ("response_id", "feed_id", "pos") + QUOTE_FIELDS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder), else the Parquet folder ``<tables_dir>/<name>``."""
    from quotelake.sources.lake import path_exists

    base = tables_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    if not path_exists(spark, path) and path_exists(spark, f"{base}/{name}"):
        path = f"{base}/{name}"
    return spark.read.parquet(path)
