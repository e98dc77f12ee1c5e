"""Fetch every feed's quotes over HTTP on the executors: one GET per request row.

The request URL is ``<url>/<num_days>``, exactly as stored (a trailing slash in ``url`` gives
``//``). Rows without a url or day count get an error and send nothing. Requests are spread over
``parallelism`` tasks (the cluster's default parallelism unless given), each task keeping up to
``concurrency`` requests in flight, so at most parallelism x concurrency connections are open.
Each request has a bounded timeout and a bounded number of retries with exponential backoff on
connection errors, 429 and 5xx. Requests may carry their own headers, such as a provider's API key.

A fetch is an external side effect, so callers store its result once (``fetch_and_store``) and
parse the stored copy; a lazy DataFrame would otherwise fetch again on every action.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources import lake

FETCHED = (
    "response_id bigint, feed_id bigint, request_url string, num_days int, requested_micros bigint, received_micros bigint, "
    "status int, body string, error string"
)
_FETCHED_TYPES = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]] for c in FETCHED.split(", ")]
# Columns of a fetched response, those of a stored response table and its request_url.
RESPONSE_COLUMNS = (
    "response_id", "feed_id", "request_url", "num_days", "requested_at", "received_at", "status", "body", "error",
)
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

# A transport takes (url, timeout seconds) and returns (status, body); it raises on network errors. If the
# requests have headers, it gets those of its request as a third argument, ``headers``.
Transport = Callable[..., "tuple[int, str]"]


def http_get(url: str, timeout: float, headers: dict[str, str] | None = None) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP error statuses are returned, not raised."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("only http and https addresses are fetched")
    req = urllib.request.Request(url, headers={"Accept": "application/json", **(headers or {})})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def fetch_one(url: str, transport: Transport, timeout: float, retries: int, backoff: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one request after at most ``retries`` retries."""
    attempt = 0
    while True:
        try:
            status, body = transport(url, timeout)
            if status in RETRY_STATUSES and attempt < retries:
                raise _Retry()
            return status, body, None
        except _Retry:
            pass
        except Exception as e:
            if attempt >= retries:
                return None, None, f"{type(e).__name__}: {e}"
        attempt += 1
        time.sleep(backoff * (2 ** (attempt - 1)))


class _Retry(Exception):
    pass


def request_urls(requests: DataFrame) -> DataFrame:
    """``requests`` with ``request_url``: ``url/num_days``, NULL when either is missing."""
    return requests.withColumn("request_url", F.concat(F.col("url"), F.lit("/"), F.col("num_days").cast("string")))


def fetch_feeds(
    requests: DataFrame,
    transport: Transport = http_get,
    timeout: float = 10.0,
    retries: int = 2,
    backoff: float = 0.5,
    parallelism: int | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """One response row per request row (lazy), with the columns ``RESPONSE_COLUMNS``.

    ``requests`` has feed_id, url, num_days and, optionally, ``headers``, a MAP of text. Every request gets a
    random ``response_id``, so responses of many runs can share a table.
    """
    headers = "headers" in requests.columns
    urls = request_urls(requests).select(
        F.col("feed_id").cast("bigint").alias("feed_id"), "request_url", F.col("num_days").cast("int").alias("num_days"),
        *(["headers"] if headers else []),
    ).repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)

    def one(request: tuple) -> tuple:
        feed_id, url, num_days, *sent = request
        started, received = time.time_ns() // 1000, None
        if url is None:
            status, body, error = None, None, "request not sent: url or num_days missing"
        else:
            send = partial(transport, headers=dict(sent[0] or {})) if headers else transport
            status, body, error = fetch_one(url, send, timeout, retries, backoff)
            received = None if status is None else time.time_ns() // 1000
        return (uuid.uuid4().int >> 65, feed_id, url, num_days, started, received, status, body, error)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                rows = list(pool.map(one, zip(*[c.to_pylist() for c in batch.columns])))
                columns = zip(*rows) if rows else [[]] * len(_FETCHED_TYPES)
                arrays = [pa.array(c, t) for c, t in zip(columns, _FETCHED_TYPES)]
                yield pa.record_batch(arrays, [c.split()[0] for c in FETCHED.split(", ")])

    fetched = urls.mapInArrow(fetch_batches, FETCHED)
    times = {f"{c}_at": F.timestamp_micros(f"{c}_micros") for c in ("requested", "received")}
    return fetched.withColumns(times).select(*RESPONSE_COLUMNS)


def fetch_and_store(requests: DataFrame, path: str, **fetch_options) -> DataFrame:
    """Fetch once, store the responses at ``path``, and return the stored copy."""
    lake.replace_table(fetch_feeds(requests, **fetch_options), path)
    return lake.read_path(requests.sparkSession, path)


def active_requests(feeds: DataFrame) -> DataFrame:
    """The request table of the fetch job: every active feed with its url, day count and headers, if any."""
    return feeds.where(F.col("active")).select("feed_id", "url", "num_days", *[c for c in feeds.columns if c == "headers"])


def sendable_requests(feeds: DataFrame) -> DataFrame:
    """The active feeds that have a day count and an http or https address."""
    web = F.lower(F.col("url")).rlike("^https?://")
    return active_requests(feeds).where(web & F.col("num_days").isNotNull())
