"""Decode fetched response bodies into quote records.

A response row carries ``status`` and ``body``. A body lands when the status is 200 and the text
is a JSON array: every element that is a JSON object becomes one record with ``pos``, its 0-based
place in the array. Each quote field is kept as text: a JSON string as is, a JSON number as the
literal the provider wrote, NULL when the key is missing or null. If a record repeats a key, the last
value counts. Other keys are dropped unless asked for.

Bodies are decoded on the executors, one body per row, so the work spreads with the responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import body_fields, body_outcome, body_records
from quotelake.tables import QUOTE_FIELDS

OUTCOMES = ("timeout", "http_error", "unparsable", "not_array", "empty", "ok")
SUCCESS_OUTCOMES = ("ok", "empty")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``n_records`` to each response row.

    outcome is the first that applies: 'timeout' (status NULL), 'http_error' (status not 200),
    'unparsable' (body NULL or not JSON), 'not_array', 'empty' (``[]``), else 'ok'.
    n_records counts the object elements of 'ok' bodies and is 0 otherwise.
    """
    landed = F.col("status") == 200
    decoded = responses.withColumn("__decoded", body_outcome(F.when(landed, F.col("body"))))
    outcome = (
        F.when(F.col("status").isNull(), F.lit("timeout"))
        .when(~landed, F.lit("http_error"))
        .otherwise(F.col("__decoded.outcome"))
    )
    return decoded.withColumns({"outcome": outcome, "n_records": F.col("__decoded.n_records")}).drop("__decoded")


def explode_records(
    bodies: DataFrame, keep: Sequence[str], body: str = "body", fields: Sequence[str] = QUOTE_FIELDS, extra: bool = False
) -> DataFrame:
    """One row per object element of each array ``body``: ``keep`` columns, ``pos`` and ``fields`` as text.

    Bodies that are not JSON arrays, and non-object elements, give no rows. With ``extra`` a last column
    lists the record's other keys as (field, value), sorted by field.
    """
    records = bodies.select(*keep, F.explode(body_records(body, fields, extra=extra)).alias("__record"))
    named = [F.col(f"__record.f{i}").alias(f) for i, f in enumerate(fields)]
    return records.select(*keep, "__record.pos", *named, *(["__record.extra"] if extra else []))


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id.

    Rows sharing a response_id are exact copies, so whole-row ``distinct`` removes them. It is a
    hash aggregate keyed on the row, combined map-side; a ``dropDuplicates`` on the id alone would
    instead sort every body to pick a first value.
    """
    return responses.distinct()


def count_identical(rows: DataFrame, name: str = "__copies") -> DataFrame:
    """One row per distinct row with ``name``, how many identical rows there were (map-side combined)."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))


def spread_copy_numbers(df: DataFrame, copies: str = "__copies", name: str = "row_copy", chunk: int = 1024) -> DataFrame:
    """Each row repeated ``copies`` times, numbered 1..copies in ``name``.

    Numbers are generated in chunks of ``chunk``; the chunks are spread over tasks first, so a row
    copied millions of times does not expand inside one task.
    """
    n_chunks = F.floor((F.col(copies) - 1) / chunk).cast("int")
    chunks = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks)))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns if c != copies], F.col("__chunk")))
    start = (F.col("__chunk") * chunk + 1).cast("int")
    end = F.least(F.col(copies), (F.col("__chunk") + 1) * chunk).cast("int")
    return chunks.withColumn(name, F.explode(F.sequence(start, end))).drop("__chunk", copies)


def record_fields(bodies: DataFrame, keep: Sequence[str], body: str = "body") -> DataFrame:
    """Per body, top-level key and JSON ``kind`` of its value: ``n``, how many of the body's records have it."""
    return bodies.select(*keep, F.inline(body_fields(body)))


#: Column type of a key by the only kind of its values; several kinds, objects and arrays give a VARIANT.
_COLUMN_TYPES = {"integer": "bigint", "number": "double", "string": "string", "boolean": "boolean"}


def column_types(kinds: dict[str, set[str]], taken: Sequence[str]) -> dict[str, tuple[str, str]]:
    """(column name, type) of every key, given the kinds of its values.

    A key that is always null becomes a STRING. Column names ignore case in Spark, so a key whose name is
    in ``taken`` or equals an earlier key but for case gets a number behind it.
    """
    used, out = {t.lower() for t in taken}, {}
    for key in sorted(kinds):
        found = kinds[key] - {"null"}
        if found == {"integer", "number"}:
            found = {"number"}
        name, n = key or "_", 1
        while name.lower() in used:
            n += 1
            name = f"{key}_{n}"
        used.add(name.lower())
        out[key] = (name, _COLUMN_TYPES.get(*found, "variant") if len(found) == 1 else "variant" if found else "string")
    return out


def infer_record_table(bodies: DataFrame, keep: Sequence[str] = ("response_id", "feed_id"), body: str = "body") -> DataFrame:
    """Object elements of array bodies as a table whose columns are the union of their keys, in name order.

    Types come from the kinds of all values, a distributed aggregate; only its result, one row per key, reaches
    the driver. See ``column_types`` for keys that are always null, disagree in type or clash by name.
    """
    kinds = record_fields(bodies, (), body).groupBy("field").agg(F.collect_set("kind").alias("kinds"))
    types = column_types({r["field"]: set(r["kinds"]) for r in kinds.collect()}, (*keep, "pos"))
    variants = [key for key, (_, kind) in types.items() if kind == "variant"]
    records = bodies.select(*keep, F.explode(body_records(body, tuple(types), as_json=variants)).alias("__record"))
    typed = []
    for i, (name, kind) in enumerate(types.values()):
        text = F.col(f"__record.f{i}")
        typed.append((F.try_parse_json(text) if kind == "variant" else text.try_cast(kind)).alias(name))
    return records.select(*keep, "__record.pos", *typed)
