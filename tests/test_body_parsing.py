"""Response-body decoding against a brute-force decoder written with Python's json module."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.plans import responses as S
from quotelake.sources.bodies import infer_record_table
from quotelake.tables import QUOTE_FIELDS
from tests.conftest import data_dir


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _decode(body, literal_numbers=True):
    """Elements of a JSON array body (numbers as their literal text by default), else None."""
    if body is None:
        return None
    hooks = {"parse_float": str, "parse_int": str} if literal_numbers else {}
    try:
        doc = json.loads(body, **hooks)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def brute_force_records(rows, keep_status_200=True):
    out = []
    for r in rows:
        if keep_status_200 and r["status"] != 200:
            continue
        elems = _decode(r["body"])
        if elems is None:
            continue
        for pos, e in enumerate(elems):
            if isinstance(e, dict):
                out.append((r["response_id"], r["feed_id"], pos, *[_text(e.get(f)) for f in QUOTE_FIELDS]))
    return sorted(out, key=repr)


def _responses(scale):
    return pq.read_table(os.path.join(data_dir(scale), "feed_responses.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_records_match_brute_force(spark, scale):
    rows = _responses(scale)
    seen, distinct = set(), []
    for r in rows:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            distinct.append(r)
    expected = brute_force_records(distinct)
    df = S.raw_records(spark.read.parquet(os.path.join(data_dir(scale), "feed_responses.parquet")))
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_records_keep_copies(spark, scale):
    rows = _responses(scale)
    expected = brute_force_records(rows, keep_status_200=False)
    df = S.json_records(spark.read.parquet(os.path.join(data_dir(scale), "feed_responses.parquet")))
    got = sorted((tuple(r)[:-1] for r in df.collect()), key=repr)
    assert got == expected


def test_number_literals_and_odd_elements_are_kept(spark):
    # Bodies made up for the test: exponent and signed-zero literals, a string that looks like a key,
    # a non-object element, a JSON error object and a cut-off array.
    bodies = [
        (1, 7, 200, '[{"code":"EUR","bid":1.1e-7,"ask":-0,"name":"a \\":5 b","high":1.50}, 5, {"bid":null}]'),
        (2, 7, 200, '{"status":404,"code":"Nope"}'),
        (3, 7, 200, '[{"bid":"1.0"},'),
        (4, 7, 500, '[{"bid":"9"}]'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, feed_id long, status int, body string")
    got = {(r.response_id, r.pos): r for r in S.raw_records(df).collect()}
    assert set(got) == {(1, 0), (1, 2)}
    first = got[(1, 0)]
    assert (first.bid, first.ask, first.high, first.name, first.code) == ("1.1e-7", "-0", "1.50", 'a ":5 b', "EUR")
    assert got[(1, 2)].bid is None


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    return "number"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_schema_matches_brute_force(spark, scale):
    stats = {}
    for r in _responses(scale):
        for e in _decode(r["body"], literal_numbers=False) or []:
            if not isinstance(e, dict):
                continue
            for k, v in e.items():
                n, nulls, kinds = stats.get(k, (0, 0, set()))
                stats[k] = (n + 1, nulls + (v is None), kinds | ({_kind(v)} if v is not None else set()))
    expected = sorted((k, n, nulls, sorted(kinds)) for k, (n, nulls, kinds) in stats.items())
    df = S.infer_record_schema(spark.read.parquet(os.path.join(data_dir(scale), "feed_responses.parquet")))
    got = sorted((r.field, r.n_records, r.n_null, list(r.kinds)) for r in df.collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_by_provider_matches_brute_force(spark, scale):
    feeds = {r["feed_id"]: r["provider"] for r in pq.read_table(os.path.join(data_dir(scale), "quote_feeds.parquet")).to_pylist()}
    seen, stats = set(), {}
    for r in _responses(scale):
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        provider = feeds.get(r["feed_id"])
        if provider is None:
            continue
        for e in _decode(r["body"], literal_numbers=False) or []:
            if not isinstance(e, dict):
                continue
            for k, v in e.items():
                n, kinds, first, last = stats.get((provider, k), (0, set(), None, None))
                t = r["received_at"]
                first = t if first is None or (t is not None and t < first) else first
                last = t if last is None or (t is not None and t > last) else last
                stats[(provider, k)] = (n + 1, kinds | ({_kind(v)} if v is not None else set()), first, last)
    expected = sorted(
        (p, k, n, sorted(kinds), first.replace(tzinfo=None) if first else None, last.replace(tzinfo=None) if last else None)
        for (p, k), (n, kinds, first, last) in stats.items()
    )
    df = S.schema_by_provider(
        spark.read.parquet(os.path.join(data_dir(scale), "feed_responses.parquet")),
        spark.read.parquet(os.path.join(data_dir(scale), "quote_feeds.parquet")),
    )
    got = sorted((r.provider, r.field, r.n_records, list(r.kinds), r.first_seen, r.last_seen) for r in df.collect())
    assert got == expected


# Bodies made up for the test: repeated keys, nested values, escapes, white space, half a surrogate pair.
ODD_RECORDS = r"""
 [ {"bid" : "1", "bid" :"2" , "Bid":3, "meta": {"a b" : [1.50, "x  y\"z"] , "a b":"\u00e9"}, " bid":null},
   5, "text", null, [ {"bid":"no"} ], {}, {"ok":true, "":"e", "ask": {"n": 1 , "n":2}, "name":"\ud800!", "big": 12345678901234567890123}
 ] """


def test_repeated_keys_land_and_other_fields_are_listed(spark):
    df = spark.createDataFrame([(1, 7, 200, ODD_RECORDS)], "response_id long, feed_id long, status int, body string")
    records = sorted(S.raw_records(df, extra=True).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.bid, r.ask, r.name) for r in records] == [(0, "2", None, None), (5, None, None, None), (6, None, '{"n":1,"n":2}', "?!")]
    assert [[tuple(x) for x in r.extra] for r in records] == [
        [(" bid", None), ("Bid", "3"), ("meta", r'{"a b":[1.50,"x  y\"z"],"a b":"\u00e9"}')],
        [],
        [("", "e"), ("big", "12345678901234567890123"), ("ok", "true")],
    ]
    assert sorted(S.raw_records(df).collect()) == sorted(r[:-1] for r in records)


def test_inferred_table_takes_null_clashing_and_mixed_keys(spark):
    bodies = [
        (1, 7, '[{"never":null,"b":1,"pos":"x","B":true,"n":1,"m":{"k":1,"k":2}},{"b":2.5,"n":-3,"v":"text","v2":[1]}]'),
        (2, 7, '[{"v":5,"response_id":1}]'), (3, 7, "no json"), (4, 7, None),
    ]
    df = spark.createDataFrame(bodies, "response_id long, feed_id long, body string")
    table = infer_record_table(df)
    assert {f.name: f.dataType.simpleString() for f in table.schema} == {
        "response_id": "bigint", "feed_id": "bigint", "pos": "bigint", "B": "boolean", "b_2": "double", "m": "variant", "n": "bigint",
        "never": "string", "pos_2": "string", "response_id_2": "bigint", "v": "variant", "v2": "variant",
    }
    text = table.select("response_id", "pos", "b_2", "n", "pos_2", *[F.to_json(c).alias(c) for c in ("m", "v", "v2")])
    assert sorted(map(tuple, text.collect()), key=repr) == [
        (1, 0, 1.0, 1, "x", '{"k":2}', None, None), (1, 1, 2.5, -3, None, None, '"text"', "[1]"), (2, 0, None, None, None, None, "5", None),
    ]
    assert infer_record_table(df.where("response_id > 2")).columns == ["response_id", "feed_id", "pos"]
