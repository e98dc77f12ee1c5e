"""Texts that providers could send and that once broke typing or parsing; all are made up for the test."""

from pyspark.sql import functions as F

from quotelake.functions.json import body_outcome, body_records
from quotelake.functions.numbers import decimal_or_null
from quotelake.functions.pairs import normalize_pair
from quotelake.functions.times import format_epoch, parse_offset_timestamp


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_number_literals_keep_their_text_beside_long_and_misleading_strings(spark):
    first = lambda text, *fields: tuple(one(spark, text, lambda c: body_records(c, fields))[0])
    body = '[{"bid":1.50,"name":"' + "x" * 25_000_000 + '","ask":1e-07}]'
    assert first(body, "bid", "ask") == (0, "1.50", "1e-07")
    assert first('[{"name":":5, x","bid":5}]', "name", "bid") == (0, ":5, x", "5")


def test_only_a_whole_text_is_json(spark):
    outcome = lambda text: one(spark, text, lambda c: body_outcome(c)["outcome"])
    assert outcome('[{"bid":1}]') == "ok" and outcome(" [] ") == "empty" and outcome("5") == "not_array"
    junk = ('[{"bid":1}] junk', "[1][2]", "[1],[2]", "[1]} junk", "", "[NaN]", "[01]", "['a']", '["a\nb"]', "[" * 100_000, None)
    assert {outcome(text) for text in junk} == {"unparsable"}


def test_trailing_line_feed_and_second_sixty_are_refused(spark):
    assert one(spark, "EUR-BRL\nX", normalize_pair) is None
    assert one(spark, "EUR-BRL\n", normalize_pair) is None
    assert one(spark, "5.25\n", decimal_or_null) is None
    assert one(spark, "2025-03-09 10:59:60", lambda c: parse_offset_timestamp(c)) is None


def test_formatting_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, "1741487400", lambda c: format_epoch(c.cast("bigint"))) == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_bodies_of_a_batch_are_decoded_in_small_slices():
    import pyarrow as pa

    from quotelake.functions import json

    half = "x" * (json._AT_A_TIME // 2)
    bodies = pa.array([half, half, None, "", half * 3, half])
    assert [s.to_pylist() for s in json._slices(bodies)] == [[half, half, None, ""], [half * 3], [half]]
    assert [len(s) for s in json._slices(bodies[:0])] == [0]
