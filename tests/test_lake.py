"""Lake writes: overwrite, append, day-partition overwrite and the checked replace."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from quotelake.sources import lake


def test_overwrite_leaves_only_the_second_write(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lake.overwrite_table(spark.range(3), root, "raw", "t")
    lake.overwrite_table(spark.range(1), root, "raw", "t")
    assert [r.id for r in lake.read_table(spark, root, "raw", "t").collect()] == [0]


def test_replace_refuses_empty_version_and_keeps_table(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    path = lake.table_path(root, "raw", "t")
    lake.replace_table(spark.range(2), path)
    with pytest.raises(RuntimeError):
        lake.replace_table(spark.range(0), path, validate=lake.require_rows("test"))
    assert sorted(r.id for r in lake.read_path(spark, path).collect()) == [0, 1]


def test_replace_may_read_the_table_it_replaces(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    path = lake.table_path(root, "raw", "t")
    lake.replace_table(spark.range(3), path)
    lake.replace_table(lake.read_path(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in lake.read_path(spark, path).collect()) == [1, 2]


def test_partition_overwrite_touches_only_new_days(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    path = lake.table_path(root, "bronze", "t")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    lake.overwrite_partitions(spark.createDataFrame([(1, d1), (2, d2)], "id long, day date"), path, ["day"])
    lake.overwrite_partitions(spark.createDataFrame([(3, d2)], "id long, day date"), path, ["day"])
    assert sorted((r.id, r.day) for r in lake.read_path(spark, path).collect()) == [(1, d1), (3, d2)]


def test_delta_is_never_replaced_silently(spark):
    import importlib.util

    if importlib.util.find_spec("delta") is not None:
        pytest.skip("Delta is installed here")
    with pytest.raises(RuntimeError):
        lake.overwrite_table(spark.range(1), tempfile.mkdtemp(), "raw", "t", fmt="delta")


def test_landing_that_yields_nothing_fails_and_changes_nothing(spark):
    from quotelake.plans.lake_jobs import land_raw

    root = tempfile.mkdtemp(prefix="lake-")
    # Responses made up for the test: one real array, then a run where every body is empty or broken.
    first = spark.createDataFrame(
        [(1, 7, 200, '[{"code":"EUR","bid":"5.1","timestamp":"1704304800"}]')],
        "response_id long, feed_id long, status int, body string",
    )
    land_raw(first, root, require_records=True)
    empty = spark.createDataFrame(
        [(2, 7, 200, "[]"), (3, 7, 500, "<html>"), (4, 7, None, None)],
        "response_id long, feed_id long, status int, body string",
    )
    with pytest.raises(RuntimeError):
        land_raw(empty, root, require_records=True)
    raw = lake.read_table(spark, root, "raw", "quote_records")
    assert [(r.response_id, r.code) for r in raw.collect()] == [(1, "EUR")]


def test_refused_replacement_leaves_no_staging_copy(spark):
    import glob
    import os

    root = tempfile.mkdtemp(prefix="lake-")
    path = lake.table_path(root, "raw", "t")
    lake.replace_table(spark.range(1), path)
    with pytest.raises(RuntimeError):
        lake.replace_table(spark.range(0), path, validate=lake.require_rows("test"))
    assert glob.glob(os.path.join(root, "raw", "_staging", "*")) == []


def test_bronze_can_be_stored_partitioned_by_month(spark):
    import os

    from quotelake.plans.lake_jobs import bronze_quotes
    from quotelake.plans.bronze import bronze_quotes as build
    from quotelake.tables import read_table
    from tests.conftest import data_dir

    root = tempfile.mkdtemp(prefix="lake-")
    stored = bronze_quotes(spark, data_dir("sf0.001"), root=root, partition_by=("month",))
    expected = build(read_table(spark, data_dir("sf0.001"), "quote_records"))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))
    assert any(name.startswith("month=") for name in os.listdir(lake.table_path(root, "bronze", "quotes")))


def test_input_tables_may_be_plain_folders(spark):
    from quotelake.tables import read_table

    folder = tempfile.mkdtemp(prefix="tables-")
    spark.range(3).write.parquet(f"{folder}/quote_feeds")
    assert read_table(spark, folder, "quote_feeds").count() == 3


def test_response_files_are_opened_once(spark):
    import shutil

    from quotelake.plans import lake_jobs as LJ

    # Answers made up for the test; the folder is gone before the records are read.
    root = tempfile.mkdtemp(prefix="files-")
    os.makedirs(f"{root}/incoming")
    for name, body in {"7": '[{"bid":"5.1"},{"bid":5.20}]', "8": "<html>"}.items():
        with open(f"{root}/incoming/{name}.json", "w") as f:
            f.write(body)
    catalog = spark.createDataFrame([(7, 1), (8, 2)], "response_id long, feed_id long")
    records = LJ.land_json_folder(spark, f"{root}/incoming", catalog, root)
    shutil.rmtree(f"{root}/incoming")
    assert sorted((r.response_id, r.feed_id, r.pos, r.bid) for r in records.collect()) == [(7, 1, 0, "5.1"), (7, 1, 1, "5.20")]
    refused = spark.read.parquet(f"{root}/quarantine/json_files").collect()
    assert [(r.response_id, r.reason) for r in refused] == [(8, "unparsable")]
