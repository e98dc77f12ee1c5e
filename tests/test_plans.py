"""Plan shapes that matter at scale: pruning, no Python in the bronze build, lazy transforms."""

from __future__ import annotations

import os

from quotelake.plans import jobs as J
from quotelake.plans.bronze import bronze_quotes, fill_header
from quotelake.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_build_runs_without_python_and_limits_groups_before_the_shuffle(spark):
    df = bronze_quotes(read_table(spark, data_dir("sf0.001"), "quote_records"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WindowGroupLimit" in plan


def test_fill_is_lazy(spark):
    records = read_table(spark, data_dir("sf0.001"), "quote_records")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    fill_header(records)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_scans_read_only_needed_columns(spark):
    df = J.cast_numeric(spark, data_dir("sf0.001"))
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in scan and "create_date" not in scan


def test_filters_reach_the_scan(spark):
    df = J.parse_create_date(spark, data_dir("sf0.001"))
    assert "PushedFilters: [IsNotNull(create_date)]" in df._jdf.queryExecution().executedPlan().toString()


def test_top_rows_are_a_bounded_sort(spark):
    assert "TakeOrderedAndProject" in _plan(J.latest_daily_rows(spark, data_dir("sf0.001")))


def test_data_folder_is_configured():
    assert os.path.isdir(data_dir("sf0.001"))


def test_no_batch_query_plans_a_cartesian_or_nested_loop_join(spark):
    import inspect

    tables = data_dir("sf0.001")
    for name, job in inspect.getmembers(J, inspect.isfunction):
        if job.__module__ != J.__name__ or name.startswith("_") or name in ("target_order", "target_latest", "crossrate_closure"):
            continue
        plan = _plan(job(spark, tables))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_bronze_plan_without_broadcasts_keeps_its_shuffles_few(spark):
    import re

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = bronze_quotes(read_table(spark, data_dir("sf0.001"), "quote_records"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert len(exchanges) <= 4 and "rangepartitioning" not in exchanges
    assert plan.count("WindowGroupLimit") >= 2
