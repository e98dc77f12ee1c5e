"""The command-line runner: every job is reachable and a run writes its result."""

from __future__ import annotations

import tempfile

from quotelake import cli
from tests.conftest import data_dir


def test_cli_lists_the_jobs_and_writes_a_result(spark):
    jobs = cli.available_jobs()
    assert {"bronze_quotes", "raw_landing", "provider_disagreement", "bronze_upsert_into"} <= set(jobs)
    out = tempfile.mkdtemp(prefix="cli-") + "/latest"
    cli.main(["latest_daily_rows", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 20
