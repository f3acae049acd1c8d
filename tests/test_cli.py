"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from nodestar.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("warehouse_refresh", "fed_funds_by_donor", "wh_kpi", "node_validate",
                 "services_stream_monthly_counts"):
        assert name in jobs


def test_run_a_streaming_job(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="nodestar-cli-") + "/counts"
    assert main(["services_stream_monthly_counts", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_run_a_job_to_parquet(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="nodestar-cli-") + "/donors"
    assert main(["fed_funds_by_donor", root, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["donor_name", "fund_type", "total_ksh",
                                               "transactions"]
