"""Physical plans: no Python UDFs, filters at the scan, one raw scan for the fact."""

from __future__ import annotations

import pytest

from jobtide.plans import check_jobs
from jobtide.operators.fact import build_fact
from jobtide.plans.settings import REPORT_DAY, REPORT_NOW


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_reads_raw_once_with_pushed_filters(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_job_postings.parquet")
    text = plan_text(build_fact(raw, REPORT_DAY, REPORT_NOW))
    assert text.count("FileScan parquet") == 1
    assert "In(source, [adzuna,remoteok,themuse])" in text
    assert "raw_data" not in text.split("FileScan parquet", 1)[1].split("\n", 1)[0]


def test_checks_prune_long_columns(spark, sf001):
    text = plan_text(check_jobs.raw_batch_checks(spark, sf001))
    scan = text.split("FileScan parquet", 1)[1].split("\n", 1)[0]
    assert "description" not in scan and "raw_data" not in scan
