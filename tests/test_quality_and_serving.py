"""Check boundaries, the limit-then-filter dashboard table, CSV round trip,
prediction merges and the daily run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobtide.operators import ml, quality, serving
from jobtide.plans import daily
from jobtide.schemas import FACT_SCHEMA, PREDICTIONS_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2024, 1, 30, 6, 0)


def raw_rows(spark, n, salary=lambda i: 50000.0, url=lambda i: f"https://jobs.example.com/{i}", run="20240130_060000"):
    rows = [
        ("adzuna", str(i), "Data Analyst", "Acme", "Austin", salary(i), None, "USD", "SQL", url(i),
         T0, T0, "{}", T0.date(), run)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def check(df, name):
    (row,) = [r for r in df.collect() if r["check_name"] == name]
    return row["success"]


@pytest.mark.parametrize("n,ok", [(99, False), (100, True), (10000, True), (10001, False)])
def test_row_count_bounds(spark, n, ok):
    assert check(quality.raw_batch_checks(raw_rows(spark, n)), "row_count") is ok


@pytest.mark.parametrize("bad,ok", [(5, True), (6, False)])
def test_salary_range_mostly(spark, bad, ok):
    # 100 salaries, `bad` of them out of range, plus extra NULLs that must not count.
    df = raw_rows(spark, 100, salary=lambda i: -1.0 if i < bad else 50000.0).unionByName(
        raw_rows(spark, 20, salary=lambda i: None))
    assert check(quality.raw_batch_checks(df), "salary_min_range") is ok


@pytest.mark.parametrize("empty,ok", [(1, True), (2, False)])
def test_url_scheme_mostly(spark, empty, ok):
    df = raw_rows(spark, 100, url=lambda i: "" if i < empty else f"https://jobs.example.com/{i}")
    assert check(quality.raw_batch_checks(df), "url_scheme") is ok


@pytest.mark.parametrize("hours,status", [(23, "pass"), (25, "warn"), (49, "error")])
def test_freshness_thresholds(spark, hours, status):
    now = T0 + dt.timedelta(hours=hours)
    (row,) = quality.freshness(raw_rows(spark, 1), now).collect()
    assert row["status"] == status
    assert row["age_seconds"] == hours * 3600


def _fact(spark, rows):
    base = {f.name: None for f in FACT_SCHEMA.fields}
    return spark.createDataFrame([tuple(dict(base, **r)[f.name] for f in FACT_SCHEMA.fields) for r in rows], FACT_SCHEMA)


def test_facets_apply_after_the_limit(spark):
    rows = [dict(job_key=f"k{i:03d}", posted_date=dt.date(2024, 1, 1) + dt.timedelta(days=i), seniority_level="Senior",
                 job_category="Data Analyst") for i in range(1, 101)]
    rows.append(dict(job_key="old", posted_date=dt.date(2023, 12, 1), seniority_level="Junior", job_category="Data Analyst"))
    fact = _fact(spark, rows)
    assert serving.latest_postings(fact, seniority="Junior").count() == 0
    top = serving.latest_postings(fact, seniority="All").collect()
    assert sorted(r["place"] for r in top) == list(range(1, 101))
    assert "old" not in {r["title"] for r in top}


def test_prediction_merge_is_idempotent_and_keeps_stale(spark):
    stored = spark.createDataFrame(
        [("a", 1.0, dt.datetime(2024, 1, 1)), ("b", 2.0, dt.datetime(2024, 1, 1))], PREDICTIONS_SCHEMA)
    batch = spark.createDataFrame([("b", 5.0, dt.datetime(2024, 2, 1)), ("c", 6.0, dt.datetime(2024, 2, 1))],
                                  PREDICTIONS_SCHEMA)
    once = ml.upsert_predictions(stored, batch)
    twice = ml.upsert_predictions(once, batch)
    want = {("a", 1.0), ("b", 5.0), ("c", 6.0)}
    assert {(r["job_key"], r["predicted_salary"]) for r in once.collect()} == want
    assert {(r["job_key"], r["predicted_salary"]) for r in twice.collect()} == want


def test_too_few_labels_skip_the_model(spark):
    rows = [dict(job_key=f"k{i}", job_category="Data Analyst", seniority_level="Senior", location_raw="Austin",
                 salary_midpoint=float(50000 + i)) for i in range(49)]
    rows.append(dict(job_key="m", job_category="Data Analyst", seniority_level="Senior", location_raw="Austin"))
    assert ml.predict_missing_salaries(_fact(spark, rows), dt.datetime(2024, 1, 1)) is None
    rows.append(dict(job_key="k49", job_category="Data Analyst", seniority_level="Senior", location_raw="Nowhere",
                     salary_midpoint=60000.0))
    rows.append(dict(job_key="n", job_category="Data Analyst", seniority_level="Senior", location_raw="Unseen City"))
    scored = ml.predict_missing_salaries(_fact(spark, rows), dt.datetime(2024, 1, 1))
    assert sorted(r["job_key"] for r in scored.collect()) == ["m", "n"]


def test_daily_run_reports_every_step(spark, data_root):
    report = daily.daily_refresh(spark, os.path.join(data_root, "sf0.001")).collect()
    steps = [r["step"] for r in report]
    assert steps[:5] == ["ingest", "fact", "agg_daily_metrics", "agg_salary_by_role", "agg_time_to_fill"]
    assert steps[-1] == "predict"
    statuses = {r["step"]: r["status"] for r in report}
    if any(s == "failed" for s in statuses.values()):
        assert statuses["predict"] == "skipped"
    assert spark.table("agg_daily_metrics").count() > 0
    assert spark.table("stg_adzuna_jobs").where(F.col("source") != "adzuna").count() == 0


def test_merge_prefers_the_latest_sighting_of_a_key(spark):
    stored = spark.createDataFrame([], PREDICTIONS_SCHEMA)
    when = dt.datetime(2024, 2, 1)
    batch = spark.createDataFrame(
        [("k", 9.0, when, dt.datetime(2024, 1, 1), "old title"), ("k", 5.0, when, dt.datetime(2024, 1, 5), "new title")],
        "job_key string, predicted_salary double, prediction_date timestamp_ntz, extracted_at timestamp_ntz, job_title string",
    )
    (row,) = ml.upsert_predictions(stored, batch).collect()
    assert row["predicted_salary"] == 5.0


def test_daily_runs_build_on_each_other(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    fetched = spark.read.parquet(f"{data}/feed_pages.parquet").select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()
    first, second = fetched[-2]["d"], fetched[-1]["d"]

    def rows(day):
        report = daily.daily_refresh(spark, data, day, dt.datetime.combine(day, dt.time(23)), work_dir=str(tmp_path))
        ingested = next(r["rows"] for r in report.collect() if r["step"] == "ingest")
        days = spark.read.parquet(f"{tmp_path}/raw_appended").groupBy("extraction_date").count().collect()
        assert ingested == sum(r["count"] for r in days)
        return {r["extraction_date"]: r["count"] for r in days}

    once = rows(first)
    assert rows(first) == once and max(once) <= first
    assert {d: n for d, n in rows(second).items() if d <= first} == once


def test_pages_that_land_late_are_loaded_once(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    pages, terms = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("feed_pages", "search_terms"))
    late = (F.col("page") > 1) | (F.col("source") == "remoteok")

    def ids(log):
        return sorted(map(str, log.drop("extraction_id").collect()))

    whole = ids(daily.load_new_pages(spark, pages, terms, f"{tmp_path}/whole"))
    part = ids(daily.load_new_pages(spark, pages.where(~late), terms, f"{tmp_path}/parts"))
    assert 0 < len(part) < len(whole)
    for _ in range(2):
        assert ids(daily.load_new_pages(spark, pages, terms, f"{tmp_path}/parts")) == whole
