"""Incremental runs: watermark, upsert laws and the day-by-day history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import _norm
from jobtide.operators import incremental as inc
from jobtide.operators.fact import build_fact, sync_columns
from jobtide.plans import fact_jobs
from jobtide.plans.fact_jobs import FactHistory
from jobtide.schemas import FACT_COLUMNS, FACT_SCHEMA
from jobtide.sources.tables import fresh_dir, read_table


def rows(df):
    return sorted((tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in df.collect()), key=repr)


def test_refresh_is_idempotent(spark, sf001):
    raw = read_table(spark, sf001, "raw_job_postings")
    stored = read_table(spark, sf001, "posting_facts")
    as_of, now = dt.date(2024, 3, 31), dt.datetime(2024, 3, 31, 23, 59, 59)
    once = inc.refresh_fact(raw, stored, as_of, now).persist()
    twice = inc.refresh_fact(raw, once, as_of, now)
    assert rows(once) == rows(twice)


def test_empty_target_is_a_first_load(spark, sf001):
    raw = read_table(spark, sf001, "raw_job_postings")
    empty = spark.createDataFrame([], FACT_SCHEMA)
    as_of, now = dt.date(2024, 3, 31), dt.datetime(2024, 3, 31, 23, 59, 59)
    assert rows(inc.refresh_fact(raw, empty, as_of, now)) == rows(build_fact(raw, as_of, now))


def test_sync_keeps_rows_and_values(spark, sf001):
    stored = read_table(spark, sf001, "posting_facts")
    synced = sync_columns(stored)
    assert synced.columns == FACT_COLUMNS
    assert synced.count() == stored.count()
    assert synced.where(F.col("location_key").isNotNull()).count() == 0


def _brute_history(spark, raw, first, last):
    """Replay one refresh per day, the plain way."""
    fact = spark.createDataFrame([], FACT_SCHEMA)
    day = first
    while day <= last:
        now = dt.datetime.combine(day, dt.time(23, 59, 59))
        visible = raw.where(F.col("extraction_date") <= F.lit(day))
        batch = inc.newer_than_watermark(build_fact(visible, day, now), fact)
        fact = inc.upsert(fact, batch).select(*FACT_COLUMNS).checkpoint(eager=True)
        day += dt.timedelta(days=1)
    return fact


def test_history_equals_daily_replay_and_resumes(spark, sf001):
    raw = read_table(spark, sf001, "raw_job_postings")
    first, last = dt.date(2024, 2, 1), dt.date(2024, 2, 14)
    expected = rows(_brute_history(spark, raw, first, last))

    whole = FactHistory(spark, fresh_dir(spark, "test_history"))
    whole.run(raw, first, last)
    assert rows(whole.fact()) == expected

    # Stop after a middle day, resume, and replay a finished day: same rows.
    stepwise = FactHistory(spark, fresh_dir(spark, "test_history"))
    stepwise.run(raw, first, dt.date(2024, 2, 6), days_per_job=3)
    stepwise.run(raw, first, last, days_per_job=4)
    stepwise.run(raw, first, last)
    assert rows(stepwise.fact()) == expected


def test_runs_in_one_folder_build_on_each_other(spark, sf001, tmp_path):
    refresh = lambda: fact_jobs.refresh_posting_fact_job(spark, sf001, work_dir=str(tmp_path / "fact"))
    first = refresh()
    again = refresh()
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert spark.read.parquet(str(tmp_path / "fact" / "v000002")).count() == again.count()
    history, day = str(tmp_path / "history"), dt.date(2024, 1, 20)
    fact_jobs.backfill_fact_history_job(spark, sf001, last_day=day - dt.timedelta(days=9), work_dir=history)
    resumed = fact_jobs.backfill_fact_history_job(spark, sf001, last_day=day, work_dir=history)
    whole = fact_jobs.backfill_fact_history_job(spark, sf001, last_day=day)
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0 < whole.count()
