"""The scheduled daily run, as one function over a dataset folder.

Steps, in order: ingest the landed pages into the raw log, upsert the fact
from the raw log, rebuild the three marts, run the staged and raw-batch
checks, and, only if no blocking check failed, estimate missing salaries and
merge them into the predictions table. The marts are published before the
checks run, so a failing check blocks only the model step. The staged uniqueness test is reported as a warning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import incremental as inc
from jobtide.operators import marts, ml, quality, serving
from jobtide.operators.staging import register_staging_views, stage_raw_postings
from jobtide.plans.feed_jobs import ingest_scheduled, scheduled_pages
from jobtide.plans.settings import REPORT_DAY, REPORT_NOW, use_utc
from jobtide.schemas import RAW_COLUMNS
from jobtide.sources.sinks import append_raw, read_raw_log, write_quarantine
from jobtide.sources.store import VersionedTable, path_exists
from jobtide.sources.tables import FACT, FEED_PAGES, PREDICTIONS, RAW_LOG, SEARCH_TERMS, fresh_dir, read_table, table_path

WARNING_CHECKS = ("job_key_unique",)
REPORT_SCHEMA = "step string, status string, rows bigint, detail string"


def load_new_pages(spark: SparkSession, pages: DataFrame, terms: DataFrame, work: str) -> DataFrame:
    """Append the records of pages that no earlier run has loaded; returns the whole raw log of ``work``.

    The keys of loaded pages are kept beside the log, so pages that land late
    are loaded by the next run. Which pages of a series are used is decided over
    all of them. The keys are stored last: a run that fails before that leaves
    its pages to the next one.
    """
    used, keys = scheduled_pages(pages, terms), f"{work}/loaded_pages"
    if path_exists(spark, keys):
        loaded = spark.read.parquet(keys).select(F.col("fetch_id").alias("__fetch"), F.col("page").alias("__page"))
        used = used.join(loaded, F.col("fetch_id").eqNullSafe(F.col("__fetch")) & F.col("page").eqNullSafe(F.col("__page")), "left_anti")
    batch, rejects = ingest_scheduled(used)
    append_raw(batch, f"{work}/raw_appended")
    write_quarantine(rejects, f"{work}/quarantine")
    used.select("fetch_id", "page").write.mode("append").parquet(keys)
    return read_raw_log(spark, f"{work}/raw_appended")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = REPORT_DAY,
    now: dt.datetime = REPORT_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Run every step of the daily schedule; returns one report row per step.

    Runs that share a ``work_dir`` build on each other: each loads the
    pages that no earlier one has loaded, whatever their fetch day.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "daily_run")
    report: list[tuple] = []

    # 1. Ingest: pages of the fetch days up to ``as_of`` that no earlier run has
    #    loaded -> new raw batches appended to the run's raw log.
    pages = read_table(spark, data_dir, FEED_PAGES).where(F.to_date("fetched_at") <= F.lit(as_of))
    appended = load_new_pages(spark, pages, read_table(spark, data_dir, SEARCH_TERMS), work)
    raw = read_table(spark, data_dir, RAW_LOG).select(*RAW_COLUMNS).unionByName(appended)
    report.append(("ingest", "ok", appended.count(), "records appended to the raw log"))

    # 2. Staging views per feed, then the fact: incremental upsert into a new
    #    version of the stored fact.
    register_staging_views(spark, raw, as_of, now)
    facts = VersionedTable(spark, f"{work}/fact", base_path=table_path(data_dir, FACT))
    fact = facts.replace(inc.refresh_fact(raw, facts.read(), as_of, now))
    report.append(("fact", "ok", fact.count(), "fact rows after upsert"))

    # 3. Marts, each replaced as a whole, then exposed to dashboard SQL.
    published_marts = {"fct_job_postings": fact}
    for name, mart in (
        ("agg_daily_metrics", marts.daily_metrics(fact)),
        ("agg_salary_by_role", marts.salary_by_role(fact)),
        ("agg_time_to_fill", marts.time_to_fill(fact, as_of)),
    ):
        published = VersionedTable(spark, f"{work}/marts/{name}").replace(mart)
        published_marts[name] = published
        report.append((name, "ok", published.count(), "mart replaced"))
    serving.register_marts(spark, published_marts)

    # 4. Checks: staged tests on the newest adzuna staging, raw suite on the
    #    newest extraction run.
    staged = stage_raw_postings(raw, as_of, now).where(F.col("source") == "adzuna")
    staged_rows = quality.staged_checks(staged, as_of).collect()
    latest_run = raw.agg(F.max("extraction_id")).first()[0]
    raw_rows = quality.raw_batch_checks(raw.where(F.col("extraction_id") == latest_run)).collect()
    blocking = 0
    for r in staged_rows + raw_rows:
        warn = r["check_name"] in WARNING_CHECKS
        status = "ok" if r["success"] else ("warn" if warn else "failed")
        blocking += status == "failed"
        report.append((f"check:{r['check_name']}", status, r["failed"], r["column_name"]))

    # 5. Model: only when no blocking check failed.
    if blocking:
        report.append(("predict", "skipped", 0, f"{blocking} failing checks"))
    elif fact.where(F.col(ml.LABEL).isNull()).isEmpty():
        report.append(("predict", "skipped", 0, "every posting has a salary"))
    else:
        scored = ml.predict_missing_salaries(
            fact, dt.datetime.combine(as_of, dt.time(7, 0)), keep=("extracted_at", "job_title")
        )
        if scored is None:
            report.append(("predict", "skipped", 0, "fewer than 50 salaried postings"))
        else:
            preds = VersionedTable(spark, f"{work}/predictions", base_path=table_path(data_dir, PREDICTIONS))
            merged = preds.replace(ml.upsert_predictions(preds.read(), scored))
            report.append(("predict", "ok", merged.count(), "predictions after merge"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
