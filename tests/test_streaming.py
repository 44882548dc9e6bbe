"""Streaming jobs end with the same tables as their batch counterparts,
however the input is split into micro-batches and across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import _norm
from jobtide.operators import quality
from jobtide.schemas import FACT_COLUMNS, FEED_PAGES_SCHEMA
from jobtide.streaming import jobs as sj

PARTS = 4


def _split(src: str, dst_dir: str, name: str, parts: int, upto: int | None = None) -> None:
    """Write a table as a folder of files in row order, oldest first."""
    table = pq.read_table(src)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("raw_job_postings", "feed_pages"):
        _split(os.path.join(sf001, f"{name}.parquet"), out, name, PARTS)
    for name in ("posting_facts", "search_terms", "salary_predictions"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    return out


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_sighting_counts(spark, split_dir):
    got = sj.stream_daily_sighting_counts(spark, split_dir, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_dir, "raw_job_postings.parquet"))
    want = raw.groupBy("extraction_date", "source").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("source_id").alias("postings"))
    assert rows(got, want.columns) == rows(want)


def test_quality_monitor_equals_batch_checks(spark, split_dir):
    got = sj.stream_quality_monitor(spark, split_dir, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_dir, "raw_job_postings.parquet"))
    want = quality.raw_batch_checks(raw)
    assert rows(got, want.columns) == rows(want)


def test_first_sightings_across_restart(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    work = str(tmp_path / "work")
    src = os.path.join(sf001, "raw_job_postings.parquet")
    _split(src, data, "raw_job_postings", PARTS, upto=2)
    sj.stream_first_sightings(spark, data, work_dir=work, max_files_per_trigger=1)
    _split(src, data, "raw_job_postings", PARTS)
    got = sj.stream_first_sightings(spark, data, work_dir=work, max_files_per_trigger=1)
    raw = spark.read.parquet(src)
    pick = F.min(F.struct("extracted_at", "title", "company", "posted_date")).alias("p")
    want = raw.groupBy("source", "source_id").agg(pick).select(
        "source", "source_id", "p.title", "p.company", "p.posted_date", F.col("p.extracted_at").alias("first_extracted_at"))
    assert rows(got, want.columns) == rows(want)
    announced = spark.read.parquet(os.path.join(work, "announcements"))
    assert announced.count() == want.count()


def test_listing_sessions_equal_batch(spark, split_dir):
    got = sj.stream_listing_sessions(spark, split_dir, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_dir, "raw_job_postings.parquet"))
    want = sj.listing_sessions(raw)
    assert rows(got, want.columns) == rows(want)


def test_stream_fact(spark, split_dir, sf001):
    from jobtide.operators.fact import enrich, sync_columns, to_fact
    from jobtide.operators.staging import stage_raw_postings
    from jobtide.plans.settings import REPORT_DAY, REPORT_NOW

    got = sj.stream_posting_fact(spark, split_dir, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(sf001, "raw_job_postings.parquet"))
    stored = sync_columns(spark.read.parquet(os.path.join(sf001, "posting_facts.parquet")))
    best = sj._best_staged(stage_raw_postings(raw, REPORT_DAY, REPORT_NOW))
    stored_max = stored.groupBy("job_key").agg(F.max("extracted_at").alias("m"))
    newer = best.join(stored_max, "job_key", "left").where(F.col("m").isNull() | (F.col("extracted_at") > F.col("m")))
    replacements = to_fact(enrich(newer.drop("m")), REPORT_DAY)
    kept = stored.join(replacements.select("job_key"), "job_key", "left_anti")
    want = kept.unionByName(replacements)
    assert rows(got, FACT_COLUMNS) == rows(want, FACT_COLUMNS)


def _copy_small_tables(sf001, data):
    for name in ("posting_facts", "search_terms", "salary_predictions"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))


def test_stream_fact_restart_equals_single_run(spark, sf001, split_dir, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    os.makedirs(data)
    _copy_small_tables(sf001, data)
    src = os.path.join(sf001, "raw_job_postings.parquet")
    _split(src, data, "raw_job_postings", PARTS, upto=1)
    sj.stream_posting_fact(spark, data, work_dir=work, max_files_per_trigger=1)
    _split(src, data, "raw_job_postings", PARTS)
    got = sj.stream_posting_fact(spark, data, work_dir=work, max_files_per_trigger=1)
    want = sj.stream_posting_fact(spark, split_dir, max_files_per_trigger=2)
    assert rows(got, FACT_COLUMNS) == rows(want, FACT_COLUMNS)


def _page_body(ids) -> str:
    return json.dumps({"results": [{"id": i, "title": f"t{i}", "created": "2024-01-02T03:04:05Z"} for i in ids]})


def _landings(r) -> list[tuple]:
    """Invented landings of paging series: gaps, bad pages, pages past the limit and copies that differ."""
    out = []
    for fetch in range(12):
        for page in range(r.choice([0, 1, 1]), r.randint(2, 7)):
            for k in range(r.choice([0, 1, 1, 1, 2, 3])):
                body = r.choice([None, "{", _page_body([])] + [_page_body([100 * fetch + page, k])] * 9)
                minute = r.choice([0, 0, k])
                out.append((fetch, "adzuna", f"term {fetch % 3}", page, body, dt.datetime(2024, 1, 5 + fetch % 2, 6, minute)))
    r.shuffle(out)
    return out + out[:5]


def test_a_micro_batch_is_not_read_back(spark, tmp_path, monkeypatch):
    """Made-up pages: repeats, a page without a series, and a page whose number is missing."""
    data, day = str(tmp_path / "data"), dt.datetime(2024, 1, 5, 6)
    pages = [(1, 1, _page_body([1])), (1, 2, _page_body([2, 2])), (1, 2, _page_body([2, 2])), (None, 1, _page_body([3])), (1, None, _page_body([4]))]
    rows_ = [(fetch, "adzuna", "a", page, body, day) for fetch, page, body in pages]
    spark.createDataFrame(rows_, FEED_PAGES_SCHEMA).coalesce(1).write.parquet(f"{data}/feed_pages.parquet")
    spark.createDataFrame([(1, "adzuna", "a", 4, True)], "term_id long, source string, search_term string, max_pages int, is_scheduled boolean").write.parquet(f"{data}/search_terms.parquet")
    found, read = [], sj.PageStore.read

    def noted(store, name, *args):
        df = read(store, name, *args)
        found.extend([name] if df is not None else [])
        return df

    monkeypatch.setattr(sj.PageStore, "read", noted)
    got = sj.stream_ingest_pages(spark, data)
    assert sorted(r["source_id"] for r in got.collect()) == ["1", "2", "2"]
    assert found == ["raw_log", "changes"]


def test_few_withdrawn_pages_do_not_shuffle_the_log(spark, split_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        plan = sj.stream_ingest_pages(spark, split_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
