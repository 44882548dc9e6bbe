"""The published warehouse, replayed payloads, search terms and salary effects against plain versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest

from jobtide.operators.drivers import salary_drivers
from jobtide.operators.search_terms import search_term_yield
from jobtide.operators.staging import stage_source
from jobtide.plans import warehouse
from jobtide.plans.settings import REPORT_DAY, REPORT_NOW
from jobtide.schemas import FEED_PAGES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from jobtide.sources.replay import replay_payloads


def test_second_publication_builds_on_the_first(spark, odd_dir, tmp_path):
    first = sorted(tuple(r) for r in warehouse.publish_warehouse(spark, odd_dir, str(tmp_path)).collect())
    assert {r[:2] for r in first} == {
        ("staging", "stg_adzuna_jobs"), ("staging", "stg_remoteok_jobs"), ("staging", "stg_themuse_jobs"), ("marts", "fct_job_postings"),
        ("marts", "agg_daily_metrics"), ("marts", "agg_salary_by_role"), ("marts", "agg_time_to_fill"),
    }
    fact = spark.table("marts.fct_job_postings")
    assert (fact.count(), fact.count()) == next(r[4:] for r in first if r[1:3] == ("fct_job_postings", "job_key"))
    assert sorted(tuple(r) for r in warehouse.publish_warehouse(spark, odd_dir, str(tmp_path)).collect()) == first
    raw = spark.read.parquet(f"{odd_dir}/raw_job_postings.parquet")
    for source in ("adzuna", "themuse"):
        view, staged = spark.table(f"staging.stg_{source}_jobs"), stage_source(raw, source, REPORT_DAY, REPORT_NOW)
        assert view.schema.simpleString() == staged.schema.simpleString()
        assert view.exceptAll(staged).count() == staged.exceptAll(view).count() == 0 < view.count()


def test_repeated_statements_are_answered_from_the_cache(spark, sf001, odd_dir):
    clock = [0.0]
    cache = warehouse.StatementCache(spark, seconds=600, clock=lambda: clock[0])
    count = lambda: cache.run("SELECT count(*) AS n FROM marts.fct_job_postings").first()["n"]
    warehouse.dashboard_sql(spark, sf001, cache=cache)
    old = count()
    warehouse.dashboard_sql(spark, odd_dir, cache=cache)
    new = spark.table("marts.fct_job_postings").count()
    clock[0] = 599
    assert count() == old != new
    clock[0] = 600
    assert count() == new


def test_salary_effects_minimise_the_penalised_errors(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/posting_facts.parquet")
    rows = [r for r in fact.collect() if r["salary_midpoint"] is not None and 0 <= r["salary_midpoint"] <= 1_000_000]
    held = [{("category", r["job_category"]), ("seniority", r["seniority_level"]), *(("skill", s) for s in r["skills_array"])} for r in rows]
    names = sorted(set().union(*held))
    # Ordinary least squares with one more row per effect, which asks it to be zero.
    x = np.array([[1.0] + [float(n in h) for n in names] for h in held])
    x = np.vstack([x, np.hstack([np.zeros((len(names), 1)), np.eye(len(names))])])
    want = np.linalg.lstsq(x, np.array([r["salary_midpoint"] for r in rows] + [0.0] * len(names)), rcond=None)[0]
    got = {(r["kind"], r["feature"]): (r["postings"], r["effect"]) for r in salary_drivers(fact).collect()}
    assert set(got) == {*names, ("base", "base")}
    assert {n: got[n][0] for n in names} == {n: sum(n in h for h in held) for n in names}
    assert [got[("base", "base")][1], *(got[n][1] for n in names)] == pytest.approx(want.tolist(), abs=0.01)
    assert salary_drivers(fact.limit(0)).count() == 0


def test_search_term_yield(spark):
    """Made-up pages: terms that share postings, records without an id, and a page after a gap."""
    body = lambda *ids: json.dumps({"results": [{"id": i, "title": "t"} if i else {"title": "t"} for i in ids]})
    day = dt.datetime(2024, 1, 5, 6)
    pages = [
        (1, "adzuna", "a", 1, body(1, 2, 2, None), day), (1, "adzuna", "a", 2, body(3), day), (1, "adzuna", "a", 2, body(3), day),
        (2, "adzuna", "b", 1, body(2, 4), day), (2, "adzuna", "b", 3, body(9), day), (3, "adzuna", "a", 1, body(1), day),
        (4, "themuse", "a", 1, body(1), day), (5, "adzuna", "c", 1, None, day),
    ]
    terms = spark.createDataFrame([], "term_id bigint, source string, search_term string, max_pages int, is_scheduled boolean")
    got = search_term_yield(spark.createDataFrame(pages, FEED_PAGES_SCHEMA), terms)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("adzuna", "a", 2, 3, 6, 3, 2), ("adzuna", "b", 1, 1, 2, 2, 1), ("adzuna", "c", 1, 0, 0, 0, 0), ("themuse", "a", 1, 1, 1, 1, 1),
    ]


def test_search_term_yield_of_odd_pages(spark, tmp_path):
    """Made-up pages: no series or term, only rejected records, and a posting that another term's rejected record names."""
    day = dt.datetime(2024, 1, 5, 6)
    record = lambda i, **more: {"id": i, "title": "t"} | more
    adzuna = lambda *records: json.dumps({"results": records})
    pages = [
        (None, "adzuna", "a", 1, adzuna(record(1)), day), (None, "adzuna", "a", 2, adzuna(record(2), "junk"), day), (2, "adzuna", None, 1, adzuna(record(1)), day),
        (3, "adzuna", "b", 1, adzuna(record(2, created="junk"), record(None, created=5)), day), (3, "adzuna", "b", None, adzuna(record(8)), day),
        (4, "remoteok", "c", 1, json.dumps(["made-up metadata", record(5), record(5)]), day), (5, "other", "a", 1, adzuna(record(1)), day),
    ]
    schema = "term_id bigint, source string, search_term string, max_pages int, is_scheduled boolean"
    spark.createDataFrame(pages, FEED_PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/terms")
    got = search_term_yield(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("pages", "terms")))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r) for r in got.collect()), key=repr) == [
        ("adzuna", "a", 0, 2, 2, 2, 1), ("adzuna", "b", 1, 1, 0, 0, 0), ("adzuna", None, 1, 0, 0, 0, 0),
        ("other", "a", 1, 0, 0, 0, 0), ("remoteok", "c", 1, 1, 2, 1, 1),
    ]
    # Pages are dealt out by series once, bodies included.
    assert plan.count("Exchange hashpartitioning(fetch_id") == 1


def test_payloads_are_mapped_anew(spark):
    day = dt.datetime(2024, 1, 5, 6)

    def stored(source, raw_data, **values):
        row = dict.fromkeys(RAW_COLUMNS) | {"source": source, "source_id": "7", "title": "old", "posted_date": day, "extracted_at": day, "raw_data": raw_data}
        return tuple((row | values)[c] for c in RAW_COLUMNS)

    good = json.dumps({"id": 7, "title": "new", "company": {"display_name": "Acme"}, "created": "2024-01-02"})
    rows = [
        stored("adzuna", good), stored("adzuna", "{"), stored("adzuna", "[1]"), stored("adzuna", None), stored("Adzuna", good),
        stored(None, good), stored("adzuna", json.dumps({"created": "junk"})),
    ]
    found = replay_payloads(spark.createDataFrame(rows, RAW_SCHEMA))
    got = Counter((r["source"], r["title"], r["status"], tuple(r["changed_columns"])) for r in found.collect())
    changed = ("company", "description", "location", "posted_date", "salary_currency", "title", "url")
    assert got == {
        ("adzuna", "new", "replayed", changed): 1, ("adzuna", "old", "rejected", ()): 4,
        ("Adzuna", "old", "unknown_source", ()): 1, (None, "old", "unknown_source", ()): 1,
    }


def test_the_log_is_read_once_to_map_it_anew(spark, tmp_path):
    """Made-up rows: repeats, an empty payload, and rows of NULLs with and without a known source."""
    day = dt.datetime(2024, 1, 5, 6)
    empty = dict.fromkeys(RAW_COLUMNS)
    rows = [
        empty, empty | {"source": "themuse"}, empty | {"source": "remoteok", "raw_data": ""}, empty | {"source": "", "raw_data": "{}"},
        *[empty | {"source": "adzuna", "source_id": "None", "raw_data": "{}", "extracted_at": day}] * 2,
    ]
    spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA).write.parquet(f"{tmp_path}/raw")
    found = replay_payloads(spark.read.parquet(f"{tmp_path}/raw"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert Counter((r["source"], r["status"], r["company"], r["posted_date"], len(r["changed_columns"])) for r in found.collect()) == {
        (None, "unknown_source", None, None, 0): 1, ("", "unknown_source", None, None, 0): 1, ("themuse", "rejected", None, None, 0): 1,
        ("remoteok", "rejected", None, None, 0): 1, ("adzuna", "replayed", "Unknown", day, 7): 2,
    }
