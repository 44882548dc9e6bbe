"""Graph, sketch, similarity and model jobs against brute-force answers."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.plans import model_jobs, report_jobs


@pytest.fixture(scope="module")
def fact_rows(spark, sf001):
    return spark.read.parquet(f"{sf001}/posting_facts.parquet").collect()


def test_pagerank_matches_power_iteration(spark, sf001, fact_rows):
    got = {r["skill"]: (r["score"], r["weighted_degree"]) for r in report_jobs.skill_cooccurrence_rank(spark, sf001).collect()}
    labels = sorted({s for r in fact_rows for s in (r["skills_array"] or [])})
    idx = {s: i for i, s in enumerate(labels)}
    n = len(labels)
    w = np.zeros((n, n))
    for r in fact_rows:
        ss = sorted(set(r["skills_array"] or []))
        for i, a in enumerate(ss):
            for b in ss[i + 1:]:
                w[idx[a], idx[b]] += 1
                w[idx[b], idx[a]] += 1
    deg = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = s[deg == 0].sum()
        flow = (s[deg > 0] / deg[deg > 0]) @ w[deg > 0]
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(nxt - s).sum() < 1e-14
        s = nxt
        if done:
            break
    assert set(got) == set(labels)
    for lab in labels:
        assert got[lab][0] == pytest.approx(s[idx[lab]], abs=1e-10)
        assert got[lab][1] == deg[idx[lab]]
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, abs=1e-9)


def test_identity_clusters_match_union_find(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_job_postings.parquet").where(
        F.col("source").isin("adzuna", "remoteok", "themuse")).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_link = defaultdict(list)
    for r in raw:
        key = f"{r['source']}:{r['source_id']}"
        parent.setdefault(key, key)
        if r["url"]:
            by_link[("u", r["url"])].append(key)
        if r["title"] is not None:
            t, c, loc = r["title"].lower().strip(" "), r["company"], r["location"]
            if t != "" and c is not None and loc is not None:
                by_link[("i", t, c.strip(" "), loc.strip(" "))].append(key)
    for members in by_link.values():
        for m in members[1:]:
            union(members[0], m)
    want = {k: find(k) for k in parent}
    sizes = defaultdict(int)
    for v in want.values():
        sizes[v] += 1
    got = {r["posting_key"]: (r["cluster_id"], r["cluster_size"]) for r in
           report_jobs.posting_identity_clusters(spark, sf001).collect()}
    assert got == {k: (v, sizes[v]) for k, v in want.items()}


def _tokens(text):
    return set(w.lower() for w in re.findall(r"[^\W_]+", text or ""))


def test_near_duplicates_against_all_pairs(spark, sf001, fact_rows):
    got = {(r["job_key_a"], r["job_key_b"]): r["jaccard"] for r in report_jobs.near_duplicate_descriptions(spark, sf001).collect()}
    per_key = defaultdict(list)
    for r in fact_rows:
        t = _tokens(r["description_clean"])
        if len(t) >= 10:
            per_key[r["job_key"]].append(t)
    keys = sorted(per_key)
    truth = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            best = max(len(x & y) / len(x | y) for x in per_key[a] for y in per_key[b])
            truth[(a, b)] = best
    for pair, j in got.items():
        assert j >= 0.85 and j == pytest.approx(truth[pair])
    high = [p for p, j in truth.items() if j >= 0.9]
    found = sum(p in got for p in high)
    assert found >= 0.95 * len(high)


def test_approx_quantiles_within_rank_error(spark, sf001, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        if r["salary_midpoint"] is not None:
            groups[(r["job_category"], r["seniority_level"])].append(r["salary_midpoint"])
    for r in report_jobs.approx_salary_quantiles_by_role(spark, sf001).collect():
        vals = sorted(groups[(r["job_category"], r["seniority_level"])])
        n = len(vals)
        assert r["n"] == n
        for col, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_companies_within_bound(spark, sf001, fact_rows):
    exact = defaultdict(set)
    for r in fact_rows:
        if r["company_name"] is not None:
            exact[r["posted_date"]].add(r["company_name"])
    for r in report_jobs.approx_daily_distinct_companies(spark, sf001).collect():
        true = len(exact[r["posted_date"]])
        assert abs(r["approx_companies"] - true) <= 0.05 * true


def test_predictions_cover_missing_rows_within_label_range(spark, sf001, fact_rows):
    preds = model_jobs.predict_missing_salaries(spark, sf001).collect()
    missing = [r["job_key"] for r in fact_rows if r["salary_midpoint"] is None]
    labels = [r["salary_midpoint"] for r in fact_rows if r["salary_midpoint"] is not None]
    assert sorted(p["job_key"] for p in preds) == sorted(missing)
    lo, hi = min(labels), max(labels)
    assert all(lo <= p["predicted_salary"] <= hi for p in preds)


def test_model_learns_a_known_signal(spark):
    """Made-up postings whose salary is a category base plus a seniority step."""
    from jobtide.operators import ml
    from jobtide.schemas import FACT_SCHEMA

    rng = np.random.default_rng(7)
    cats = {"Data Analyst": 60000, "Data Scientist": 110000, "BI Analyst": 75000}
    levels = {"Junior": 0, "Mid-Level": 15000, "Senior": 35000}
    rows = []
    base = {f.name: None for f in FACT_SCHEMA.fields}
    for i in range(600):
        c = list(cats)[i % 3]
        s = list(levels)[(i // 3) % 3]
        sal = float(cats[c] + levels[s] + rng.normal(0, 2000))
        key = f"{i % 10}{i:05d}"
        r = dict(base, job_key=key, job_category=c, seniority_level=s, location_raw=f"City {i % 7}", salary_midpoint=sal)
        rows.append(tuple(r[f.name] for f in FACT_SCHEMA.fields))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    (out,) = ml.holdout_error(fact, num_trees=20).collect()
    assert out["model_rmse"] < 0.2 * out["baseline_rmse"]


def test_rows_a_microsecond_apart_are_no_repeats(spark):
    from jobtide.operators.raw_analytics import row_digest

    times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2024-01-01 00:00:00.000001', TIMESTAMP_NTZ'2024-01-01 00:00:00.000002')) AS t")
    assert times.select(row_digest(["t"])).distinct().count() == 2


def test_company_sketches_of_two_days_merge(spark):
    from jobtide.plans.report_jobs import company_sketches

    fact = spark.range(9000).selectExpr("date_add(DATE'2024-01-01', int(id % 2)) AS posted_date", "concat('c', id % 4500 + if(id % 2 = 0, 0, 1500)) AS company_name")
    union = company_sketches(fact).agg(F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("n")).first()["n"]
    exact = fact.select("company_name").distinct().count()
    assert abs(union - exact) <= 0.05 * exact
