"""Hand-worked rows through staging, dedup, enrichment and the marts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import marts
from jobtide.operators.fact import build_fact
from jobtide.schemas import FACT_SCHEMA, RAW_SCHEMA

AS_OF = dt.date(2024, 1, 30)
NOW = dt.datetime(2024, 1, 30, 23, 59, 59)


def _t(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


# Made-up postings: id, source, title, company, location, min, max, description, posted day, extracted day.
GOLDEN = [
    ("1", "adzuna", " Senior Data Analyst ", "Acme", "Remote", 100000.0, 120000.0, "SQL", 24, 25),
    ("2", "remoteok", "senior data analyst", " Acme", "Remote", 50.0, 70.0, "<p>Spark</p>", 24, 26),
    ("3", "themuse", "Senior Data Analyst", "ACME", "Remote", None, None, "Excellent pay", 24, 27),
    ("4", "adzuna", "Jr Business Analyst", "Beta", "Austin", 999.0, 1000.0, None, 23, 30),
    ("5", "adzuna", "Data Scientist", "Beta", "Austin", 90000.0, None, "dbt", 22, 30),
    ("6", "adzuna", None, "Beta", "Austin", None, None, "dbt", 28, 30),
    ("7", "remoteok", "SRE Manager", "Gamma", "Remote", None, 80000.0, "Python, R, SQL", 28, 30),
    ("8", "themuse", "International BI Developer", "Delta", "Paris", 40.0, None, "labour laws", 28, 30),
    ("9", "other", "Data Analyst", "Delta", "Paris", None, None, "SQL", 28, 30),
]


@pytest.fixture(scope="module")
def golden_fact(spark):
    rows = []
    for sid, src, title, comp, loc, lo, hi, desc, posted, seen in GOLDEN:
        cur = None if src == "themuse" else "USD"
        rows.append(
            (src, sid, title, comp, loc, lo, hi, cur, desc, f"https://jobs.example.com/{sid}", _t(posted, 0),
             _t(seen, 6), "{}", _t(seen, 6).date(), f"202401{seen:02d}_060000")
        )
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    return build_fact(raw, AS_OF, NOW).persist()


def test_fact_rows(golden_fact):
    got = {
        r["source_id"]: (r["seniority_level"], r["job_category"], r["skills_array"], r["salary_midpoint"],
                         r["days_since_posted"])
        for r in golden_fact.collect()
    }
    assert got == {
        "2": ("Senior", "Data Analyst", ["Spark"], 124800.0, 6),
        "3": ("Senior", "Data Analyst", ["Excel"], None, 6),
        "4": ("Junior", "Business Analyst", [], 1039460.0, 7),
        "7": ("Senior", "Other Analytics", ["Python", "SQL"], 80000.0, 2),
        "8": ("Intern", "BI Analyst", ["AWS", "R"], 40.0, 2),
    }


def test_daily_metrics(golden_fact):
    daily = {r["posted_date"].day: r for r in marts.daily_metrics(golden_fact).collect()}
    assert sorted(daily) == [23, 24, 28]
    d28 = daily[28]
    assert (d28["total_jobs_posted"], d28["unique_companies"]) == (2, 2)
    assert (d28["avg_salary"], d28["p25_salary"], d28["median_salary"], d28["p75_salary"]) == (
        40020.0, 20030.0, 40020.0, 60010.0)
    assert d28["pct_with_salary"] == 100.0
    assert d28["jobs_7d_ma"] == pytest.approx(1.6667, abs=1e-3)
    assert d28["salary_7d_ma"] == pytest.approx(401426.667, abs=1e-3)
    assert daily[24]["pct_with_salary"] == 50.0
    assert daily[24]["salary_7d_ma"] == pytest.approx(582130.0)
    assert daily[23]["jobs_7d_ma"] == 1.0


def test_time_to_fill(golden_fact):
    got = {
        (r["job_category"], r["seniority_level"]): (
            r["total_jobs_tracked"], r["total_closed_jobs"], r["avg_time_to_fill_days"],
            r["median_time_to_fill_days"], r["currently_active_jobs"], r["avg_age_of_active_jobs"])
        for r in marts.time_to_fill(golden_fact, AS_OF).collect()
    }
    assert got == {
        ("Data Analyst", "Senior"): (2, 1, 2.0, 2.0, 1, 3.0),
        ("BI Analyst", "Intern"): (1, 0, None, None, 1, 2.0),
        ("Business Analyst", "Junior"): (1, 0, None, None, 1, 7.0),
        ("Other Analytics", "Senior"): (1, 0, None, None, 1, 2.0),
    }


def _role_fact(spark, salaries):
    base = {f.name: None for f in FACT_SCHEMA.fields}
    rows = []
    for i, s in enumerate(salaries):
        r = dict(base, job_key=f"k{i}", job_category="Data Analyst", seniority_level="Senior", salary_midpoint=s)
        rows.append(tuple(r[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_role_mart_ten_rows(spark):
    fact = _role_fact(spark, [10000.0 * i for i in range(1, 11)])
    (row,) = marts.salary_by_role(fact).collect()
    assert (row["sample_size"], row["avg_salary"], row["p10_salary"], row["p25_salary"], row["median_salary"],
            row["p75_salary"], row["p90_salary"], row["salary_stddev"]) == (
        10, 55000.0, 19000.0, 32500.0, 55000.0, 77500.0, 91000.0, 30277.0)


def test_role_mart_nine_rows_is_empty(spark):
    fact = _role_fact(spark, [10000.0 * i for i in range(1, 10)])
    assert marts.salary_by_role(fact).count() == 0
    assert marts.role_salary_stats(fact).count() == 1


def test_rounding_is_half_away_from_zero(spark):
    from jobtide.functions.salary import round_half_up

    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 0)).collect()]
    assert got == [3.0, -3.0, 0.0]
