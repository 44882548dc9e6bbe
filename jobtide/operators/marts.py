"""Aggregate marts over the posting fact: daily trends, salary by role, time to fill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import date_lit
from jobtide.functions.rules import seniority_rank
from jobtide.functions.salary import round_half_up

MOVING_ROWS = 7
MIN_ROLE_SAMPLE = 10
CLOSED_AFTER_DAYS = 3


def daily_metrics(fact: DataFrame, window_rows: int = MOVING_ROWS) -> DataFrame:
    """Per posting date: volume, companies, salary stats, tag counts, coverage, moving averages.

    One grouped aggregate computes every measure (the three quartiles in one
    exact ``percentile`` call). The moving averages then run over one row per
    date, so their single-partition window holds only as many rows as there
    are dates.
    """
    mid = F.col("salary_midpoint")
    q = F.percentile(mid, [0.25, 0.5, 0.75])
    daily = fact.groupBy("posted_date").agg(
        F.count(F.lit(1)).alias("total_jobs_posted"),
        F.count_distinct("company_name").alias("unique_companies"),
        round_half_up(F.avg(mid), 0).alias("avg_salary"),
        q.alias("__q"),
        F.count_if(F.col("job_category") == "Data Analyst").alias("data_analyst_count"),
        F.count_if(F.col("job_category") == "Data Scientist").alias("data_scientist_count"),
        F.count_if(F.col("job_category") == "Business Analyst").alias("business_analyst_count"),
        F.count_if(F.col("seniority_level") == "Senior").alias("senior_count"),
        F.count_if(F.col("seniority_level") == "Mid-Level").alias("mid_count"),
        F.count_if(F.col("seniority_level") == "Junior").alias("junior_count"),
        F.count_if(F.col("has_salary_info")).alias("jobs_with_salary"),
    )
    frame = Window.orderBy("posted_date").rowsBetween(-(window_rows - 1), 0)
    pct = F.lit(100).cast("decimal(20,0)") * F.col("jobs_with_salary").cast("decimal(20,0)") / F.col(
        "total_jobs_posted"
    ).cast("decimal(20,0)")
    return daily.select(
        "posted_date",
        "total_jobs_posted",
        "unique_companies",
        "avg_salary",
        round_half_up(F.col("__q")[1], 0).alias("median_salary"),
        round_half_up(F.col("__q")[0], 0).alias("p25_salary"),
        round_half_up(F.col("__q")[2], 0).alias("p75_salary"),
        "data_analyst_count",
        "data_scientist_count",
        "business_analyst_count",
        "senior_count",
        "mid_count",
        "junior_count",
        "jobs_with_salary",
        F.round(pct, 1).cast("double").alias("pct_with_salary"),
        F.avg(F.col("total_jobs_posted")).over(frame).alias("jobs_7d_ma"),
        F.avg(F.col("avg_salary")).over(frame).alias("salary_7d_ma"),
    )


ROLE_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def role_salary_stats(fact: DataFrame, min_sample: int = 1) -> DataFrame:
    """Salary statistics per (category, seniority) over salaried rows.

    Exact interpolated percentiles; every statistic is rounded half away from
    zero. Groups with fewer than ``min_sample`` salaried rows are dropped.
    """
    mid = F.col("salary_midpoint")
    stats = (
        fact.where(mid.isNotNull())
        .groupBy("job_category", "seniority_level")
        .agg(
            F.count(F.lit(1)).alias("sample_size"),
            F.avg(mid).alias("__avg"),
            F.percentile(mid, ROLE_QUANTILES).alias("__q"),
            F.stddev_samp(mid).alias("__sd"),
        )
        .where(F.col("sample_size") >= min_sample)
    )
    return stats.select(
        "job_category",
        "seniority_level",
        "sample_size",
        round_half_up(F.col("__avg"), 0).alias("avg_salary"),
        round_half_up(F.col("__q")[0], 0).alias("p10_salary"),
        round_half_up(F.col("__q")[1], 0).alias("p25_salary"),
        round_half_up(F.col("__q")[2], 0).alias("median_salary"),
        round_half_up(F.col("__q")[3], 0).alias("p75_salary"),
        round_half_up(F.col("__q")[4], 0).alias("p90_salary"),
        round_half_up(F.col("__sd"), 0).alias("salary_stddev"),
    )


def salary_by_location_role(fact: DataFrame) -> DataFrame:
    """Salary quartiles per (location, category) over salaried rows, however few."""
    mid = F.col("salary_midpoint")
    stats = fact.where(mid.isNotNull()).groupBy("location_raw", "job_category").agg(
        F.count(F.lit(1)).alias("sample_size"), F.percentile(mid, [0.25, 0.5, 0.75]).alias("__q")
    )
    quartiles = [round_half_up(F.col("__q")[k], 0).alias(name) for k, name in enumerate(("p25_salary", "median_salary", "p75_salary"))]
    return stats.select("location_raw", "job_category", "sample_size", *quartiles)


def salary_by_role(fact: DataFrame, min_sample: int = MIN_ROLE_SAMPLE) -> DataFrame:
    """The role mart: role_salary_stats for groups of at least ``min_sample`` rows."""
    return role_salary_stats(fact, min_sample)


def sort_by_role(df: DataFrame) -> DataFrame:
    """Category, then seniority from Intern to Management, other levels last."""
    return df.orderBy(
        F.col("job_category").asc_nulls_last(),
        seniority_rank(F.col("seniority_level")).asc_nulls_last(),
        F.col("seniority_level").asc_nulls_last(),
    )


def posting_lifecycle(fact: DataFrame, as_of: dt.date, grace_days: int = CLOSED_AFTER_DAYS) -> DataFrame:
    """Per tracked posting: first posted, last seen, days active and closed flag.

    A posting is one distinct (job_key, job_title, company_name, category,
    seniority); it counts as closed when last seen before ``as_of - grace``.
    """
    keys = ["job_key", "job_title", "company_name", "job_category", "seniority_level"]
    tracked = fact.groupBy(*keys).agg(
        F.min("posted_date").alias("first_posted_date"),
        F.to_date(F.max("extracted_at")).alias("last_seen_date"),
    )
    return tracked.select(
        *keys,
        "first_posted_date",
        "last_seen_date",
        date_lit(as_of).alias("analysis_date"),
        F.datediff("last_seen_date", "first_posted_date").cast("int").alias("days_active"),
        F.coalesce(F.col("last_seen_date") < F.date_sub(date_lit(as_of), grace_days), F.lit(False)).alias(
            "is_closed"
        ),
    )


def _fill_stats(lifecycle: DataFrame, keys: list[str]) -> DataFrame:
    closed = F.col("is_closed")
    days = F.col("days_active")
    return lifecycle.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(closed).alias("closed"),
        round_half_up(F.avg(F.when(closed, days)), 1).alias("avg_fill"),
        round_half_up(F.percentile(F.when(closed, days), 0.5), 1).alias("median_fill"),
        F.count_if(~closed).alias("active"),
        round_half_up(F.avg(F.when(~closed, days)), 1).alias("active_age"),
    )


def time_to_fill(fact: DataFrame, as_of: dt.date, grace_days: int = CLOSED_AFTER_DAYS) -> DataFrame:
    """Per (category, seniority): tracked, closed and active postings with fill times."""
    stats = _fill_stats(posting_lifecycle(fact, as_of, grace_days), ["job_category", "seniority_level"])
    return stats.select(
        "job_category",
        "seniority_level",
        F.col("tracked").alias("total_jobs_tracked"),
        F.col("closed").alias("total_closed_jobs"),
        F.col("avg_fill").alias("avg_time_to_fill_days"),
        F.col("median_fill").alias("median_time_to_fill_days"),
        F.col("active").alias("currently_active_jobs"),
        F.col("active_age").alias("avg_age_of_active_jobs"),
    )


def time_to_fill_by_company(
    fact: DataFrame, as_of: dt.date, min_tracked: int = 5, grace_days: int = CLOSED_AFTER_DAYS
) -> DataFrame:
    """Fill figures per hiring company with at least ``min_tracked`` tracked postings."""
    life = posting_lifecycle(fact, as_of, grace_days).where(F.col("company_name").isNotNull())
    stats = _fill_stats(life, ["company_name"]).where(F.col("tracked") >= min_tracked)
    return stats.select(
        "company_name",
        "tracked",
        "closed",
        F.col("avg_fill").alias("avg_days_to_fill"),
        F.col("median_fill").alias("median_days_to_fill"),
        F.col("active_age").alias("active_avg_age"),
    )
