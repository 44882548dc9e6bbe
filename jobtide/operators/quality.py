"""Data-quality checks as aggregates that return report rows.

Each check yields (check_name, column_name, evaluated, failed, success).
All checks of a suite are computed in one grouped aggregate (one pass over
the data), then unpivoted into rows; only the uniqueness check needs its own
grouping by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import date_lit, ntz, seconds_between
from jobtide.schemas import KNOWN_SOURCES

ROW_COUNT_RANGE = (100, 10000)
SALARY_RANGE = (0, 1_000_000)
SALARY_MOSTLY = 0.95
URL_MOSTLY = 0.99
WEB_URL = r"^https?://"
FRESH_WARN_SECONDS = 24 * 3600
FRESH_ERROR_SECONDS = 48 * 3600


def _check(name: str, column: str | None, evaluated: Column, failed: Column, mostly: float | None = None) -> Column:
    """One report row as a struct; ``mostly`` allows a failing share."""
    if mostly is None:
        success = failed == 0
    else:
        success = (evaluated == 0) | (failed.cast("double") / evaluated <= F.lit(1.0 - mostly) + F.lit(1e-12))
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        evaluated.cast("long").alias("evaluated"),
        failed.cast("long").alias("failed"),
        success.alias("success"),
    )


def raw_check_sums(raw: DataFrame, group_cols: list[str]) -> DataFrame:
    """The counters behind the raw-batch suite, per group (all additive)."""
    lo, hi = SALARY_RANGE
    sal = F.col("salary_min")
    url = F.col("url")
    return raw.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("source").isNull()).alias("null_sources"),
        F.count("source").alias("sources"),
        F.count_if(F.col("source").isNotNull() & ~F.col("source").isin(*KNOWN_SOURCES)).alias("unknown_sources"),
        F.count(sal).alias("salaries"),
        F.count_if(sal.isNotNull() & ~sal.between(lo, hi)).alias("bad_salaries"),
        F.count(url).alias("urls"),
        F.count_if(url.isNotNull() & ~url.rlike(WEB_URL)).alias("bad_urls"),
    )


def raw_checks_from_sums(sums: DataFrame, group_cols: list[str]) -> DataFrame:
    """Unpivot the raw-batch counters into one report row per check."""
    lo, hi = ROW_COUNT_RANGE
    rows = F.col("rows")
    checks = F.array(
        _check("row_count", None, rows, F.when(rows.between(lo, hi), 0).otherwise(1)),
        _check("title_not_null", "title", rows, F.col("null_titles")),
        _check("source_not_null", "source", rows, F.col("null_sources")),
        _check("source_in_set", "source", F.col("sources"), F.col("unknown_sources")),
        _check("salary_min_range", "salary_min", F.col("salaries"), F.col("bad_salaries"), SALARY_MOSTLY),
        _check("url_scheme", "url", F.col("urls"), F.col("bad_urls"), URL_MOSTLY),
    )
    return sums.select(*group_cols, F.inline(checks))


def raw_batch_checks(raw: DataFrame, run_col: str = "extraction_id") -> DataFrame:
    """The raw-batch suite per extraction run (repeats included)."""
    return raw_checks_from_sums(raw_check_sums(raw, [run_col]), [run_col])


def staged_checks(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """The staged-model tests over staged rows (one report row per check)."""
    lo, hi = SALARY_RANGE
    sal = F.col("salary_min_annual")
    sums = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("job_key").isNull()).alias("null_keys"),
        F.count_if(F.col("job_title").isNull()).alias("null_titles"),
        F.count_if(F.col("posted_date").isNull()).alias("null_dates"),
        F.count_if(sal.isNotNull() & ~sal.between(lo, hi)).alias("bad_salaries"),
        F.count_if(F.col("posted_date") > date_lit(as_of)).alias("future_dates"),
    )
    repeated = (
        staged.where(F.col("job_key").isNotNull())
        .groupBy("job_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    rows = F.col("rows")
    checks = F.array(
        _check("job_key_not_null", "job_key", rows, F.col("null_keys")),
        _check("job_key_unique", "job_key", rows, repeated),
        _check("job_title_not_null", "job_title", rows, F.col("null_titles")),
        _check("salary_min_annual_range", "salary_min_annual", rows, F.col("bad_salaries")),
        _check("posted_date_not_null", "posted_date", rows, F.col("null_dates")),
        _check("posted_date_not_future", "posted_date", rows, F.col("future_dates")),
    )
    return sums.select(F.inline(checks))


def freshness(raw: DataFrame, now: dt.datetime, warn: int = FRESH_WARN_SECONDS, error: int = FRESH_ERROR_SECONDS):
    """Age of the newest sighting per source, with a pass/warn/error status."""
    newest = raw.groupBy("source").agg(F.max("extracted_at").alias("newest_extracted_at"))
    age = seconds_between(F.col("newest_extracted_at"), ntz(now)).cast("long")
    return newest.select(
        "source",
        "newest_extracted_at",
        age.alias("age_seconds"),
        F.when(age > error, "error").when(age > warn, "warn").otherwise("pass").alias("status"),
    )
