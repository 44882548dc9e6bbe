"""Data-quality jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import quality
from jobtide.operators.staging import stage_raw_postings
from jobtide.plans import reference_sql as rsql
from jobtide.plans.settings import REPORT_DAY, REPORT_NOW, use_utc
from jobtide.sources.tables import RAW_LOG, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, RAW_LOG)


def raw_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-batch expectation suite for every extraction run."""
    return quality.raw_batch_checks(_raw(spark, data_dir))


def staged_checks(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW, source: str = "adzuna"):
    """The staged-model tests on one feed's staged rows."""
    staged = stage_raw_postings(_raw(spark, data_dir), as_of, now).where(F.col("source") == source)
    return quality.staged_checks(staged, as_of)


def raw_freshness_check(spark: SparkSession, data_dir: str, now=REPORT_NOW) -> DataFrame:
    """Age of each source's newest raw sighting with warn and error status."""
    return quality.freshness(_raw(spark, data_dir), now)


# Reference SQL (DuckDB) stating what the jobs above return --------------

def _check_row(name: str, column: str | None, evaluated: str, failed: str, mostly: float | None = None) -> str:
    col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
    if mostly is None:
        success = f"({failed}) = 0"
    else:
        success = f"({evaluated}) = 0 OR ({failed}) / ({evaluated}) <= {1 - mostly} + 1e-12"
    return (
        f"SELECT extraction_id, '{name}' AS check_name, {col} AS column_name, CAST({evaluated} AS BIGINT) AS evaluated, "
        f"CAST({failed} AS BIGINT) AS failed, {success} AS success FROM s"
    )


RAW_BATCH_CHECKS_SQL = (
    """
WITH s AS (
  SELECT extraction_id, count(*) AS n, count(*) FILTER (WHERE title IS NULL) AS null_titles,
         count(*) FILTER (WHERE source IS NULL) AS null_sources, count(source) AS sources,
         count(*) FILTER (WHERE source NOT IN ('adzuna', 'remoteok', 'themuse')) AS unknown_sources,
         count(salary_min) AS salaries, count(*) FILTER (WHERE salary_min NOT BETWEEN 0 AND 1000000) AS bad_salaries,
         count(url) AS urls, count(*) FILTER (WHERE NOT regexp_matches(url, '^https?://')) AS bad_urls
  FROM raw_job_postings GROUP BY extraction_id)
"""
    + " UNION ALL ".join(
        [
            _check_row("row_count", None, "n", "CASE WHEN n BETWEEN 100 AND 10000 THEN 0 ELSE 1 END"),
            _check_row("title_not_null", "title", "n", "null_titles"),
            _check_row("source_not_null", "source", "n", "null_sources"),
            _check_row("source_in_set", "source", "sources", "unknown_sources"),
            _check_row("salary_min_range", "salary_min", "salaries", "bad_salaries", 0.95),
            _check_row("url_scheme", "url", "urls", "bad_urls", 0.99),
        ]
    )
)

STAGED_CHECKS_SQL = f"""
WITH st AS (SELECT * FROM ({rsql.STAGED_REPORT_DAY}) x WHERE source = 'adzuna'),
     s AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE job_key IS NULL) AS null_keys,
                  count(*) FILTER (WHERE job_title IS NULL) AS null_titles,
                  count(*) FILTER (WHERE posted_date IS NULL) AS null_dates,
                  count(*) FILTER (WHERE salary_min_annual NOT BETWEEN 0 AND 1000000) AS bad_salaries,
                  count(*) FILTER (WHERE posted_date > DATE '2024-03-31') AS future_dates,
                  (SELECT count(*) FROM (SELECT job_key FROM st WHERE job_key IS NOT NULL
                                         GROUP BY job_key HAVING count(*) > 1) k) AS repeated
           FROM st)
SELECT 'job_key_not_null' AS check_name, 'job_key' AS column_name, CAST(n AS BIGINT) AS evaluated,
       CAST(null_keys AS BIGINT) AS failed, null_keys = 0 AS success FROM s
UNION ALL SELECT 'job_key_unique', 'job_key', n, repeated, repeated = 0 FROM s
UNION ALL SELECT 'job_title_not_null', 'job_title', n, null_titles, null_titles = 0 FROM s
UNION ALL SELECT 'salary_min_annual_range', 'salary_min_annual', n, bad_salaries, bad_salaries = 0 FROM s
UNION ALL SELECT 'posted_date_not_null', 'posted_date', n, null_dates, null_dates = 0 FROM s
UNION ALL SELECT 'posted_date_not_future', 'posted_date', n, future_dates, future_dates = 0 FROM s
"""

RAW_FRESHNESS_CHECK_SQL = """
SELECT source, newest_extracted_at, age_seconds,
       CASE WHEN age_seconds > 172800 THEN 'error' WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT source, max(extracted_at) AS newest_extracted_at,
             CAST(trunc((epoch_us(TIMESTAMP '2024-03-31 23:59:59') - epoch_us(max(extracted_at))) / 1000000) AS BIGINT)
               AS age_seconds
      FROM raw_job_postings GROUP BY source) t
"""
