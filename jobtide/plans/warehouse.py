"""The published warehouse: staging views, the fact and its marts under fixed names, and SQL over them."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.salary import HOURLY_BELOW, HOURS_PER_YEAR
from jobtide.functions.text import HTML_TAG, NULL_SENTINEL
from jobtide.operators import incremental as inc
from jobtide.operators import marts
from jobtide.operators.staging import ANNUAL_SALARY_SOURCES, lookback_start
from jobtide.plans.report_jobs import SALARY_BY_ROLE_MART_SQL, TIME_TO_FILL_MART_SQL
from jobtide.plans.settings import FACT_DAY, REPORT_DAY, REPORT_NOW, use_utc
from jobtide.schemas import KNOWN_SOURCES
from jobtide.sources.store import VersionedTable
from jobtide.sources.tables import FACT, RAW_LOG, fresh_dir, read_table, table_path

STAGING, MARTS = "staging", "marts"
RESULT_SECONDS = 600

ROLE_PAY_AND_FILL_TIME = """
SELECT t.job_category, t.seniority_level, t.total_jobs_tracked, t.median_time_to_fill_days, s.sample_size, s.median_salary
FROM marts.agg_time_to_fill t
LEFT JOIN marts.agg_salary_by_role s ON t.job_category = s.job_category AND t.seniority_level = s.seniority_level
"""


def staging_view_sql(raw_path: str, source: str, as_of: dt.date, now: dt.datetime) -> str:
    """A feed's staged sightings as a query over the stored raw log, so that the view always shows its current rows."""
    part = lambda c: f"coalesce({c}, '{NULL_SENTINEL}')"
    yearly = lambda c: c if source in ANNUAL_SALARY_SOURCES else f"CASE WHEN {c} < {HOURLY_BELOW} THEN {c} * {HOURS_PER_YEAR} ELSE {c} END"
    return f"""
SELECT md5(concat_ws('-', {part("source")}, {part("source_id")})) AS job_key, source, source_id, trim(lower(title)) AS job_title,
       trim(company) AS company_name, trim(location) AS location_raw, {yearly("salary_min")} AS salary_min_annual,
       {yearly("salary_max")} AS salary_max_annual, coalesce(salary_currency, 'USD') AS salary_currency,
       regexp_replace(description, '{HTML_TAG}', '') AS description_clean, to_date(posted_date) AS posted_date,
       extracted_at, url AS job_url, TIMESTAMP_NTZ'{now}' AS _loaded_at
FROM parquet.`{raw_path}`
WHERE source = '{source}' AND title IS NOT NULL AND posted_date >= TIMESTAMP_NTZ'{lookback_start(as_of)}'"""


def publish_table(spark: SparkSession, table: VersionedTable, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as the next version of ``table`` and point the catalogue's ``name`` to it.

    Readers see the old version whole until the new one is complete.
    """
    table.replace(rows)
    path = table.current_path()
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return table.read()


def publish_marts(spark: SparkSession, root: str, fact: DataFrame, as_of: dt.date) -> None:
    """Replace the three marts of a fact under their names."""
    for name, mart in (
        ("agg_daily_metrics", marts.daily_metrics(fact)),
        ("agg_salary_by_role", marts.salary_by_role(fact)),
        ("agg_time_to_fill", marts.time_to_fill(fact, as_of)),
    ):
        publish_table(spark, VersionedTable(spark, f"{root}/{name}"), mart, f"{MARTS}.{name}")


def publish_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of: dt.date = REPORT_DAY, now: dt.datetime = REPORT_NOW
) -> DataFrame:
    """Publish staging views, the refreshed fact and its marts; returns what can be read under each name.

    Tables lie in ``work_dir``, by default a fresh folder. Runs that share one
    build on each other: each refreshes the fact that the last one published.
    """
    use_utc(spark)
    root = work_dir or fresh_dir(spark, "warehouse")
    for schema in (STAGING, MARTS):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for source in KNOWN_SOURCES:
        spark.sql(f"CREATE OR REPLACE VIEW {STAGING}.stg_{source}_jobs AS {staging_view_sql(table_path(data_dir, RAW_LOG), source, as_of, now)}")
    stored = VersionedTable(spark, f"{root}/fct_job_postings", base_path=table_path(data_dir, FACT))
    refreshed = inc.refresh_fact(read_table(spark, data_dir, RAW_LOG), stored.read(), as_of, now)
    fact = publish_table(spark, stored, refreshed, f"{MARTS}.fct_job_postings")
    publish_marts(spark, root, fact, as_of)
    names = [(STAGING, f"stg_{s}_jobs", "view") for s in KNOWN_SOURCES]
    names += [(MARTS, n, "table") for n in ("fct_job_postings", "agg_daily_metrics", "agg_salary_by_role", "agg_time_to_fill")]
    return spark.createDataFrame(
        [row for name in names for row in _columns_of(spark, *name)],
        "schema_name string, relation_name string, column_name string, kind string, n_rows bigint, non_null bigint",
    )


def _columns_of(spark: SparkSession, schema: str, relation: str, kind: str) -> list[tuple]:
    found = spark.table(f"{schema}.{relation}")
    n, *filled = found.agg(F.count("*"), *[F.count(c) for c in found.columns]).first()
    return [(schema, relation, c, kind, n, k) for c, k in zip(found.columns, filled, strict=True)]


class StatementCache:
    """Answers SQL statements over the published tables, repeated ones from stored results.

    A result is used for at most ``seconds``; after that the statement runs
    again, so it shows what was published in the meantime.
    """

    def __init__(self, spark: SparkSession, seconds: float = RESULT_SECONDS, clock=time.monotonic):
        self.spark, self.seconds, self.clock = spark, seconds, clock
        self.results: dict[str, tuple[float, str]] = {}

    def run(self, statement: str) -> DataFrame:
        now = self.clock()
        self.results = {s: r for s, r in self.results.items() if now - r[0] < self.seconds}
        if statement not in self.results:
            path = fresh_dir(self.spark, "dashboard-results")
            self.spark.sql(statement).write.parquet(path)
            self.results[statement] = (now, path)
        return self.spark.read.parquet(self.results[statement][1])


def dashboard_sql(
    spark: SparkSession, data_dir: str, statement: str = ROLE_PAY_AND_FILL_TIME, cache: StatementCache | None = None, as_of: dt.date = FACT_DAY
) -> DataFrame:
    """Publish the stored fact with its marts and answer a SELECT statement over their names."""
    use_utc(spark)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {MARTS}")
    root, fact = fresh_dir(spark, "dashboard"), read_table(spark, data_dir, FACT)
    fact = publish_table(spark, VersionedTable(spark, f"{root}/fct_job_postings"), fact, f"{MARTS}.fct_job_postings")
    publish_marts(spark, root, fact, as_of)
    return (cache or StatementCache(spark)).run(statement)


# The default statement over the marts' own reference SQL (DuckDB).
ROLE_PAY_AND_FILL_TIME_SQL = f"""
SELECT t.job_category, t.seniority_level, t.total_jobs_tracked, t.median_time_to_fill_days, s.sample_size, s.median_salary
FROM ({TIME_TO_FILL_MART_SQL}) t
LEFT JOIN ({SALARY_BY_ROLE_MART_SQL}) s ON t.job_category = s.job_category AND t.seniority_level = s.seniority_level
"""
