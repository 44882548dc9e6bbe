"""Jobs that build and maintain the posting fact over a dataset folder.

Each job takes (spark, data_dir): ``data_dir`` holds the pipeline's tables
as ``<name>.parquet``. Jobs that store a table write it to their ``work_dir``
and return it read back. Runs that share a ``work_dir`` build on each other;
without one a run gets a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import incremental as inc
from jobtide.operators.dedup import dedup_latest_sightings
from jobtide.operators.fact import build_fact, classify_titles, extract_posting_skills, sync_columns
from jobtide.operators.staging import stage_raw_postings
from jobtide.plans import reference_sql as rsql
from jobtide.plans.settings import HISTORY_START, REPORT_DAY, REPORT_NOW, use_utc
from jobtide.schemas import FACT_COLUMNS, FACT_SCHEMA
from jobtide.sources.store import ChangeLog, VersionedTable, read_text, write_text
from jobtide.sources.tables import FACT, RAW_LOG, fresh_dir, read_table, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, RAW_LOG)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, FACT)


def stage_raw_postings_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW) -> DataFrame:
    """Staged sightings of the raw log within the lookback of ``as_of``."""
    return stage_raw_postings(_raw(spark, data_dir), as_of, now)


def dedup_latest_sightings_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW) -> DataFrame:
    """The latest staged sighting per (title, company, location)."""
    return dedup_latest_sightings(stage_raw_postings(_raw(spark, data_dir), as_of, now))


def classify_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw title with its cleaned form, seniority and category."""
    return classify_titles(_raw(spark, data_dir))


def extract_posting_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored description with its skill labels."""
    return extract_posting_skills(_fact(spark, data_dir))


def fact_store(spark: SparkSession, data_dir: str | None = None, work_dir: str | None = None) -> VersionedTable:
    """The fact store in ``work_dir``; the dataset's stored fact (if given) is its starting version."""
    base = table_path(data_dir, FACT) if data_dir else None
    return VersionedTable(spark, work_dir or fresh_dir(spark, "fact"), base_path=base)


def build_posting_fact_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW, work_dir: str | None = None) -> DataFrame:
    """Full build of the fact from the raw log, written as a new version of the fact store."""
    built = build_fact(_raw(spark, data_dir), as_of, now)
    return fact_store(spark, work_dir=work_dir).replace(built)


def newer_than_watermark_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW) -> DataFrame:
    """Built fact rows strictly newer than the stored fact's latest extraction."""
    return inc.new_fact_rows(_raw(spark, data_dir), _fact(spark, data_dir), as_of, now)


def refresh_posting_fact_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW, work_dir: str | None = None) -> DataFrame:
    """Incremental run: upsert new sightings into the stored fact and replace it.

    The result goes to a new version of the store; the old one stays current
    until the write has committed, so a failed run loses nothing.
    """
    store = fact_store(spark, data_dir, work_dir)
    refreshed = inc.refresh_fact(_raw(spark, data_dir), store.read(), as_of, now)
    return store.replace(refreshed)


def sync_fact_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact on the current schema, stored as a new version."""
    store = fact_store(spark, data_dir)
    return store.replace(sync_columns(store.read()))


def late_sightings_report_job(spark: SparkSession, data_dir: str, as_of=REPORT_DAY, now=REPORT_NOW) -> DataFrame:
    """Built rows the incremental rule never loads (new keys at or before the watermark)."""
    return inc.late_sightings(build_fact(_raw(spark, data_dir), as_of, now), _fact(spark, data_dir))


class FactHistory:
    """A resumable day-by-day fact history stored as a change log.

    Each replayed day appends the rows it loads as that day's partition of
    the log (its day number is the version); the fact after any day is the
    newest rows per job_key up to it. ``progress`` records the last
    completed day and the watermark after it, written only after the day's
    rows are committed, so a stopped run resumes after that day.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_day: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_per_day = files_per_day
        self.log = ChangeLog(spark, f"{self.root}/changes", key="job_key")
        self.progress_path = f"{self.root}/progress"

    def progress(self) -> tuple[dt.date | None, dt.datetime | None]:
        text = read_text(self.spark, self.progress_path)
        if not text:
            return None, None
        day, mark = text.split("|")
        return dt.date.fromisoformat(day), (dt.datetime.fromisoformat(mark) if mark else None)

    def run(self, raw: DataFrame, first_day: dt.date, last_day: dt.date, days_per_job: int | None = None) -> None:
        """Replay the days after the last completed one, up to ``last_day``.

        ``days_per_job`` groups consecutive days into one distributed job
        (all remaining days when None); the result does not depend on it.
        """
        done, mark = self.progress()
        start = first_day if done is None else max(first_day, done + dt.timedelta(days=1))
        while start <= last_day:
            end = last_day if days_per_job is None else min(last_day, start + dt.timedelta(days=days_per_job - 1))
            loaded = inc.replay_batches(raw, start, end, start_watermark=mark)
            loaded = loaded.withColumn("__day_no", F.datediff(F.col(inc.DAY), F.lit(EPOCH_DAY))).drop(inc.DAY)
            # Group each day's rows into ``files_per_day`` files (spread by key)
            # instead of one file per day and input partition.
            bucket = F.pmod(F.xxhash64("job_key"), F.lit(self.files_per_day))
            self.log.write_versions(loaded.repartition("__day_no", bucket), "__day_no")
            # The newest loaded time so far, read from this job's partitions only.
            lo_no, hi_no = _day_no(start), _day_no(end)
            written = self.log.read_all().where(F.col(ChangeLog.VERSION).between(lo_no, hi_no))
            new_mark = written.agg(F.max("extracted_at")).first()[0]
            if new_mark is not None and (mark is None or new_mark > mark):
                mark = new_mark
            write_text(self.spark, self.progress_path, f"{end.isoformat()}|{mark.isoformat(sep=' ') if mark else ''}")
            start = end + dt.timedelta(days=1)

    def fact(self) -> DataFrame:
        if not self.log.exists():
            return self.spark.createDataFrame([], schema=FACT_SCHEMA)
        return self.log.current(FACT_COLUMNS)


EPOCH_DAY = dt.date(1970, 1, 1)


def _day_no(day: dt.date) -> int:
    return (day - EPOCH_DAY).days


def backfill_fact_history_job(
    spark: SparkSession, data_dir: str, first_day=HISTORY_START, last_day=REPORT_DAY, days_per_job: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact by replaying one daily incremental run per day of the span.

    With the ``work_dir`` of a stopped run it goes on after that one's last completed day.
    """
    history = FactHistory(spark, work_dir or fresh_dir(spark, "fact_history"))
    history.run(_raw(spark, data_dir), first_day, last_day, days_per_job)
    return history.fact()


__all__ = [
    "stage_raw_postings_job",
    "dedup_latest_sightings_job",
    "classify_titles_job",
    "extract_posting_skills_job",
    "build_posting_fact_job",
    "newer_than_watermark_job",
    "refresh_posting_fact_job",
    "sync_fact_columns_job",
    "late_sightings_report_job",
    "backfill_fact_history_job",
    "FactHistory",
]


# Reference SQL (DuckDB) for the jobs above, at their default dates.
_FACT_SELECT_COLS = (
    "job_key, source, source_id, company_key, {location_key} AS location_key, job_title, company_name, "
    "location_raw, seniority_level, job_category, skills_array, salary_min_annual, salary_max_annual, "
    "salary_midpoint, salary_currency, description_clean, job_url, posted_date, extracted_at, _loaded_at, "
    "days_since_posted, has_salary_info"
)

STAGE_RAW_POSTINGS_SQL = rsql.STAGED_REPORT_DAY

DEDUP_LATEST_SIGHTINGS_SQL = rsql.dedup_sql(rsql.STAGED_REPORT_DAY)

BUILD_POSTING_FACT_SQL = rsql.FACT_REPORT_DAY

CLASSIFY_TITLES_SQL = f"""
SELECT title, trim(lower(title), ' ') AS job_title,
       {rsql.seniority_sql("trim(lower(title), ' ')")} AS seniority_level,
       {rsql.category_sql("trim(lower(title), ' ')")} AS job_category
FROM (SELECT DISTINCT title FROM raw_job_postings WHERE title IS NOT NULL) t
"""

EXTRACT_POSTING_SKILLS_SQL = f"""
SELECT description_clean, {rsql.skills_sql('description_clean')} AS skills_array,
       CAST(len({rsql.skills_sql('description_clean')}) AS INTEGER) AS n_skills
FROM (SELECT DISTINCT description_clean FROM posting_facts) d
"""

NEWER_THAN_WATERMARK_SQL = f"""
SELECT * FROM ({rsql.FACT_REPORT_DAY}) f
WHERE (SELECT max(extracted_at) FROM posting_facts) IS NULL
   OR extracted_at > (SELECT max(extracted_at) FROM posting_facts)
"""

SYNC_FACT_COLUMNS_SQL = f"""
SELECT {_FACT_SELECT_COLS.format(location_key='CAST(NULL AS VARCHAR)')} FROM posting_facts
"""

REFRESH_POSTING_FACT_SQL = f"""
WITH batch AS ({NEWER_THAN_WATERMARK_SQL})
SELECT {_FACT_SELECT_COLS.format(location_key='CAST(NULL AS VARCHAR)')} FROM posting_facts
WHERE job_key NOT IN (SELECT job_key FROM batch)
UNION ALL
SELECT * FROM batch
"""

LATE_SIGHTINGS_REPORT_SQL = f"""
SELECT job_key, source, source_id, job_title, company_name, posted_date, extracted_at,
       CAST(trunc((epoch_us((SELECT max(extracted_at) FROM posting_facts)) - epoch_us(extracted_at)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM ({rsql.FACT_REPORT_DAY}) f
WHERE extracted_at <= (SELECT max(extracted_at) FROM posting_facts)
  AND job_key NOT IN (SELECT job_key FROM posting_facts)
"""
