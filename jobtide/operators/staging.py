"""Staging: filter the raw log to recent known-feed sightings and clean them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import ntz
from jobtide.functions.salary import annualize
from jobtide.functions.text import clean_text, clean_title, strip_html, surrogate_key
from jobtide.schemas import KNOWN_SOURCES, STAGED_COLUMNS

LOOKBACK_DAYS = 7

# Feeds whose salaries are already annual and pass unchanged.
ANNUAL_SALARY_SOURCES = ["themuse"]


def lookback_start(as_of: dt.date, days: int = LOOKBACK_DAYS) -> dt.datetime:
    """Midnight ``days`` before ``as_of``; sightings posted from then on are staged."""
    start = as_of - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day)


def known_feed_rows(raw: DataFrame, sources=KNOWN_SOURCES) -> DataFrame:
    """Rows of the three known feeds (exact source text) with a non-NULL title."""
    return raw.where(F.col("source").isin(*sources) & F.col("title").isNotNull())


def staged_salary(raw_bound: Column, source: Column) -> Column:
    """Annualise an hourly bound for feeds that report hourly rates."""
    return F.when(source.isin(*ANNUAL_SALARY_SOURCES), raw_bound).otherwise(annualize(raw_bound))


def clean_sightings(raw: DataFrame, now: dt.datetime | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw rows onto the staged columns (no filtering).

    ``now`` is the load time, a datetime or a per-row Column; ``keep`` names
    extra raw columns carried along.
    """
    loaded_at = now if isinstance(now, Column) else ntz(now)
    return raw.select(
        surrogate_key("source", "source_id").alias("job_key"),
        "source",
        "source_id",
        clean_title("title").alias("job_title"),
        clean_text("company").alias("company_name"),
        clean_text("location").alias("location_raw"),
        staged_salary(F.col("salary_min"), F.col("source")).alias("salary_min_annual"),
        staged_salary(F.col("salary_max"), F.col("source")).alias("salary_max_annual"),
        F.coalesce(F.col("salary_currency"), F.lit("USD")).alias("salary_currency"),
        strip_html("description").alias("description_clean"),
        F.to_date("posted_date").alias("posted_date"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        F.col("url").alias("job_url"),
        loaded_at.alias("_loaded_at"),
        *keep,
    )


def stage_raw_postings(
    raw: DataFrame, as_of: dt.date, now: dt.datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Staged sightings: known feeds, titled, posted within the lookback.

    The lookback is inclusive and has no upper bound. The raw filters are
    applied before any projection so they reach the Parquet scan.
    """
    recent = known_feed_rows(raw).where(F.col("posted_date") >= ntz(lookback_start(as_of, days)))
    return clean_sightings(recent, now).select(*STAGED_COLUMNS)


def stage_source(raw: DataFrame, source: str, as_of: dt.date, now: dt.datetime, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Staged sightings of one feed (exact source text); the per-feed staging views."""
    return stage_raw_postings(raw.where(F.col("source") == source), as_of, now, days)


def register_staging_views(spark, raw: DataFrame, as_of: dt.date, now: dt.datetime, sources=KNOWN_SOURCES) -> None:
    """Expose each feed's staged sightings as a temporary view ``stg_<source>_jobs``."""
    for source in sources:
        stage_source(raw, source, as_of, now).createOrReplaceTempView(f"stg_{source}_jobs")
