"""Reports over the append-only raw log: sightings, repeats, runs and churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import clean_text, clean_title
from jobtide.operators.staging import known_feed_rows, staged_salary
from jobtide.schemas import KNOWN_SOURCES, RAW_COLUMNS

IDENTITY = ["job_title", "company_name", "location_raw"]


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a row's values (JSON of the named columns).

    Whole-row grouping then shuffles 32 bytes per row instead of the row's
    long description and payload text. NULL fields are omitted from the JSON
    under their fixed names, so NULL and '' stay distinct.
    """
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), exact), 256)


def cleaned_identity(raw: DataFrame) -> DataFrame:
    """Known-feed titled rows with title, company and location cleaned as staged."""
    return known_feed_rows(raw).withColumns(
        {
            "job_title": clean_title("title"),
            "company_name": clean_text("company"),
            "location_raw": clean_text("location"),
        }
    )


def cross_source_duplicates(raw: DataFrame) -> DataFrame:
    """Identities seen under at least two feeds in the whole raw log."""
    grouped = cleaned_identity(raw).groupBy(*IDENTITY).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("source", "source_id").alias("job_keys"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )
    return grouped.where(F.size("sources") >= 2).select(*IDENTITY, "sources", "job_keys", "first_seen", "last_seen")


def repost_detection(raw: DataFrame) -> DataFrame:
    """Identities a single feed lists under several ids."""
    grouped = cleaned_identity(raw).groupBy("source", *IDENTITY).agg(
        F.count_distinct("source_id").alias("ids"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return grouped.where(F.col("ids") >= 2)


def sighting_history(raw: DataFrame) -> DataFrame:
    """Per (source, source_id): sightings, days and runs seen, time span, titles."""
    return raw.groupBy("source", "source_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("extraction_date").alias("days_seen"),
        F.count_distinct("extraction_id").alias("runs"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.min("posted_date").alias("first_posted"),
        F.count_distinct("title").alias("titles"),
    )


def salary_annualization_audit(raw: DataFrame) -> DataFrame:
    """Per (run date, feed): hourly bounds, inverted and implausible ranges."""
    rows = raw.where(F.col("source").isin(*KNOWN_SOURCES))
    lo, hi = F.col("salary_min"), F.col("salary_max")
    a_lo = staged_salary(lo, F.col("source"))
    a_hi = staged_salary(hi, F.col("source"))
    hourly_feed = F.col("source") != "themuse"

    def hourly(c: Column) -> Column:
        return F.when(hourly_feed & c.isNotNull() & (c < 1000), 1).otherwise(0)

    return rows.groupBy("extraction_date", "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lo.isNotNull() | hi.isNotNull()).alias("with_salary"),
        F.sum(hourly(lo) + hourly(hi)).cast("long").alias("hourly_bounds"),
        F.count_if(a_lo.isNotNull() & a_hi.isNotNull() & (a_lo > a_hi)).alias("inverted"),
        F.count_if((a_lo > 1_000_000) | (a_hi > 1_000_000)).alias("over_million"),
        F.count_if((lo < 0) | (hi < 0)).alias("negative"),
    )


def extraction_run_summary(raw: DataFrame) -> DataFrame:
    """One health line per extraction run.

    Exact repeats are found by grouping on (run, row digest) first; every
    other measure is then summed from those groups, so the raw rows are
    shuffled once, as digests.
    """
    per_row = raw.groupBy("extraction_id", row_digest(RAW_COLUMNS).alias("__digest")).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("source", ignorenulls=False).alias("source"),
        F.first("source_id", ignorenulls=False).alias("source_id"),
        F.first("title", ignorenulls=False).alias("title"),
        F.min("extracted_at").alias("extracted_at"),
    )
    copies = F.col("__copies")
    return per_row.groupBy("extraction_id").agg(
        F.sum(copies).cast("long").alias("n_rows"),
        F.count_distinct("source", "source_id").alias("distinct_postings"),
        F.sum(copies - 1).cast("long").alias("repeat_rows"),
        F.sum(F.when(F.col("title").isNull(), copies).otherwise(0)).cast("long").alias("null_titles"),
        F.sum(F.when(~F.coalesce(F.col("source").isin(*KNOWN_SOURCES), F.lit(False)), copies).otherwise(0))
        .cast("long")
        .alias("unknown_source_rows"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count_distinct("source").alias("sources"),
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows stored more than once, identical in every column."""
    grouped = raw.groupBy(
        row_digest(RAW_COLUMNS).alias("__digest"), "source", "source_id", "extraction_id", "extracted_at"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select("source", "source_id", "extraction_id", "extracted_at", "copies")


def title_variants(raw: DataFrame) -> DataFrame:
    """Cleaned titles that arrive under at least two raw spellings."""
    titled = raw.where(F.col("title").isNotNull()).withColumn("job_title", clean_title("title"))
    grouped = titled.groupBy("job_title").agg(
        F.count_distinct("title").alias("spellings"), F.count(F.lit(1)).alias("sightings")
    )
    return grouped.where(F.col("spellings") >= 2)


# Runs of Unicode white space (Java regex with Unicode classes).
UNICODE_SPACE_RUN = r"(?U)\s+"


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Company spellings that differ only in case or white space."""
    named = raw.where(F.col("company").isNotNull())
    norm = F.lower(F.regexp_replace(F.regexp_replace("company", UNICODE_SPACE_RUN, " "), r"^ | $", ""))
    grouped = named.withColumn("norm", norm).groupBy("norm").agg(
        F.array_sort(F.collect_set("company")).alias("spellings"), F.count(F.lit(1)).alias("sightings")
    )
    return grouped.where(F.size("spellings") >= 2)


def posting_churn_daily(raw: DataFrame) -> DataFrame:
    """Per extraction date: active, new, returning and gone postings.

    Presence is reduced to distinct (posting, date) first, so a posting's
    window holds at most one row per run date however often it was sighted.
    """
    present = raw.select("source", "source_id", "extraction_date").distinct()
    dates = present.select("extraction_date").distinct()
    next_date = dates.select(
        "extraction_date", F.lead("extraction_date").over(Window.orderBy("extraction_date")).alias("next_date")
    )
    per_posting = Window.partitionBy("source", "source_id").orderBy("extraction_date")
    marked = present.withColumns(
        {
            "is_new": F.lag("extraction_date").over(per_posting).isNull(),
            "seen_next": F.lead("extraction_date").over(per_posting),
        }
    )
    # One row per run date: bounded by the number of runs.
    marked = marked.join(next_date, "extraction_date")
    active = marked.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("active_postings"), F.count_if("is_new").alias("new_postings")
    )
    gone = (
        marked.where(F.col("next_date").isNotNull() & (F.col("seen_next").isNull() | (F.col("seen_next") != F.col("next_date"))))
        .groupBy(F.col("next_date").alias("extraction_date"))
        .agg(F.count(F.lit(1)).alias("gone_postings"))
    )
    out = active.join(gone, "extraction_date", "left")
    return out.select(
        "extraction_date",
        "active_postings",
        "new_postings",
        (F.col("active_postings") - F.col("new_postings")).alias("returning_postings"),
        F.coalesce("gone_postings", F.lit(0)).cast("long").alias("gone_postings"),
    )


__all__ = [
    "cross_source_duplicates",
    "repost_detection",
    "sighting_history",
    "salary_annualization_audit",
    "extraction_run_summary",
    "duplicate_raw_rows",
    "title_variants",
    "company_name_variants",
    "posting_churn_daily",
]
