"""What postings looked like over time, and the companies and locations behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import clean_text, surrogate_key
from jobtide.operators.staging import known_feed_rows

TRACKED = ["title", "company", "location", "salary_min", "salary_max"]


def posting_versions(raw: DataFrame) -> DataFrame:
    """Every version of a posting with the time span in which it was valid.

    A version is a run of sightings with equal tracked values, NULLs being equal;
    the newest one has no end. Sightings of the same time are reduced to one
    before the shuffle, so repeated rows never reach the window.
    """
    key = ["source", "source_id"]
    seen = raw.groupBy(*key, "extracted_at").agg(F.min(F.struct(*TRACKED)).alias("values"))
    order = Window.partitionBy(*key).orderBy("extracted_at")
    started = seen.withColumn("before", F.lag("values").over(order)).where("not (before <=> values)")
    return started.select(
        *key,
        F.row_number().over(order).cast("int").alias("version_no"),
        *[F.col(f"values.{c}").alias(c) for c in TRACKED],
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(order).alias("valid_to"),
    )


def fact_dimensions(raw: DataFrame) -> DataFrame:
    """The members that the fact's company and location keys stand for, NULL included.

    Covers all dates, so every key of a fact built from ``raw`` has its member.
    """
    members = F.array(
        F.struct(F.lit("company").alias("dimension"), clean_text("company").alias("member_name")),
        F.struct(F.lit("location").alias("dimension"), clean_text("location").alias("member_name")),
    )
    rows = known_feed_rows(raw).select("source", "source_id", "extracted_at", F.inline(members))
    found = rows.groupBy("dimension", "member_name").agg(
        F.count_distinct("source", "source_id").alias("postings"), F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen")
    )
    return found.select("dimension", surrogate_key("member_name").alias("member_key"), "member_name", "postings", "first_seen", "last_seen")


def duration_histogram(episodes: DataFrame, latest: DataFrame, gap_seconds: int) -> DataFrame:
    """Per feed: how many listing episodes lasted how many days.

    ``latest`` is one row with the newest sighting of all. An episode that ended
    at most the gap before it may still go on, so its final length isn't known.
    """
    ended = F.timestamp_diff("MICROSECOND", F.col("session_end"), latest.scalar())
    days = F.datediff(F.to_date("session_end"), F.to_date("session_start")).cast("int")
    counts = episodes.groupBy("source", days.alias("days_listed")).agg(
        F.count("*").alias("episodes"), F.count_if(ended <= gap_seconds * 1_000_000).alias("still_listed")
    )
    return counts.withColumn("share", F.col("episodes") / F.sum("episodes").over(Window.partitionBy("source")))
