"""Incremental maintenance of the fact: watermark, keyed upsert and day replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import date_lit, ntz, seconds_between
from jobtide.operators.fact import build_fact, enrich, sync_columns, to_fact
from jobtide.operators.dedup import keep_latest
from jobtide.operators.staging import LOOKBACK_DAYS, clean_sightings, known_feed_rows
from jobtide.schemas import FACT_COLUMNS


def watermark(target: DataFrame, on: str = "extracted_at"):
    """Scalar subquery column: the target's latest ``on`` (NULL when empty)."""
    return target.agg(F.max(on)).scalar()


def newer_than_watermark(batch: DataFrame, target: DataFrame, on: str = "extracted_at") -> DataFrame:
    """Rows strictly newer than the target's latest time; all rows if it is empty.

    The watermark is a one-value scalar subquery, so nothing is shuffled to
    apply it.
    """
    wm = watermark(target, on)
    return batch.where(wm.isNull() | (F.col(on) > wm))


def upsert(target: DataFrame, batch: DataFrame, key: str = "job_key") -> DataFrame:
    """Delete target rows whose key is in the batch, then insert every batch row.

    The target is first synced to the batch's schema. A key may enter twice
    from one batch; a stored key absent from the batch keeps its rows.
    """
    stored = sync_columns(target, batch.schema)
    kept = stored.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch)


def refresh_fact(raw: DataFrame, target: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """One incremental run: the new fact from the raw log and the stored fact."""
    return upsert(target, new_fact_rows(raw, target, as_of, now)).select(*FACT_COLUMNS)


def new_fact_rows(raw: DataFrame, target: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """The fact rows a run loads: those sighted after the stored fact's watermark.

    Older raw rows are left out before staging. The latest sighting of a
    posting wins there, so they could only win where nothing newer exists.
    """
    return build_fact(newer_than_watermark(raw, target), as_of, now)


def late_sightings(built: DataFrame, target: DataFrame) -> DataFrame:
    """Built fact rows the incremental rule never loads: at or before the
    watermark, with a key the stored fact does not hold."""
    wm = watermark(target)
    old = built.where(F.col("extracted_at") <= wm)
    unseen = old.join(target.select("job_key").distinct(), "job_key", "left_anti")
    return unseen.select(
        "job_key",
        "source",
        "source_id",
        "job_title",
        "company_name",
        "posted_date",
        "extracted_at",
        seconds_between(F.col("extracted_at"), wm).cast("long").alias("lag_seconds"),
    )


# ---------------------------------------------------------------------------
# Day-by-day replay, computed for many days in one distributed pass.
#
# Replaying run D stages raw rows with extraction_date <= D posted on or after
# D - 7, keeps the latest sighting per identity, and loads the winners newer
# than the stored fact's watermark. Two facts make every day computable at
# once:
#   * a raw row is visible to the days D in [extraction_date, date(posted) + 7],
#     but only its first visible day can load it: from then on the watermark is
#     at least its own time. So each row takes part on that day alone;
#   * the watermark after day D is the running maximum of the staged times of
#     days <= D (an upsert never removes the newest stored row), a window over
#     one row per day.
# The fact after the last day holds, per job_key, the rows loaded on the last
# day that loaded the key.
# ---------------------------------------------------------------------------

DAY = "load_day"


def replay_batches(
    raw: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    start_watermark: dt.datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Fact rows loaded by each daily run from ``first_day`` to ``last_day``.

    ``start_watermark`` is the stored fact's watermark before ``first_day``
    (None for an empty fact). Output: fact columns plus ``load_day``; each
    row's ``_loaded_at`` is its day at 23:59:59 and ``days_since_posted`` is
    counted to its day.
    """
    rows = known_feed_rows(raw).where(F.col("extraction_date") <= date_lit(last_day))
    first_visible = F.greatest(F.col("extraction_date"), date_lit(first_day))
    last_visible = F.least(F.date_add(F.to_date("posted_date"), days), date_lit(last_day))
    per_day = rows.where(first_visible <= last_visible).withColumn(DAY, first_visible)
    loaded_at = F.to_timestamp_ntz(F.concat(F.col(DAY).cast("string"), F.lit(" 23:59:59")))
    staged = clean_sightings(per_day, loaded_at, keep=(DAY,))
    winners = keep_latest(staged, [DAY, "job_title", "company_name", "location_raw"])

    # Running watermark over days: one row per day, a window over few rows.
    # A day's newest staged row always wins its group, so the per-day maximum
    # is taken from the staged rows (a narrow partial aggregate) rather than
    # from the deduplicated ones, which would be computed a second time.
    per_day_max = staged.groupBy(DAY).agg(F.max("extracted_at").alias("day_max"))
    prior = F.max("day_max").over(Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1))
    if start_watermark is not None:
        prior = F.greatest(F.coalesce(prior, ntz(start_watermark)), ntz(start_watermark))
    marks = per_day_max.select(DAY, prior.alias("wm_before"))

    loaded = winners.join(marks, DAY).where(
        F.col("wm_before").isNull() | (F.col("extracted_at") > F.col("wm_before"))
    )
    return to_fact(enrich(loaded), F.col(DAY), keep=(DAY,))
