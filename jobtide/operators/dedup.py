"""Keep one sighting per posting identity, the latest one, kept whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import ntz

DEDUP_KEYS = ["job_title", "company_name", "location_raw"]

# A time after every sighting; distances to it order times descending.
_FAR_FUTURE = "2500-01-01 00:00:00"


def descending_time(ts: Column) -> Column:
    """Microseconds from ``ts`` to a far-future instant: smaller means later.

    Works on TIMESTAMP_NTZ without passing through the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", ts, ntz(_FAR_FUTURE))


def keep_latest(df: DataFrame, keys: list[str], time_col: str = "extracted_at", first_ties=("job_key",)) -> DataFrame:
    """One row per ``keys`` group: the latest by ``time_col``, kept whole.

    Ties go to ``first_ties`` ascending, then the remaining columns in
    table order (NULLs first). Implemented as ``min(struct)`` in a grouped
    aggregate rather than a ranking window: the partial aggregate runs before
    the shuffle, so a hot group (one company with a third of all rows) is
    reduced map-side instead of being sorted in one task. NULL keys group
    together.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c != time_col and c not in first_ties]
    ties = list(first_ties) + rest
    order = F.struct(
        descending_time(F.col(time_col)).alias("__neg_time"),
        *[F.col(c) for c in ties],
        F.col(time_col),
    )
    picked = df.groupBy(*keys).agg(F.min(order).alias("__pick"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__pick.{c}").alias(c) for c in ties + [time_col]]).select(*cols)


def dedup_latest_sightings(staged: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Reduce staged sightings to the most recent one per title, company and location.

    Sources are pooled; comparison is exact (case, inner white space and
    Unicode form matter). The winner is kept whole, even if only a loser had a
    salary, and a retitled posting can keep two rows with one job_key.
    """
    return keep_latest(staged, list(keys))
