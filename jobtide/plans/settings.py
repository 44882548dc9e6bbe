"""Run settings shared by the jobs: reporting dates and session defaults.

The jobs are daily runs over a dataset folder. ``REPORT_DAY`` is the run
being reproduced (the last extraction day of the raw log) and ``FACT_DAY``
the day of the last run that stored the fact. Every job takes them as
arguments; these are the defaults used when a job is run over a dataset
folder as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

REPORT_DAY = dt.date(2024, 3, 31)
REPORT_NOW = dt.datetime(2024, 3, 31, 23, 59, 59)
FACT_DAY = dt.date(2024, 3, 21)
FACT_PREDICTION_TIME = dt.datetime(2024, 3, 21, 7, 0, 0)
PREDICTION_TIME = dt.datetime(2024, 3, 31, 7, 0, 0)
HISTORY_START = dt.date(2024, 1, 1)
# Extraction runs of the feeds start at this time of day.
RUN_TIME_OF_DAY = dt.time(6, 30, 0)


def use_utc(spark: SparkSession) -> None:
    """All pipeline times are UTC wall times; pin the session zone to match."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
