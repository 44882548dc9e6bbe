"""Dashboard queries: market headline, salary chart data and the latest postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL = "All"
LATEST_LIMIT = 100


def facet_filter(df: DataFrame, category: str = ALL, seniority: str = ALL,
                 category_col: str = "job_category", seniority_col: str = "seniority_level") -> DataFrame:
    """Two optional equality filters; the value 'All' turns one off."""
    if category != ALL:
        df = df.where(F.col(category_col) == category)
    if seniority != ALL:
        df = df.where(F.col(seniority_col) == seniority)
    return df


def market_snapshot(daily: DataFrame) -> DataFrame:
    """The four headline figures of the most recent posting date."""
    latest = daily.orderBy(F.col("posted_date").desc_nulls_last()).limit(1)
    return latest.select("posted_date", "total_jobs_posted", "unique_companies", "median_salary", "pct_with_salary")


def salary_distribution(roles: DataFrame, category: str = ALL, seniority: str = ALL) -> DataFrame:
    """Quartiles per role-mart group under the category and seniority facets."""
    return facet_filter(roles, category, seniority).select(
        "job_category", "seniority_level", "sample_size", "p25_salary", "median_salary", "p75_salary"
    )


def latest_postings(fact: DataFrame, n: int = LATEST_LIMIT, category: str = ALL, seniority: str = ALL) -> DataFrame:
    """The ``n`` newest postings numbered by place, *then* filtered by the facets.

    The limit comes first, so a facet never brings in a row outside the
    newest ``n``. The top-n is a TakeOrderedAndProject (a bounded heap per
    partition); numbering runs over at most ``n`` rows.
    """
    order = [
        F.col("posted_date").desc_nulls_first(),
        F.col("job_key").asc_nulls_first(),
        F.col("job_title").asc_nulls_first(),
        F.col("company_name").asc_nulls_first(),
        F.col("location_raw").asc_nulls_first(),
    ]
    top = fact.orderBy(*order).limit(n)
    numbered = top.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("int"))
    shown = numbered.select(
        "place",
        F.col("job_title").alias("title"),
        F.col("company_name").alias("company"),
        F.col("location_raw").alias("location"),
        F.col("job_category").alias("category"),
        F.col("seniority_level").alias("seniority"),
        F.col("salary_midpoint").alias("estimated_salary"),
        "posted_date",
    )
    return facet_filter(shown, category, seniority, "category", "seniority")


def postings_with_estimates(fact: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each posting with its stated salary, else the stored model estimate."""
    preds = predictions.select("job_key", "predicted_salary")
    joined = fact.join(preds, "job_key", "left")
    mid = F.col("salary_midpoint")
    pred = F.col("predicted_salary")
    return joined.select(
        "job_key",
        "job_title",
        "company_name",
        "salary_midpoint",
        "predicted_salary",
        F.coalesce(mid, pred).alias("estimated_salary"),
        (mid.isNull() & pred.isNotNull()).alias("is_estimated"),
    )


def register_marts(spark, marts_by_name: dict[str, DataFrame]) -> None:
    """Expose published marts to SQL under their names (temporary views)."""
    for name, df in marts_by_name.items():
        df.createOrReplaceTempView(name)
