"""Reports over the stored fact: trends, mixes, rankings and salary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import week_start
from jobtide.functions.text import surrogate_key, word_tokens


def weekly_category_trend(fact: DataFrame) -> DataFrame:
    """Weekly postings per category with the change against the week before."""
    weekly = fact.groupBy(week_start(F.col("posted_date")).alias("week_start"), "job_category").agg(
        F.count(F.lit(1)).alias("postings")
    )
    cur = weekly.alias("cur")
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "job_category", F.col("postings").alias("prev_postings")
    ).alias("prev")
    # eqNullSafe keeps a NULL category matched to itself.
    joined = cur.join(
        prev,
        (F.col("cur.week_start") == F.col("prev.week_start"))
        & F.col("cur.job_category").eqNullSafe(F.col("prev.job_category")),
        "left",
    ).select(
        F.col("cur.week_start").alias("week_start"),
        F.col("cur.job_category").alias("job_category"),
        F.col("cur.postings").alias("postings"),
        F.coalesce(F.col("prev.prev_postings"), F.lit(0)).alias("prev_postings"),
    )
    change = F.col("postings") - F.col("prev_postings")
    return joined.select(
        "week_start",
        "job_category",
        "postings",
        F.col("prev_postings").cast("long").alias("prev_postings"),
        change.alias("change"),
        F.when(F.col("prev_postings") != 0, 100.0 * change / F.col("prev_postings")).alias("pct_change"),
    )


def seniority_mix_by_category(fact: DataFrame) -> DataFrame:
    """Share of each seniority level within each category."""
    per = fact.groupBy("job_category", "seniority_level").agg(F.count(F.lit(1)).alias("postings"))
    cat_rows = F.sum("postings").over(Window.partitionBy("job_category"))
    return per.select(
        "job_category",
        "seniority_level",
        "postings",
        cat_rows.alias("category_rows"),
        (F.col("postings") / cat_rows).alias("share"),
    )


def remote_share_daily(fact: DataFrame) -> DataFrame:
    """Per posting date: remote postings (location mentions 'remote') and share."""
    remote = F.coalesce(F.lower("location_raw").contains("remote"), F.lit(False))
    per = fact.groupBy("posted_date").agg(F.count(F.lit(1)).alias("postings"), F.count_if(remote).alias("remote_postings"))
    return per.select("posted_date", "postings", "remote_postings", (F.col("remote_postings") / F.col("postings")).alias("remote_share"))


def salary_band_histogram(fact: DataFrame, width: float = 10000.0) -> DataFrame:
    """Salaried postings per (category, salary band of ``width``)."""
    band = (F.floor(F.col("salary_midpoint") / width) * width).cast("double")
    return (
        fact.where(F.col("salary_midpoint").isNotNull())
        .groupBy("job_category", band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def company_salary_rank(fact: DataFrame, min_rows: int = 3, top: int = 10) -> DataFrame:
    """Highest-paying companies per category by median stated salary, ranked with ties."""
    paid = fact.where(F.col("salary_midpoint").isNotNull() & F.col("company_name").isNotNull())
    per = (
        paid.groupBy("job_category", "company_name")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile("salary_midpoint", 0.5).alias("median_salary"))
        .where(F.col("n") >= min_rows)
    )
    ranked = per.withColumn(
        "salary_rank",
        F.rank().over(Window.partitionBy("job_category").orderBy(F.col("median_salary").desc())).cast("int"),
    )
    return ranked.where(F.col("salary_rank") <= top)


def company_hiring_top(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` companies by distinct postings, with salary coverage and median."""
    per = (
        fact.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count_distinct("job_key").alias("postings"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("salary_midpoint").alias("__paid"),
            F.percentile("salary_midpoint", 0.5).alias("median_salary"),
        )
    )
    order = [F.col("postings").desc(), F.col("company_name").asc()]
    leaders = per.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
        "company_name",
        "postings",
        "n_rows",
        (F.col("__paid") / F.col("n_rows")).alias("salaried_share"),
        "median_salary",
    )


def location_salary_stats(fact: DataFrame, min_rows: int = 10) -> DataFrame:
    """Salary quartiles per raw location string with at least ``min_rows`` salaries."""
    mid = F.col("salary_midpoint")
    per = (
        fact.where(mid.isNotNull())
        .groupBy("location_raw")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(mid).alias("mean"), F.percentile(mid, [0.25, 0.5, 0.75]).alias("__q"))
        .where(F.col("n") >= min_rows)
    )
    return per.select(
        "location_raw", "n", "mean", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("p75")
    )


def title_word_counts(fact: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` words of job titles by the number of postings using them."""
    words = fact.select(F.explode(F.array_distinct(word_tokens(F.col("job_title")))).alias("word"))
    per = words.groupBy("word").agg(F.count(F.lit(1)).alias("postings"))
    order = [F.col("postings").desc(), F.col("word").asc()]
    leaders = per.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"), "word", "postings")


def fact_staleness_by_source(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Per source: stored keys, keys with newer raw sightings and keys absent from raw."""
    stored = fact.groupBy("source", "job_key").agg(F.max("extracted_at").alias("stored_max"))
    raw_keys = raw.groupBy(surrogate_key("source", "source_id").alias("job_key")).agg(
        F.max("extracted_at").alias("raw_max")
    )
    joined = stored.join(raw_keys, "job_key", "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("stored_keys"),
        F.count_if(F.col("raw_max") > F.col("stored_max")).alias("newer_in_raw"),
        F.count_if(F.col("raw_max").isNull()).alias("missing_in_raw"),
    )


def salary_group_baseline(fact: DataFrame) -> DataFrame:
    """Mean stated salary per (category, seniority), overall mean as fallback."""
    overall = fact.agg(F.avg("salary_midpoint")).scalar()
    per = fact.groupBy("job_category", "seniority_level").agg(
        F.count("salary_midpoint").alias("n_salaried"),
        F.count_if(F.col("salary_midpoint").isNull()).alias("n_missing"),
        F.avg("salary_midpoint").alias("__mean"),
    )
    return per.select(
        "job_category",
        "seniority_level",
        "n_salaried",
        "n_missing",
        F.coalesce(F.col("__mean"), overall).alias("mean_salary"),
        (F.col("n_salaried") == 0).alias("fallback"),
    )


def stale_predictions(predictions: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored estimates whose posting now states a salary, or has no stored row."""
    per_key = fact.groupBy("job_key").agg(
        F.max("salary_midpoint").alias("stated_salary"), F.lit(True).alias("__has_row")
    )
    keyed = predictions.join(per_key, "job_key", "left")
    status = F.when(F.col("__has_row").isNull(), "orphan").when(F.col("stated_salary").isNotNull(), "stale")
    return keyed.select(
        "job_key", "predicted_salary", "prediction_date", status.alias("status"), "stated_salary"
    ).where(F.col("status").isNotNull())
