"""Marts, dashboard queries and analytics over a dataset folder.

Each job takes (spark, data_dir) and returns a DataFrame. Mart jobs also
publish the mart as a new table version under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import fact_analytics as fa
from jobtide.operators import drivers, history, marts, raw_analytics as ra, serving, skills
from jobtide.operators.graph import connected_components, pagerank
from jobtide.operators.similarity import near_duplicate_pairs
from jobtide.plans import reference_sql as rsql
from jobtide.plans.settings import FACT_DAY, use_utc
from jobtide.schemas import KNOWN_SOURCES
from jobtide.sources.store import VersionedTable
from jobtide.sources.tables import FACT, PREDICTIONS, RAW_LOG, checkpoint_root, fresh_dir, read_table
from jobtide.streaming.jobs import SESSION_GAP_SECONDS, listing_sessions


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, FACT)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, RAW_LOG)


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the mart ``name`` with ``df`` (a new committed version) and read it back."""
    return VersionedTable(spark, fresh_dir(spark, f"marts/{name}")).replace(df)


# Marts -------------------------------------------------------------------


def daily_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posting trends, newest date first."""
    mart = publish(spark, marts.daily_metrics(_fact(spark, data_dir)), "agg_daily_metrics")
    return mart.orderBy(F.col("posted_date").desc_nulls_first())


def salary_by_role_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per role with at least ten salaried postings."""
    mart = publish(spark, marts.salary_by_role(_fact(spark, data_dir)), "agg_salary_by_role")
    return marts.sort_by_role(mart)


def time_to_fill_mart(spark: SparkSession, data_dir: str, as_of=FACT_DAY) -> DataFrame:
    """Tracked, closed and active postings per role with fill times, largest first."""
    mart = publish(spark, marts.time_to_fill(_fact(spark, data_dir), as_of), "agg_time_to_fill")
    return mart.orderBy(F.col("total_jobs_tracked").desc(), "job_category", "seniority_level")


def role_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.role_salary_stats(_fact(spark, data_dir))


def salary_by_location_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.salary_by_location_role(_fact(spark, data_dir))


def posting_lifecycle(spark: SparkSession, data_dir: str, as_of=FACT_DAY) -> DataFrame:
    return marts.posting_lifecycle(_fact(spark, data_dir), as_of)


def time_to_fill_by_company(spark: SparkSession, data_dir: str, as_of=FACT_DAY) -> DataFrame:
    return marts.time_to_fill_by_company(_fact(spark, data_dir), as_of)


# Dashboard ---------------------------------------------------------------


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.market_snapshot(marts.daily_metrics(_fact(spark, data_dir)))


def salary_distribution(spark: SparkSession, data_dir: str, category: str = "Data Analyst", seniority: str = "All"):
    return serving.salary_distribution(marts.salary_by_role(_fact(spark, data_dir)), category, seniority)


def latest_postings(spark: SparkSession, data_dir: str, category: str = "All", seniority: str = "Senior"):
    return serving.latest_postings(_fact(spark, data_dir), category=category, seniority=seniority)


def postings_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.postings_with_estimates(_fact(spark, data_dir), read_table(spark, data_dir, PREDICTIONS))


# Skills ------------------------------------------------------------------


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_demand(_fact(spark, data_dir))


def skill_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_demand_by_category(_fact(spark, data_dir))


def skill_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_trend_weekly(_fact(spark, data_dir))


def skill_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_pair_counts(_fact(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_salary_premium(_fact(spark, data_dir))


def skill_cooccurrence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of skills in the co-mention graph weighted by shared postings."""
    fact = _fact(spark, data_dir)
    pairs = skills.skill_pairs(fact).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("w"))
    edges = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("w").alias("weight"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")).persist()
    nodes = skills.skill_rows(fact).select(F.col("skill").alias("node")).distinct()
    scores = pagerank(edges, nodes)
    degree = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("weighted_degree"))
    out = scores.join(degree, "node", "left").select(
        F.col("node").alias("skill"),
        "score",
        F.coalesce("weighted_degree", F.lit(0)).cast("long").alias("weighted_degree"),
    )
    return out


# Fact analytics ----------------------------------------------------------


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.weekly_category_trend(_fact(spark, data_dir))


def seniority_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.seniority_mix_by_category(_fact(spark, data_dir))


def remote_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.remote_share_daily(_fact(spark, data_dir))


def salary_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.salary_band_histogram(_fact(spark, data_dir))


def company_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.company_salary_rank(_fact(spark, data_dir))


def company_hiring_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.company_hiring_top(_fact(spark, data_dir))


def location_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.location_salary_stats(_fact(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.title_word_counts(_fact(spark, data_dir))


def fact_staleness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.fact_staleness_by_source(_fact(spark, data_dir), _raw(spark, data_dir))


def salary_group_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.salary_group_baseline(_fact(spark, data_dir))


def stale_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.stale_predictions(read_table(spark, data_dir, PREDICTIONS), _fact(spark, data_dir))


def approx_salary_quantiles_by_role(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles per role from bounded-memory sketches.

    ``percentile_approx`` returns observed values with rank error at most
    n / accuracy, well inside the 1% target.
    """
    mid = F.col("salary_midpoint")
    q = F.percentile_approx(mid, [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    per = (
        _fact(spark, data_dir)
        .where(mid.isNotNull())
        .groupBy("job_category", "seniority_level")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    )
    return per.select(
        "job_category", "seniority_level", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])]
    )


def company_sketches(fact: DataFrame) -> DataFrame:
    """Per posting date: postings and a sketch of the distinct companies.

    Sketches of several days merge with ``hll_union_agg``. Their relative
    standard deviation is under 1%, so a 5% bound holds with a wide margin.
    """
    return fact.groupBy("posted_date").agg(
        F.count(F.lit(1)).alias("postings"), F.hll_sketch_agg("company_name", 14).alias("companies")
    )


def approx_daily_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and an estimate of the distinct companies per posting date."""
    days = company_sketches(_fact(spark, data_dir))
    return days.select("posted_date", "postings", F.hll_sketch_estimate("companies").alias("approx_companies"))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_pairs(_fact(spark, data_dir))


# Raw-log analytics -------------------------------------------------------


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.cross_source_duplicates(_raw(spark, data_dir))


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.repost_detection(_raw(spark, data_dir))


def sighting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.sighting_history(_raw(spark, data_dir))


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every posting in the raw log."""
    return history.posting_versions(_raw(spark, data_dir))


def posting_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the days that postings stay listed, per feed."""
    raw = _raw(spark, data_dir).select("source", "source_id", "extracted_at").distinct()
    return history.duration_histogram(listing_sessions(raw), raw.agg(F.max("extracted_at")), SESSION_GAP_SECONDS)


def build_fact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company and location dimensions, stored as one table each."""
    checkpoint_root(spark)
    found = history.fact_dimensions(_raw(spark, data_dir)).checkpoint()
    stored = [publish(spark, found.where(F.col("dimension") == d), f"dim_{d}") for d in ("company", "location")]
    return stored[0].unionByName(stored[1])


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of skills, roles and seniority levels on stated pay."""
    return drivers.salary_drivers(_fact(spark, data_dir))


def salary_annualization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.salary_annualization_audit(_raw(spark, data_dir))


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.extraction_run_summary(_raw(spark, data_dir))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.duplicate_raw_rows(_raw(spark, data_dir))


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.title_variants(_raw(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.company_name_variants(_raw(spark, data_dir))


def posting_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.posting_churn_daily(_raw(spark, data_dir))


def posting_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of feed postings linked by URL or cleaned identity."""
    known = _raw(spark, data_dir).where(F.col("source").isin(*KNOWN_SOURCES))
    node = F.concat(F.col("source"), F.lit(":"), F.col("source_id"))
    by_url = known.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        node.alias("node"), F.concat(F.lit("u\u0001"), F.col("url")).alias("link")
    )
    by_identity = (
        ra.cleaned_identity(known)
        .where((F.col("job_title") != "") & F.col("company_name").isNotNull() & F.col("location_raw").isNotNull())
        .select(
            node.alias("node"),
            F.concat_ws("\u0001", F.lit("i"), "job_title", "company_name", "location_raw").alias("link"),
        )
    )
    nodes = known.select("source", "source_id", node.alias("node")).distinct()
    labels = connected_components(by_url.unionByName(by_identity), nodes=nodes.select("node"))
    sizes = labels.groupBy(F.col("component").alias("cluster")).agg(F.count(F.lit(1)).alias("cluster_size"))
    labelled = nodes.join(labels, "node")
    return labelled.join(sizes, labelled.component == sizes.cluster).select(
        "source",
        "source_id",
        F.col("node").alias("posting_key"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


# Reference SQL (DuckDB) stating what the jobs above return --------------

_R = rsql.round_sql

DAILY_METRICS_MART_SQL = f"""
WITH d AS (
  SELECT posted_date, CAST(count(*) AS BIGINT) AS total_jobs_posted,
         CAST(count(DISTINCT company_name) AS BIGINT) AS unique_companies,
         {_R('avg(salary_midpoint)', 0)} AS avg_salary,
         {_R('quantile_cont(salary_midpoint, 0.5)', 0)} AS median_salary,
         {_R('quantile_cont(salary_midpoint, 0.25)', 0)} AS p25_salary,
         {_R('quantile_cont(salary_midpoint, 0.75)', 0)} AS p75_salary,
         CAST(count(*) FILTER (WHERE job_category = 'Data Analyst') AS BIGINT) AS data_analyst_count,
         CAST(count(*) FILTER (WHERE job_category = 'Data Scientist') AS BIGINT) AS data_scientist_count,
         CAST(count(*) FILTER (WHERE job_category = 'Business Analyst') AS BIGINT) AS business_analyst_count,
         CAST(count(*) FILTER (WHERE seniority_level = 'Senior') AS BIGINT) AS senior_count,
         CAST(count(*) FILTER (WHERE seniority_level = 'Mid-Level') AS BIGINT) AS mid_count,
         CAST(count(*) FILTER (WHERE seniority_level = 'Junior') AS BIGINT) AS junior_count,
         CAST(count(*) FILTER (WHERE has_salary_info) AS BIGINT) AS jobs_with_salary
  FROM posting_facts GROUP BY posted_date)
SELECT *, CAST(round(CAST(100 * jobs_with_salary AS DECIMAL(38,10)) / total_jobs_posted, 1) AS DOUBLE) AS pct_with_salary,
       avg(total_jobs_posted) OVER w AS jobs_7d_ma, avg(avg_salary) OVER w AS salary_7d_ma
FROM d WINDOW w AS (ORDER BY posted_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def _role_stats_sql(min_sample: int) -> str:
    m = "salary_midpoint"
    return f"""
SELECT job_category, seniority_level, CAST(count(*) AS BIGINT) AS sample_size,
       {_R(f'avg({m})', 0)} AS avg_salary,
       {_R(f'quantile_cont({m}, 0.1)', 0)} AS p10_salary, {_R(f'quantile_cont({m}, 0.25)', 0)} AS p25_salary,
       {_R(f'quantile_cont({m}, 0.5)', 0)} AS median_salary, {_R(f'quantile_cont({m}, 0.75)', 0)} AS p75_salary,
       {_R(f'quantile_cont({m}, 0.9)', 0)} AS p90_salary, {_R(f'stddev_samp({m})', 0)} AS salary_stddev
FROM posting_facts WHERE {m} IS NOT NULL
GROUP BY job_category, seniority_level HAVING count(*) >= {min_sample}
"""


SALARY_BY_ROLE_MART_SQL = _role_stats_sql(10)
ROLE_SALARY_STATS_SQL = _role_stats_sql(1)

POSTING_LIFECYCLE_SQL = """
SELECT job_key, job_title, company_name, job_category, seniority_level, first_posted_date, last_seen_date,
       DATE '2024-03-21' AS analysis_date, CAST(last_seen_date - first_posted_date AS INTEGER) AS days_active,
       coalesce(last_seen_date < DATE '2024-03-18', false) AS is_closed
FROM (SELECT job_key, job_title, company_name, job_category, seniority_level,
             min(posted_date) AS first_posted_date, CAST(max(extracted_at) AS DATE) AS last_seen_date
      FROM posting_facts GROUP BY ALL) t
"""

TIME_TO_FILL_MART_SQL = f"""
SELECT job_category, seniority_level, CAST(count(*) AS BIGINT) AS total_jobs_tracked,
       CAST(count(*) FILTER (WHERE is_closed) AS BIGINT) AS total_closed_jobs,
       {_R('avg(days_active) FILTER (WHERE is_closed)', 1)} AS avg_time_to_fill_days,
       {_R('quantile_cont(days_active, 0.5) FILTER (WHERE is_closed)', 1)} AS median_time_to_fill_days,
       CAST(count(*) FILTER (WHERE NOT is_closed) AS BIGINT) AS currently_active_jobs,
       {_R('avg(days_active) FILTER (WHERE NOT is_closed)', 1)} AS avg_age_of_active_jobs
FROM ({POSTING_LIFECYCLE_SQL}) l GROUP BY job_category, seniority_level
"""

TIME_TO_FILL_BY_COMPANY_SQL = f"""
SELECT company_name, CAST(count(*) AS BIGINT) AS tracked, CAST(count(*) FILTER (WHERE is_closed) AS BIGINT) AS closed,
       {_R('avg(days_active) FILTER (WHERE is_closed)', 1)} AS avg_days_to_fill,
       {_R('quantile_cont(days_active, 0.5) FILTER (WHERE is_closed)', 1)} AS median_days_to_fill,
       {_R('avg(days_active) FILTER (WHERE NOT is_closed)', 1)} AS active_avg_age
FROM ({POSTING_LIFECYCLE_SQL}) l WHERE company_name IS NOT NULL
GROUP BY company_name HAVING count(*) >= 5
"""

MARKET_SNAPSHOT_SQL = f"""
SELECT posted_date, total_jobs_posted, unique_companies, median_salary, pct_with_salary
FROM ({DAILY_METRICS_MART_SQL}) d ORDER BY posted_date DESC LIMIT 1
"""

SALARY_DISTRIBUTION_SQL = f"""
SELECT job_category, seniority_level, sample_size, p25_salary, median_salary, p75_salary
FROM ({SALARY_BY_ROLE_MART_SQL}) r WHERE job_category = 'Data Analyst'
"""

LATEST_POSTINGS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY posted_date DESC NULLS FIRST, job_key NULLS FIRST, job_title NULLS FIRST,
                                  company_name NULLS FIRST, location_raw NULLS FIRST) AS INTEGER) AS place,
         job_title AS title, company_name AS company, location_raw AS location, job_category AS category,
         seniority_level AS seniority, salary_midpoint AS estimated_salary, posted_date
  FROM posting_facts) t
WHERE place <= 100 AND seniority = 'Senior'
"""

POSTINGS_WITH_ESTIMATES_SQL = """
SELECT f.job_key, f.job_title, f.company_name, f.salary_midpoint, p.predicted_salary,
       coalesce(f.salary_midpoint, p.predicted_salary) AS estimated_salary,
       f.salary_midpoint IS NULL AND p.predicted_salary IS NOT NULL AS is_estimated
FROM posting_facts f LEFT JOIN salary_predictions p USING (job_key)
"""

_SKILL_ROWS = "(SELECT *, unnest(list_distinct(skills_array)) AS skill FROM posting_facts)"

SKILL_DEMAND_SQL = f"""
SELECT skill, CAST(count(*) AS BIGINT) AS postings, CAST(count(DISTINCT job_key) AS BIGINT) AS distinct_job_keys,
       count(*) / (SELECT count(*) FROM posting_facts) AS share,
       quantile_cont(salary_midpoint, 0.5) AS median_salary
FROM {_SKILL_ROWS} s GROUP BY skill
"""

SKILL_DEMAND_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT job_category, count(*) AS category_rows FROM posting_facts GROUP BY job_category)
SELECT s.job_category, skill, CAST(count(*) AS BIGINT) AS postings, CAST(max(c.category_rows) AS BIGINT) AS category_rows,
       count(*) / max(c.category_rows) AS share
FROM {_SKILL_ROWS} s JOIN c USING (job_category) GROUP BY s.job_category, skill
"""

_WEEK = "(posted_date - CAST((dayofweek(posted_date) + 6) % 7 AS INTEGER))"

SKILL_TREND_WEEKLY_SQL = f"""
WITH w AS (SELECT {_WEEK} AS week_start, count(*) AS week_rows FROM posting_facts GROUP BY 1)
SELECT {_WEEK} AS week_start, skill, CAST(count(*) AS BIGINT) AS postings, CAST(max(w.week_rows) AS BIGINT) AS week_rows,
       count(*) / max(w.week_rows) AS share
FROM {_SKILL_ROWS} s JOIN w ON w.week_start = {_WEEK} GROUP BY 1, 2
"""

SKILL_PAIR_COUNTS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, list_distinct(skills_array) AS labels FROM posting_facts),
     one AS (SELECT rid, unnest(labels) AS skill FROM s),
     n AS (SELECT skill, count(*) AS n FROM one GROUP BY skill),
     pairs AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together
               FROM one a JOIN one b ON a.rid = b.rid AND a.skill < b.skill GROUP BY 1, 2)
SELECT skill_a, skill_b, CAST(together AS BIGINT) AS together,
       CAST(na.n + nb.n - together AS BIGINT) AS either, together / (na.n + nb.n - together) AS jaccard
FROM pairs JOIN n na ON na.skill = skill_a JOIN n nb ON nb.skill = skill_b
"""

SKILL_SALARY_PREMIUM_SQL = f"""
WITH labels AS (SELECT DISTINCT skill FROM {_SKILL_ROWS} x),
     paid AS (SELECT salary_midpoint, list_distinct(skills_array) AS labels FROM posting_facts
              WHERE salary_midpoint IS NOT NULL),
     tagged AS (SELECT l.skill, coalesce(list_contains(p.labels, l.skill), false) AS holds, p.salary_midpoint
                FROM labels l, paid p)
SELECT skill,
       CAST(count(*) FILTER (WHERE holds) AS BIGINT) AS n_with,
       CAST(count(*) FILTER (WHERE NOT holds) AS BIGINT) AS n_without,
       quantile_cont(salary_midpoint, 0.5) FILTER (WHERE holds) AS median_with,
       quantile_cont(salary_midpoint, 0.5) FILTER (WHERE NOT holds) AS median_without,
       quantile_cont(salary_midpoint, 0.5) FILTER (WHERE holds)
         - quantile_cont(salary_midpoint, 0.5) FILTER (WHERE NOT holds) AS premium
FROM labels LEFT JOIN tagged USING (skill) GROUP BY skill
"""

WEEKLY_CATEGORY_TREND_SQL = f"""
WITH w AS (SELECT {_WEEK} AS week_start, job_category, count(*) AS postings FROM posting_facts GROUP BY 1, 2)
SELECT a.week_start, a.job_category, CAST(a.postings AS BIGINT) AS postings,
       CAST(coalesce(b.postings, 0) AS BIGINT) AS prev_postings,
       CAST(a.postings - coalesce(b.postings, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(b.postings, 0) <> 0 THEN 100.0 * (a.postings - b.postings) / b.postings END AS pct_change
FROM w a LEFT JOIN w b ON b.week_start = a.week_start - 7 AND b.job_category IS NOT DISTINCT FROM a.job_category
"""

SENIORITY_MIX_BY_CATEGORY_SQL = """
SELECT job_category, seniority_level, CAST(count(*) AS BIGINT) AS postings,
       CAST(sum(count(*)) OVER (PARTITION BY job_category) AS BIGINT) AS category_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY job_category) AS share
FROM posting_facts GROUP BY 1, 2
"""

REMOTE_SHARE_DAILY_SQL = """
SELECT posted_date, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE coalesce(lower(location_raw) LIKE '%remote%', false)) AS BIGINT) AS remote_postings,
       count(*) FILTER (WHERE coalesce(lower(location_raw) LIKE '%remote%', false)) / count(*) AS remote_share
FROM posting_facts GROUP BY posted_date
"""

SALARY_BAND_HISTOGRAM_SQL = """
SELECT job_category, CAST(floor(salary_midpoint / 10000) * 10000 AS DOUBLE) AS band_start, CAST(count(*) AS BIGINT) AS postings
FROM posting_facts WHERE salary_midpoint IS NOT NULL GROUP BY 1, 2
"""

COMPANY_SALARY_RANK_SQL = """
SELECT * FROM (
  SELECT job_category, company_name, CAST(count(*) AS BIGINT) AS n, quantile_cont(salary_midpoint, 0.5) AS median_salary,
         CAST(rank() OVER (PARTITION BY job_category ORDER BY quantile_cont(salary_midpoint, 0.5) DESC) AS INTEGER)
           AS salary_rank
  FROM posting_facts WHERE salary_midpoint IS NOT NULL AND company_name IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 3) t
WHERE salary_rank <= 10
"""

COMPANY_HIRING_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INTEGER) AS place, * FROM (
  SELECT company_name, CAST(count(DISTINCT job_key) AS BIGINT) AS postings, CAST(count(*) AS BIGINT) AS n_rows,
         count(salary_midpoint) / count(*) AS salaried_share, quantile_cont(salary_midpoint, 0.5) AS median_salary
  FROM posting_facts WHERE company_name IS NOT NULL GROUP BY company_name) t
ORDER BY postings DESC, company_name LIMIT 20
"""

LOCATION_SALARY_STATS_SQL = """
SELECT location_raw, CAST(count(*) AS BIGINT) AS n, avg(salary_midpoint) AS mean,
       quantile_cont(salary_midpoint, 0.25) AS p25, quantile_cont(salary_midpoint, 0.5) AS median,
       quantile_cont(salary_midpoint, 0.75) AS p75
FROM posting_facts WHERE salary_midpoint IS NOT NULL GROUP BY location_raw HAVING count(*) >= 10
"""

FACT_STALENESS_BY_SOURCE_SQL = f"""
WITH s AS (SELECT source, job_key, max(extracted_at) AS stored_max FROM posting_facts GROUP BY 1, 2),
     r AS (SELECT {rsql.key_sql('source', 'source_id')} AS job_key, max(extracted_at) AS raw_max
           FROM raw_job_postings GROUP BY 1)
SELECT source, CAST(count(*) AS BIGINT) AS stored_keys,
       CAST(count(*) FILTER (WHERE raw_max > stored_max) AS BIGINT) AS newer_in_raw,
       CAST(count(*) FILTER (WHERE raw_max IS NULL) AS BIGINT) AS missing_in_raw
FROM s LEFT JOIN r USING (job_key) GROUP BY source
"""

SALARY_GROUP_BASELINE_SQL = """
SELECT job_category, seniority_level, CAST(count(salary_midpoint) AS BIGINT) AS n_salaried,
       CAST(count(*) FILTER (WHERE salary_midpoint IS NULL) AS BIGINT) AS n_missing,
       coalesce(avg(salary_midpoint), (SELECT avg(salary_midpoint) FROM posting_facts)) AS mean_salary,
       count(salary_midpoint) = 0 AS fallback
FROM posting_facts GROUP BY 1, 2
"""

STALE_PREDICTION_REPORT_SQL = """
WITH f AS (SELECT job_key, max(salary_midpoint) AS stated_salary FROM posting_facts GROUP BY job_key)
SELECT p.job_key, p.predicted_salary, p.prediction_date,
       CASE WHEN f.job_key IS NULL THEN 'orphan' ELSE 'stale' END AS status, f.stated_salary
FROM salary_predictions p LEFT JOIN f USING (job_key)
WHERE f.job_key IS NULL OR f.stated_salary IS NOT NULL
"""

_CLEANED_RAW = """
(SELECT *, trim(lower(title), ' ') AS job_title, trim(company, ' ') AS company_name, trim(location, ' ') AS location_raw
 FROM raw_job_postings WHERE source IN ('adzuna', 'remoteok', 'themuse') AND title IS NOT NULL)
"""

CROSS_SOURCE_DUPLICATES_SQL = f"""
SELECT job_title, company_name, location_raw, list_sort(list_distinct(list(source))) AS sources,
       CAST(count(DISTINCT (source, source_id)) AS BIGINT) AS job_keys,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM {_CLEANED_RAW} c GROUP BY 1, 2, 3 HAVING count(DISTINCT source) >= 2
"""

REPOST_DETECTION_SQL = f"""
SELECT source, job_title, company_name, location_raw, CAST(count(DISTINCT source_id) AS BIGINT) AS ids,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted, CAST(count(*) AS BIGINT) AS sightings
FROM {_CLEANED_RAW} c GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT source_id) >= 2
"""

SIGHTING_HISTORY_SQL = """
SELECT source, source_id, CAST(count(*) AS BIGINT) AS sightings,
       CAST(count(DISTINCT extraction_date) AS BIGINT) AS days_seen, CAST(count(DISTINCT extraction_id) AS BIGINT) AS runs,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       min(posted_date) AS first_posted, CAST(count(DISTINCT title) AS BIGINT) AS titles
FROM raw_job_postings GROUP BY 1, 2
"""

SALARY_ANNUALIZATION_AUDIT_SQL = f"""
SELECT extraction_date, source, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE salary_min IS NOT NULL OR salary_max IS NOT NULL) AS BIGINT) AS with_salary,
       CAST(sum(CASE WHEN source <> 'themuse' AND salary_min < 1000 THEN 1 ELSE 0 END
              + CASE WHEN source <> 'themuse' AND salary_max < 1000 THEN 1 ELSE 0 END) AS BIGINT) AS hourly_bounds,
       CAST(count(*) FILTER (WHERE {rsql.annual_sql('salary_min')} > {rsql.annual_sql('salary_max')}) AS BIGINT) AS inverted,
       CAST(count(*) FILTER (WHERE {rsql.annual_sql('salary_min')} > 1000000 OR {rsql.annual_sql('salary_max')} > 1000000)
            AS BIGINT) AS over_million,
       CAST(count(*) FILTER (WHERE salary_min < 0 OR salary_max < 0) AS BIGINT) AS negative
FROM raw_job_postings WHERE source IN ('adzuna', 'remoteok', 'themuse') GROUP BY 1, 2
"""

EXTRACTION_RUN_SUMMARY_SQL = """
SELECT r.extraction_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (source, source_id)) AS BIGINT) AS distinct_postings,
       CAST(count(*) - max(d.distinct_rows) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_titles,
       CAST(count(*) FILTER (WHERE NOT coalesce(source IN ('adzuna', 'remoteok', 'themuse'), false)) AS BIGINT)
         AS unknown_source_rows,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM raw_job_postings r
JOIN (SELECT extraction_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_job_postings) x GROUP BY 1) d
  ON d.extraction_id = r.extraction_id
GROUP BY r.extraction_id
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT source, source_id, extraction_id, extracted_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_job_postings
GROUP BY source, source_id, title, company, location, salary_min, salary_max, salary_currency, description, url,
         posted_date, extracted_at, raw_data, extraction_date, extraction_id
HAVING count(*) > 1
"""

TITLE_VARIANTS_SQL = """
SELECT trim(lower(title), ' ') AS job_title, CAST(count(DISTINCT title) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS sightings
FROM raw_job_postings WHERE title IS NOT NULL GROUP BY 1 HAVING count(DISTINCT title) >= 2
"""

POSTING_CHURN_DAILY_SQL = """
WITH p AS (SELECT DISTINCT source, source_id, extraction_date FROM raw_job_postings),
     d AS (SELECT extraction_date, lag(extraction_date) OVER (ORDER BY extraction_date) AS prev_date
           FROM (SELECT DISTINCT extraction_date FROM p) x),
     f AS (SELECT source, source_id, min(extraction_date) AS first_date FROM p GROUP BY 1, 2)
SELECT d.extraction_date,
       CAST((SELECT count(*) FROM p WHERE p.extraction_date = d.extraction_date) AS BIGINT) AS active_postings,
       CAST((SELECT count(*) FROM f WHERE f.first_date = d.extraction_date) AS BIGINT) AS new_postings,
       CAST((SELECT count(*) FROM p WHERE p.extraction_date = d.extraction_date)
          - (SELECT count(*) FROM f WHERE f.first_date = d.extraction_date) AS BIGINT) AS returning_postings,
       CAST(coalesce((SELECT count(*) FROM p a WHERE a.extraction_date = d.prev_date
          AND NOT EXISTS (SELECT 1 FROM p b WHERE b.extraction_date = d.extraction_date
                          AND b.source = a.source AND b.source_id = a.source_id)), 0) AS BIGINT) AS gone_postings
FROM d
"""

POSTING_VERSION_HISTORY_SQL = """
WITH seen AS (
  SELECT * EXCLUDE n FROM (
    SELECT source, source_id, extracted_at, title, company, location, salary_min, salary_max, row_number() OVER (
      PARTITION BY source, source_id, extracted_at
      ORDER BY title NULLS FIRST, company NULLS FIRST, location NULLS FIRST, salary_min NULLS FIRST, salary_max NULLS FIRST) AS n
    FROM raw_job_postings)
  WHERE n = 1),
marked AS (
  SELECT *, lag(extracted_at) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w OR company IS DISTINCT FROM lag(company) OVER w
    OR location IS DISTINCT FROM lag(location) OVER w OR salary_min IS DISTINCT FROM lag(salary_min) OVER w
    OR salary_max IS DISTINCT FROM lag(salary_max) OVER w AS changed
  FROM seen WINDOW w AS (PARTITION BY source, source_id ORDER BY extracted_at))
SELECT source, source_id, CAST(row_number() OVER w AS INTEGER) AS version_no, title, company, location, salary_min, salary_max,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY source, source_id ORDER BY extracted_at)
"""

FACT_DIMENSIONS_SQL = """
WITH rows AS (
  SELECT source, source_id, extracted_at, trim(company, ' ') AS company, trim(location, ' ') AS location FROM raw_job_postings
  WHERE source IN ('adzuna', 'remoteok', 'themuse') AND title IS NOT NULL),
members AS (
  SELECT 'company' AS dimension, company AS member_name, source, source_id, extracted_at FROM rows
  UNION ALL SELECT 'location', location, source, source_id, extracted_at FROM rows)
SELECT dimension, md5(coalesce(member_name, '_dbt_utils_surrogate_key_null_')) AS member_key, member_name,
       count(DISTINCT (source, source_id)) AS postings, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM members GROUP BY dimension, member_name
"""

SALARY_BY_LOCATION_ROLE_SQL = f"""
SELECT location_raw, job_category, count(*) AS sample_size, {_R('quantile_cont(salary_midpoint, 0.25)', 0)} AS p25_salary,
       {_R('quantile_cont(salary_midpoint, 0.5)', 0)} AS median_salary, {_R('quantile_cont(salary_midpoint, 0.75)', 0)} AS p75_salary
FROM posting_facts WHERE salary_midpoint IS NOT NULL GROUP BY location_raw, job_category
"""

POSTING_DURATION_HISTOGRAM_SQL = """
WITH seen AS (SELECT DISTINCT source, source_id, extracted_at FROM raw_job_postings),
marked AS (
  SELECT *, CASE WHEN extracted_at - lag(extracted_at) OVER w <= INTERVAL 259200 SECONDS THEN 0 ELSE 1 END AS new
  FROM seen WINDOW w AS (PARTITION BY source, source_id ORDER BY extracted_at)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY source, source_id ORDER BY extracted_at) AS no FROM marked),
episodes AS (SELECT source, min(extracted_at) AS first, max(extracted_at) AS last FROM numbered GROUP BY source, source_id, no),
counts AS (
  SELECT source, CAST(CAST(last AS DATE) - CAST(first AS DATE) AS INTEGER) AS days_listed, count(*) AS episodes,
         count(*) FILTER (WHERE (SELECT max(extracted_at) FROM seen) - last <= INTERVAL 259200 SECONDS) AS still_listed
  FROM episodes GROUP BY 1, 2)
SELECT *, episodes / sum(episodes) OVER (PARTITION BY source) AS share FROM counts
"""
