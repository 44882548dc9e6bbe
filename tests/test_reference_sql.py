"""Every job with a reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from jobtide.plans import check_jobs, fact_jobs, model_jobs, report_jobs, warehouse

CASES = [
    (fact_jobs.stage_raw_postings_job, fact_jobs.STAGE_RAW_POSTINGS_SQL),
    (fact_jobs.dedup_latest_sightings_job, fact_jobs.DEDUP_LATEST_SIGHTINGS_SQL),
    (fact_jobs.classify_titles_job, fact_jobs.CLASSIFY_TITLES_SQL),
    (fact_jobs.extract_posting_skills_job, fact_jobs.EXTRACT_POSTING_SKILLS_SQL),
    (fact_jobs.build_posting_fact_job, fact_jobs.BUILD_POSTING_FACT_SQL),
    (fact_jobs.newer_than_watermark_job, fact_jobs.NEWER_THAN_WATERMARK_SQL),
    (fact_jobs.refresh_posting_fact_job, fact_jobs.REFRESH_POSTING_FACT_SQL),
    (fact_jobs.sync_fact_columns_job, fact_jobs.SYNC_FACT_COLUMNS_SQL),
    (fact_jobs.late_sightings_report_job, fact_jobs.LATE_SIGHTINGS_REPORT_SQL),
    (report_jobs.daily_metrics_mart, report_jobs.DAILY_METRICS_MART_SQL),
    (report_jobs.salary_by_role_mart, report_jobs.SALARY_BY_ROLE_MART_SQL),
    (report_jobs.time_to_fill_mart, report_jobs.TIME_TO_FILL_MART_SQL),
    (report_jobs.role_salary_stats, report_jobs.ROLE_SALARY_STATS_SQL),
    (report_jobs.posting_lifecycle, report_jobs.POSTING_LIFECYCLE_SQL),
    (report_jobs.time_to_fill_by_company, report_jobs.TIME_TO_FILL_BY_COMPANY_SQL),
    (report_jobs.market_snapshot, report_jobs.MARKET_SNAPSHOT_SQL),
    (report_jobs.salary_distribution, report_jobs.SALARY_DISTRIBUTION_SQL),
    (report_jobs.latest_postings, report_jobs.LATEST_POSTINGS_SQL),
    (report_jobs.postings_with_estimates, report_jobs.POSTINGS_WITH_ESTIMATES_SQL),
    (report_jobs.skill_demand, report_jobs.SKILL_DEMAND_SQL),
    (report_jobs.skill_demand_by_category, report_jobs.SKILL_DEMAND_BY_CATEGORY_SQL),
    (report_jobs.skill_trend_weekly, report_jobs.SKILL_TREND_WEEKLY_SQL),
    (report_jobs.skill_pair_counts, report_jobs.SKILL_PAIR_COUNTS_SQL),
    (report_jobs.skill_salary_premium, report_jobs.SKILL_SALARY_PREMIUM_SQL),
    (report_jobs.weekly_category_trend, report_jobs.WEEKLY_CATEGORY_TREND_SQL),
    (report_jobs.seniority_mix_by_category, report_jobs.SENIORITY_MIX_BY_CATEGORY_SQL),
    (report_jobs.remote_share_daily, report_jobs.REMOTE_SHARE_DAILY_SQL),
    (report_jobs.salary_band_histogram, report_jobs.SALARY_BAND_HISTOGRAM_SQL),
    (report_jobs.company_salary_rank, report_jobs.COMPANY_SALARY_RANK_SQL),
    (report_jobs.company_hiring_top, report_jobs.COMPANY_HIRING_TOP_SQL),
    (report_jobs.location_salary_stats, report_jobs.LOCATION_SALARY_STATS_SQL),
    (report_jobs.fact_staleness_by_source, report_jobs.FACT_STALENESS_BY_SOURCE_SQL),
    (report_jobs.salary_group_baseline, report_jobs.SALARY_GROUP_BASELINE_SQL),
    (report_jobs.stale_prediction_report, report_jobs.STALE_PREDICTION_REPORT_SQL),
    (report_jobs.cross_source_duplicates, report_jobs.CROSS_SOURCE_DUPLICATES_SQL),
    (report_jobs.repost_detection, report_jobs.REPOST_DETECTION_SQL),
    (report_jobs.sighting_history, report_jobs.SIGHTING_HISTORY_SQL),
    (report_jobs.salary_annualization_audit, report_jobs.SALARY_ANNUALIZATION_AUDIT_SQL),
    (report_jobs.extraction_run_summary, report_jobs.EXTRACTION_RUN_SUMMARY_SQL),
    (report_jobs.duplicate_raw_rows, report_jobs.DUPLICATE_RAW_ROWS_SQL),
    (report_jobs.title_variants, report_jobs.TITLE_VARIANTS_SQL),
    (report_jobs.posting_churn_daily, report_jobs.POSTING_CHURN_DAILY_SQL),
    (report_jobs.posting_version_history, report_jobs.POSTING_VERSION_HISTORY_SQL),
    (report_jobs.build_fact_dimensions, report_jobs.FACT_DIMENSIONS_SQL),
    (report_jobs.posting_duration_histogram, report_jobs.POSTING_DURATION_HISTOGRAM_SQL),
    (report_jobs.salary_by_location_role, report_jobs.SALARY_BY_LOCATION_ROLE_SQL),
    (warehouse.dashboard_sql, warehouse.ROLE_PAY_AND_FILL_TIME_SQL),
    (check_jobs.raw_batch_checks, check_jobs.RAW_BATCH_CHECKS_SQL),
    (check_jobs.staged_checks, check_jobs.STAGED_CHECKS_SQL),
    (check_jobs.raw_freshness_check, check_jobs.RAW_FRESHNESS_CHECK_SQL),
    (model_jobs.upsert_salary_predictions, model_jobs.UPSERT_SALARY_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


# The small dataset of nulls, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "build_posting_fact_job", "refresh_posting_fact_job", "daily_metrics_mart", "time_to_fill_mart",
    "skill_salary_premium", "extraction_run_summary", "posting_churn_daily", "raw_batch_checks",
    "cross_source_duplicates", "company_hiring_top", "upsert_salary_predictions",
    "posting_version_history", "build_fact_dimensions",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
