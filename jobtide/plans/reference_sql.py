"""Shared pieces of the reference SQL that states what some jobs return.

The jobs' own code is DataFrame code; these SQL texts (DuckDB dialect, over
the dataset's tables registered as views under their names) restate the
same results independently and are used by the tests to check the jobs.
"""

from __future__ import annotations

NULL_KEY = "'_dbt_utils_surrogate_key_null_'"


def key_sql(*cols: str) -> str:
    """MD5 hex of the parts joined by '-', NULL parts as the sentinel text."""
    parts = " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), {NULL_KEY})" for c in cols)
    return f"md5({parts})"


def annual_sql(col: str) -> str:
    return f"CASE WHEN source <> 'themuse' AND {col} < 1000 THEN {col} * 2080 ELSE {col} END"


def staged_sql(lookback_start: str, loaded_at: str, where_extra: str = "") -> str:
    """Staged raw sightings (posted on or after ``lookback_start``)."""
    return f"""
SELECT {key_sql('source', 'source_id')} AS job_key, source, source_id,
       trim(lower(title), ' ') AS job_title, trim(company, ' ') AS company_name,
       trim(location, ' ') AS location_raw,
       {annual_sql('salary_min')} AS salary_min_annual, {annual_sql('salary_max')} AS salary_max_annual,
       coalesce(salary_currency, 'USD') AS salary_currency,
       regexp_replace(description, '<[^>]+>', '', 'g') AS description_clean,
       CAST(posted_date AS DATE) AS posted_date, extracted_at, url AS job_url,
       TIMESTAMP '{loaded_at}' AS _loaded_at
FROM raw_job_postings
WHERE source IN ('adzuna', 'remoteok', 'themuse') AND title IS NOT NULL
  AND posted_date >= TIMESTAMP '{lookback_start}' {where_extra}
"""


def dedup_sql(staged: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY job_title, company_name, location_raw
    ORDER BY extracted_at DESC, job_key, source NULLS FIRST, source_id NULLS FIRST,
             salary_min_annual NULLS FIRST, salary_max_annual NULLS FIRST, salary_currency NULLS FIRST,
             description_clean NULLS FIRST, posted_date NULLS FIRST, job_url NULLS FIRST, _loaded_at NULLS FIRST) AS rn
  FROM ({staged}) s) t
WHERE rn = 1
"""


SKILL_PATTERNS = [
    ("SQL", ["%sql%"]),
    ("Python", ["%python%"]),
    ("R", ["%r %", "% r,"]),
    ("Tableau", ["%tableau%"]),
    ("Power BI", ["%power bi%", "%powerbi%"]),
    ("Excel", ["%excel%"]),
    ("Looker", ["%looker%"]),
    ("dbt", ["%dbt%"]),
    ("Airflow", ["%airflow%"]),
    ("Spark", ["%spark%"]),
    ("AWS", ["%aws%"]),
    ("GCP", ["%gcp%", "%google cloud%"]),
    ("Snowflake", ["%snowflake%"]),
    ("Redshift", ["%redshift%"]),
    ("BigQuery", ["%bigquery%"]),
]


def skills_sql(col: str) -> str:
    items = []
    for label, pats in SKILL_PATTERNS:
        cond = " OR ".join(f"lower({col}) LIKE '{p}'" for p in pats)
        items.append(f"CASE WHEN {cond} THEN '{label}' END")
    listed = ", ".join(items)
    return f"list_sort(list_filter([{listed}], lambda x: x IS NOT NULL))"


def seniority_sql(col: str) -> str:
    t = f"lower({col})"
    return (
        f"CASE WHEN {t} LIKE '%senior%' OR {t} LIKE '%sr%' THEN 'Senior' "
        f"WHEN {t} LIKE '%lead%' OR {t} LIKE '%principal%' THEN 'Lead' "
        f"WHEN {t} LIKE '%manager%' OR {t} LIKE '%director%' THEN 'Management' "
        f"WHEN {t} LIKE '%junior%' OR {t} LIKE '%jr%' THEN 'Junior' "
        f"WHEN {t} LIKE '%intern%' THEN 'Intern' ELSE 'Mid-Level' END"
    )


def category_sql(col: str) -> str:
    t = f"lower({col})"
    return (
        f"CASE WHEN {t} LIKE '%data analyst%' THEN 'Data Analyst' "
        f"WHEN {t} LIKE '%business analyst%' THEN 'Business Analyst' "
        f"WHEN {t} LIKE '%data scientist%' THEN 'Data Scientist' "
        f"WHEN {t} LIKE '%analytics engineer%' THEN 'Analytics Engineer' "
        f"WHEN {t} LIKE '%bi %' OR {t} LIKE '%business intelligence%' THEN 'BI Analyst' "
        f"ELSE 'Other Analytics' END"
    )


def fact_sql(deduped: str, as_of: str) -> str:
    return f"""
SELECT job_key, source, source_id, {key_sql('company_name')} AS company_key, {key_sql('location_raw')} AS location_key,
       job_title, company_name, location_raw, {seniority_sql('job_title')} AS seniority_level,
       {category_sql('job_title')} AS job_category, {skills_sql('description_clean')} AS skills_array,
       salary_min_annual, salary_max_annual,
       coalesce((salary_min_annual + salary_max_annual) / 2, salary_min_annual, salary_max_annual) AS salary_midpoint,
       salary_currency, description_clean, job_url, posted_date, extracted_at, _loaded_at,
       CAST(DATE '{as_of}' - posted_date AS INTEGER) AS days_since_posted,
       coalesce((salary_min_annual + salary_max_annual) / 2, salary_min_annual, salary_max_annual) IS NOT NULL
         AS has_salary_info
FROM ({deduped}) d
"""


def round_sql(expr: str, places: int) -> str:
    """Round half away from zero on the decimal value, as the jobs do."""
    return f"CAST(round(CAST({expr} AS DECIMAL(24,6)), {places}) AS DOUBLE)"


STAGED_REPORT_DAY = staged_sql("2024-03-24 00:00:00", "2024-03-31 23:59:59")
FACT_REPORT_DAY = fact_sql(dedup_sql(STAGED_REPORT_DAY), "2024-03-31")
