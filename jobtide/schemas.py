"""Column lists and types of the pipeline's tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("posted_date", T.TimestampNTZType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("extraction_date", T.DateType()),
        T.StructField("extraction_id", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The 13 fields every feed record is normalised to.
RECORD_COLUMNS = RAW_COLUMNS[:13]

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("job_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("location_raw", T.StringType()),
        T.StructField("salary_min_annual", T.DoubleType()),
        T.StructField("salary_max_annual", T.DoubleType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("description_clean", T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("job_url", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("job_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("company_key", T.StringType()),
        T.StructField("location_key", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("location_raw", T.StringType()),
        T.StructField("seniority_level", T.StringType()),
        T.StructField("job_category", T.StringType()),
        T.StructField("skills_array", T.ArrayType(T.StringType())),
        T.StructField("salary_min_annual", T.DoubleType()),
        T.StructField("salary_max_annual", T.DoubleType()),
        T.StructField("salary_midpoint", T.DoubleType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("description_clean", T.StringType()),
        T.StructField("job_url", T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("days_since_posted", T.IntegerType()),
        T.StructField("has_salary_info", T.BooleanType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("job_key", T.StringType()),
        T.StructField("predicted_salary", T.DoubleType()),
        T.StructField("prediction_date", T.TimestampNTZType()),
    ]
)

# Feeds whose rows reach the fact; any other source value is ignored.
KNOWN_SOURCES = ["adzuna", "remoteok", "themuse"]
