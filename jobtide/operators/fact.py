"""The posting fact: enrich deduplicated sightings with tags, keys and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import date_lit
from jobtide.functions.rules import extract_skills, job_category, seniority_level
from jobtide.functions.salary import salary_midpoint
from jobtide.functions.text import clean_title, surrogate_key
from jobtide.operators.dedup import dedup_latest_sightings
from jobtide.operators.staging import stage_raw_postings
from jobtide.schemas import FACT_COLUMNS, FACT_SCHEMA


def enrich(df: DataFrame) -> DataFrame:
    """Add seniority, category, skills and salary midpoint to staged rows."""
    return df.withColumns(
        {
            "skills_array": extract_skills(F.col("description_clean")),
            "seniority_level": seniority_level(F.col("job_title")),
            "job_category": job_category(F.col("job_title")),
            "salary_midpoint": salary_midpoint(F.col("salary_min_annual"), F.col("salary_max_annual")),
        }
    )


def to_fact(enriched: DataFrame, as_of: dt.date | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project enriched rows onto the fact columns, adding keys and dates.

    ``as_of`` may be a date or a date Column (one reporting day per row);
    ``keep`` names extra columns carried after the fact columns.
    """
    as_of_col = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return enriched.select(
        "job_key",
        "source",
        "source_id",
        surrogate_key("company_name").alias("company_key"),
        surrogate_key("location_raw").alias("location_key"),
        "job_title",
        "company_name",
        "location_raw",
        "seniority_level",
        "job_category",
        "skills_array",
        "salary_min_annual",
        "salary_max_annual",
        "salary_midpoint",
        "salary_currency",
        "description_clean",
        "job_url",
        "posted_date",
        "extracted_at",
        "_loaded_at",
        F.datediff(as_of_col, F.col("posted_date")).cast("int").alias("days_since_posted"),
        F.col("salary_midpoint").isNotNull().alias("has_salary_info"),
        *keep,
    )


def build_fact(raw: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Full build of the fact from the raw log: stage, deduplicate, enrich, project.

    Enrichment runs after deduplication, so the rule expressions only see
    one row per posting identity. The whole plan reads the raw log once.
    """
    deduped = dedup_latest_sightings(stage_raw_postings(raw, as_of, now))
    return to_fact(enrich(deduped), as_of)


def sync_columns(stored: DataFrame, schema=FACT_SCHEMA) -> DataFrame:
    """Bring a stored table onto ``schema``: new columns NULL, removed ones
    dropped, shared ones cast to the current type. Nothing is recomputed."""
    present = set(stored.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if stored.schema[field.name].dataType.simpleString() != field.dataType.simpleString():
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return stored.select(*cols)


def classify_titles(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw title with its cleaned form, seniority and category."""
    titles = raw.where(F.col("title").isNotNull()).select("title").distinct()
    cleaned = titles.withColumn("job_title", clean_title("title"))
    return cleaned.select(
        "title",
        "job_title",
        seniority_level(F.col("job_title")).alias("seniority_level"),
        job_category(F.col("job_title")).alias("job_category"),
    )


def extract_posting_skills(fact: DataFrame) -> DataFrame:
    """Each distinct cleaned description (NULL as one row) with its skill labels."""
    descs = fact.select("description_clean").distinct()
    skills = extract_skills(F.col("description_clean"))
    return descs.select(
        "description_clean",
        skills.alias("skills_array"),
        F.size(skills).cast("int").alias("n_skills"),
    )


__all__ = ["enrich", "to_fact", "build_fact", "sync_columns", "classify_titles", "extract_posting_skills", "FACT_COLUMNS"]
