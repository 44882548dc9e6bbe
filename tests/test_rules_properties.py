"""The tagging rules against a plain-Python statement of them, on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.functions.rules import extract_skills, job_category, seniority_level

# Fragments that hit, nearly hit or straddle the rules.
FRAGMENTS = ["SQL", "python", "R", "r ", " r,", "Power BI", "powerbi", "excellent", "laws", "GCP", "google cloud",
             "Spark", "dbt", "bigquery", "Senior", "sr", "Lead", "principal", "Manager", "director", "Jr", "junior",
             "Intern", "international", "data analyst", "Business Analyst", "data scientist", "analytics engineer",
             "bi ", "BI", "business intelligence", " ", ",", "x", "İ", "\t"]

SKILLS = [("SQL", ["sql"]), ("Python", ["python"]), ("Tableau", ["tableau"]), ("Power BI", ["power bi", "powerbi"]),
          ("Excel", ["excel"]), ("Looker", ["looker"]), ("dbt", ["dbt"]), ("Airflow", ["airflow"]), ("Spark", ["spark"]),
          ("AWS", ["aws"]), ("GCP", ["gcp", "google cloud"]), ("Snowflake", ["snowflake"]), ("Redshift", ["redshift"]),
          ("BigQuery", ["bigquery"])]


def plain_skills(text):
    if text is None:
        return []
    t = text.lower()
    found = {label for label, pats in SKILLS if any(p in t for p in pats)}
    if "r " in t or t.endswith(" r,"):
        found.add("R")
    return sorted(found)


def plain_first(text, rules, default):
    t = (text or "").lower()
    for label, pats in rules:
        if any(p in t for p in pats):
            return label
    return default


SENIORITY = [("Senior", ["senior", "sr"]), ("Lead", ["lead", "principal"]), ("Management", ["manager", "director"]),
             ("Junior", ["junior", "jr"]), ("Intern", ["intern"])]
CATEGORY = [("Data Analyst", ["data analyst"]), ("Business Analyst", ["business analyst"]),
            ("Data Scientist", ["data scientist"]), ("Analytics Engineer", ["analytics engineer"]),
            ("BI Analyst", ["bi ", "business intelligence"])]

texts = st.one_of(st.none(), st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join))


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_rules_match_plain_statement(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = df.select(
        "i",
        extract_skills(F.col("t")).alias("s"),
        seniority_level(F.col("t")).alias("lvl"),
        job_category(F.col("t")).alias("cat"),
    ).collect()
    for r in got:
        text = batch[r["i"]]
        assert r["s"] == plain_skills(text), text
        assert r["lvl"] == plain_first(text, SENIORITY, "Mid-Level"), text
        assert r["cat"] == plain_first(text, CATEGORY, "Other Analytics"), text
