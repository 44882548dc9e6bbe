"""Ordered substring rules that tag postings with seniority, category and skills.

All matching is case-insensitive on substrings, so rules also fire inside
words ('SRE' is Senior, 'International' is Intern, 'excellent' is Excel).
The rule tables are plain data: callers may pass their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seniority from the title: first matching rule wins, else the default.
SENIORITY_RULES: list[tuple[str, list[str]]] = [
    ("Senior", ["senior", "sr"]),
    ("Lead", ["lead", "principal"]),
    ("Management", ["manager", "director"]),
    ("Junior", ["junior", "jr"]),
    ("Intern", ["intern"]),
]
SENIORITY_DEFAULT = "Mid-Level"

# Job category from the title: first matching rule wins, else the default.
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Data Analyst", ["data analyst"]),
    ("Business Analyst", ["business analyst"]),
    ("Data Scientist", ["data scientist"]),
    ("Analytics Engineer", ["analytics engineer"]),
    ("BI Analyst", ["bi ", "business intelligence"]),
]
CATEGORY_DEFAULT = "Other Analytics"

# Skill labels from the description. A pattern is a substring to find, except
# ("suffix", text), which must end the description.
SKILL_RULES: list[tuple[str, list]] = [
    ("SQL", ["sql"]),
    ("Python", ["python"]),
    ("R", ["r ", ("suffix", " r,")]),
    ("Tableau", ["tableau"]),
    ("Power BI", ["power bi", "powerbi"]),
    ("Excel", ["excel"]),
    ("Looker", ["looker"]),
    ("dbt", ["dbt"]),
    ("Airflow", ["airflow"]),
    ("Spark", ["spark"]),
    ("AWS", ["aws"]),
    ("GCP", ["gcp", "google cloud"]),
    ("Snowflake", ["snowflake"]),
    ("Redshift", ["redshift"]),
    ("BigQuery", ["bigquery"]),
]

# Seniority levels in reporting order, junior to senior.
SENIORITY_ORDER = ["Intern", "Junior", "Mid-Level", "Senior", "Lead", "Management"]


def _matches(lowered: Column, pattern) -> Column:
    if isinstance(pattern, tuple) and pattern[0] == "suffix":
        return lowered.endswith(pattern[1])
    return lowered.contains(pattern)


def _first_match(text: Column, rules, default: str) -> Column:
    lowered = F.lower(text)
    expr = None
    for label, patterns in rules:
        cond = None
        for p in patterns:
            m = _matches(lowered, p)
            cond = m if cond is None else (cond | m)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    # A NULL title matches nothing and gets the default.
    return expr.otherwise(default) if expr is not None else F.lit(default)


def seniority_level(title: Column, rules=SENIORITY_RULES, default: str = SENIORITY_DEFAULT) -> Column:
    """Seniority level of a title by the first matching rule."""
    return _first_match(title, rules, default)


def job_category(title: Column, rules=CATEGORY_RULES, default: str = CATEGORY_DEFAULT) -> Column:
    """Job category of a title by the first matching rule."""
    return _first_match(title, rules, default)


def extract_skills(text: Column, rules=SKILL_RULES) -> Column:
    """Sorted distinct skill labels mentioned in ``text``; [] for NULL or none.

    Built from one CASE per label inside an array, so it stays a single
    codegen expression with no explode or aggregation.
    """
    lowered = F.lower(text)
    hits = []
    for label, patterns in rules:
        cond = None
        for p in patterns:
            m = _matches(lowered, p)
            cond = m if cond is None else (cond | m)
        hits.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(label)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def seniority_rank(level: Column) -> Column:
    """Position of a level in SENIORITY_ORDER (1-based); NULL for others."""
    expr = None
    for i, name in enumerate(SENIORITY_ORDER, start=1):
        expr = F.when(level == name, i) if expr is None else expr.when(level == name, i)
    return expr
