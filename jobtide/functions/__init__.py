"""Column expressions shared by the pipeline."""

from jobtide.functions.text import (
    NULL_SENTINEL,
    clean_text,
    clean_title,
    strip_html,
    surrogate_key,
    word_tokens,
)
from jobtide.functions.salary import annualize, salary_midpoint, round_half_up
from jobtide.functions.rules import (
    CATEGORY_RULES,
    SENIORITY_RULES,
    SKILL_RULES,
    extract_skills,
    job_category,
    seniority_level,
)
from jobtide.functions.dates import week_start

__all__ = [
    "NULL_SENTINEL",
    "clean_text",
    "clean_title",
    "strip_html",
    "surrogate_key",
    "word_tokens",
    "annualize",
    "salary_midpoint",
    "round_half_up",
    "CATEGORY_RULES",
    "SENIORITY_RULES",
    "SKILL_RULES",
    "extract_skills",
    "job_category",
    "seniority_level",
    "week_start",
]
