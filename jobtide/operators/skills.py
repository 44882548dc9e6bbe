"""Skill demand analytics over the stored ``skills_array`` of the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import week_start
from jobtide.functions.stats import percentiles_from_histogram


def skill_rows(fact: DataFrame, *cols: str) -> DataFrame:
    """One row per (posting row, distinct label), carrying ``cols``.

    A label repeated within one array counts once. Rows with an empty or
    NULL array give nothing.
    """
    return fact.select(*cols, F.explode(F.array_distinct("skills_array")).alias("skill"))


def skill_demand(fact: DataFrame) -> DataFrame:
    """Postings, distinct keys, share of all rows and median salary per label."""
    total = fact.agg(F.count(F.lit(1))).scalar()
    per = skill_rows(fact, "job_key", "salary_midpoint").groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("job_key").alias("distinct_job_keys"),
        F.percentile("salary_midpoint", 0.5).alias("median_salary"),
    )
    return per.select(
        "skill",
        "postings",
        "distinct_job_keys",
        (F.col("postings") / total).alias("share"),
        "median_salary",
    )


def skill_demand_by_category(fact: DataFrame) -> DataFrame:
    """Per (category, label): postings and their share of the category's rows."""
    cat_rows = fact.groupBy("job_category").agg(F.count(F.lit(1)).alias("category_rows"))
    per = skill_rows(fact, "job_category").groupBy("job_category", "skill").agg(F.count(F.lit(1)).alias("postings"))
    return per.join(cat_rows, "job_category").select(
        "job_category", "skill", "postings", "category_rows", (F.col("postings") / F.col("category_rows")).alias("share")
    )


def skill_trend_weekly(fact: DataFrame) -> DataFrame:
    """Per (posting week, label): postings and their share of the week's rows."""
    weekly = fact.withColumn("week_start", week_start(F.col("posted_date")))
    week_rows = weekly.groupBy("week_start").agg(F.count(F.lit(1)).alias("week_rows"))
    per = skill_rows(weekly, "week_start").groupBy("week_start", "skill").agg(F.count(F.lit(1)).alias("postings"))
    return per.join(week_rows, "week_start").select(
        "week_start", "skill", "postings", "week_rows", (F.col("postings") / F.col("week_rows")).alias("share")
    )


def skill_pairs(fact: DataFrame) -> DataFrame:
    """(skill_a, skill_b) with skill_a < skill_b for every pair of labels in one row.

    Pairs are built inside each row from its own sorted label set, so a
    row emits at most L*(L-1)/2 pairs for L labels; nothing pairs rows.
    """
    labels = F.array_sort(F.array_distinct("skills_array"))
    pairs = F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(F.slice(labels, i + 2, F.size(labels)), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))),
        )
    )
    return fact.select(F.inline(pairs))


def skill_pair_counts(fact: DataFrame) -> DataFrame:
    """Co-occurrence counts of label pairs with their Jaccard overlap."""
    singles = skill_rows(fact).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    together = skill_pairs(fact).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("together"))
    a = singles.select(F.col("skill").alias("skill_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("skill").alias("skill_b"), F.col("n").alias("n_b"))
    joined = together.join(a, "skill_a").join(b, "skill_b")
    either = F.col("n_a") + F.col("n_b") - F.col("together")
    return joined.select(
        "skill_a", "skill_b", "together", either.alias("either"), (F.col("together") / either).alias("jaccard")
    )


def label_vocabulary(fact: DataFrame):
    """Scalar subquery: the sorted set of labels in any array of ``fact``.

    Its size is bounded by the skill rule set, not by the number of rows.
    """
    return skill_rows(fact).agg(F.array_sort(F.collect_set("skill"))).scalar()


def skill_salary_premium(fact: DataFrame) -> DataFrame:
    """Per label: median stated salary with the label against without it.

    Each salaried row is tagged, for every label of the vocabulary, with
    whether it holds the label; the (label, holds, salary) histogram then
    gives both medians exactly. A row emits one tag per vocabulary label, so
    the work is rows x labels with no join.
    """
    vocab = label_vocabulary(fact)
    paid = fact.where(F.col("salary_midpoint").isNotNull())
    own = F.array_distinct(F.coalesce(F.col("skills_array"), F.array().cast("array<string>")))
    tags = F.transform("__vocab", lambda lab: F.struct(lab.alias("skill"), F.array_contains(own, lab).alias("holds")))
    tagged = paid.withColumn("__vocab", vocab).select("salary_midpoint", F.inline(tags))
    hist = tagged.groupBy("skill", "holds", "salary_midpoint").agg(F.count(F.lit(1)).alias("cnt"))
    med = percentiles_from_histogram(hist, ["skill", "holds"], "salary_midpoint", "cnt", {"median": 0.5})
    labels = skill_rows(fact).select("skill").distinct()
    # One row per label: the holding and non-holding medians side by side.
    holds = F.col("holds")
    sides = med.groupBy("skill").agg(
        F.max(F.when(holds, F.col("n"))).alias("n_with"),
        F.max(F.when(holds, F.col("median"))).alias("median_with"),
        F.max(F.when(~holds, F.col("n"))).alias("n_without"),
        F.max(F.when(~holds, F.col("median"))).alias("median_without"),
    )
    out = labels.join(sides, "skill", "left")
    return out.select(
        "skill",
        F.coalesce("n_with", F.lit(0)).cast("long").alias("n_with"),
        F.coalesce("n_without", F.lit(0)).cast("long").alias("n_without"),
        "median_with",
        "median_without",
        (F.col("median_with") - F.col("median_without")).alias("premium"),
    )
