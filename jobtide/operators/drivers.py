"""What each skill, role and seniority level adds to stated pay when the others are held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAUSIBLE_SALARY = (0, 1_000_000)
# The fit needs the square of this many sums on the driver.
MAX_FEATURES = 5000


def salary_drivers(fact: DataFrame) -> DataFrame:
    """(kind, feature, postings, effect): a penalised least-squares fit of the salary midpoint.

    Features are the category, the seniority level and every skill of a posting.
    The fit minimises the squared errors plus the squared effects, without a
    penalty on the base. Spark sums postings and salaries per combination of
    features and then per pair of features; those sums are all that the exact
    solution needs. More than ``MAX_FEATURES`` features raise a ValueError.
    """
    spark = fact.sparkSession
    feature = lambda kind, c: F.struct(F.lit(kind).alias("kind"), c.alias("feature"))
    features = F.concat(
        F.array(feature("category", F.col("job_category")), feature("seniority", F.col("seniority_level"))),
        F.transform(F.array_distinct(F.coalesce("skills_array", F.array().cast("array<string>"))), lambda s: feature("skill", s)),
    )
    rows = fact.where(F.col("salary_midpoint").between(*PLAUSIBLE_SALARY))
    held = F.array_sort(F.filter(features, lambda f: f["feature"].isNotNull()))
    alike = rows.groupBy(held.alias("features")).agg(F.count("*").alias("n"), F.sum("salary_midpoint").alias("pay")).persist()
    total, pay = alike.agg(F.sum("n"), F.sum("pay")).first()
    if total is None:
        return spark.createDataFrame([], "kind string, feature string, postings bigint, effect double")
    one = alike.select(F.explode("features").alias("f"), "n", "pay").groupBy("f").agg(F.sum("n").alias("n"), F.sum("pay").alias("pay"))
    one = one.orderBy("f").limit(MAX_FEATURES + 1).collect()
    if len(one) > MAX_FEATURES:
        raise ValueError(f"more than {MAX_FEATURES} features")
    place = {tuple(r["f"]): i for i, r in enumerate(one)}
    together = np.zeros((len(one), len(one)))
    pairs = alike.select(F.explode("features").alias("a"), "features", "n").select("a", F.explode("features").alias("b"), "n").where("a <= b")
    for r in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).toLocalIterator():
        i, j = place[tuple(r["a"])], place[tuple(r["b"])]
        together[i, j] = together[j, i] = r["n"]
    alike.unpersist()
    counts, sums = np.array([r["n"] for r in one], float), np.array([r["pay"] for r in one], float)
    # With the base at its best value for given effects, features and salaries count from their means.
    effects = np.linalg.solve(together - np.outer(counts, counts) / total + np.eye(len(one)), sums - counts * (pay / total))
    out = [(*r["f"], r["n"], float(e)) for r, e in zip(one, effects, strict=True)]
    out.append(("base", "base", total, float((pay - counts @ effects) / total)))
    return spark.createDataFrame(out, "kind string, feature string, postings bigint, effect double")
