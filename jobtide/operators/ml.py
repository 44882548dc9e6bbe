"""Salary estimation with a Spark ML random forest.

Features are the job category, seniority level and raw location, each
one-hot encoded; a value never seen in training encodes as all zeros. The
forest is trained and applied on the executors; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import ntz
from jobtide.operators.dedup import descending_time

FEATURES = ["job_category", "seniority_level", "location_raw"]
LABEL = "salary_midpoint"
MIN_TRAINING_ROWS = 50
NUM_TREES = 100
SEED = 42
# The deepest trees Spark grows. A split on a one-hot column parts one value
# from the rest, so many locations need many levels.
MAX_DEPTH = 30


def feature_values(df: DataFrame) -> list:
    """Feature columns as category labels.

    Each value gets a fixed prefix so an empty text is a usable label (ML
    attributes cannot be named ''); NULL stays NULL and encodes as unseen.
    """
    return [F.concat(F.lit("v:"), F.col(c)).alias(c) for c in FEATURES]


def training_set(fact: DataFrame) -> DataFrame:
    """Salaried rows with the three features and the label."""
    return fact.where(F.col(LABEL).isNotNull()).select(*feature_values(fact), F.col(LABEL).alias("label"))


def has_enough_rows(df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> bool:
    """True when ``df`` has at least ``min_rows`` rows; reads at most that many."""
    return df.limit(min_rows).count() >= min_rows


def salary_pipeline(num_trees: int = NUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH) -> Pipeline:
    """Index, one-hot encode and assemble the features, then fit a forest.

    ``handleInvalid='keep'`` sends unseen and NULL values to an extra index
    that ``dropLast`` then removes, so they encode as all zeros.
    """
    # One indexer for all three columns: their labels are counted in one pass.
    indexer = StringIndexer(
        inputCols=FEATURES,
        outputCols=[f"{c}__idx" for c in FEATURES],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in FEATURES], outputCols=[f"{c}__vec" for c in FEATURES], dropLast=True
    )
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in FEATURES], outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        featureSubsetStrategy="all",
        seed=seed,
        maxDepth=max_depth,
        maxBins=32,
        maxMemoryInMB=1024,
        minInstancesPerNode=1,
        subsamplingRate=1.0,
        bootstrap=True,
    )
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def fit_salary_model(train: DataFrame, **kwargs) -> PipelineModel:
    return salary_pipeline(**kwargs).fit(train)


def predict_missing(
    fact: DataFrame, model: PipelineModel, prediction_date: dt.datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One estimate per fact row without a salary (repeated keys stay repeated).

    ``keep`` carries fact columns along (the daily run keeps each row's
    sighting time so a merge can prefer the latest sighting of a key).
    """
    missing = fact.where(F.col(LABEL).isNull()).select("job_key", *feature_values(fact), *keep)
    scored = model.transform(missing)
    return scored.select(
        "job_key",
        F.col("prediction").alias("predicted_salary"),
        ntz(prediction_date).alias("prediction_date"),
        *keep,
    )


def predict_missing_salaries(
    fact: DataFrame, prediction_date: dt.datetime, keep: tuple[str, ...] = (), **kwargs
) -> DataFrame | None:
    """Train on salaried rows and score the rest; None below the row minimum."""
    train = training_set(fact).persist()
    try:
        if not has_enough_rows(train):
            return None
        model = fit_salary_model(train, **kwargs)
    finally:
        train.unpersist()
    return predict_missing(fact, model, prediction_date, keep)


def holdout_split(fact: DataFrame, test_prefixes=("0", "1", "2")) -> tuple[DataFrame, DataFrame]:
    """Salaried rows split by job_key prefix into (train, test)."""
    paid = fact.where(F.col(LABEL).isNotNull())
    is_test = F.substring("job_key", 1, 1).isin(*test_prefixes)
    return paid.where(~is_test), paid.where(is_test)


def holdout_error(fact: DataFrame, **kwargs) -> DataFrame | None:
    """Forest RMSE and MAE on held-out rows against always predicting the train mean."""
    train, test = holdout_split(fact)
    train = training_set(train)
    test = test.select("job_key", *feature_values(test), F.col(LABEL).alias("label"))
    n_train = train.count()
    n_test = test.count()
    if n_train < MIN_TRAINING_ROWS or n_test == 0:
        return None
    model = fit_salary_model(train, **kwargs)
    mean = train.agg(F.avg("label")).scalar()
    scored = model.transform(test)
    err = F.col("prediction") - F.col("label")
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.lit(n_test).cast("long").alias("n_test"),
        F.sqrt(F.avg(F.pow(mean - F.col("label"), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.avg(F.abs(err)).alias("model_mae"),
    )


def group_mean_estimates(fact: DataFrame, prediction_date: dt.datetime) -> DataFrame:
    """Stand-in estimates: the (category, seniority) mean salary, else the overall mean.

    One estimate per job_key lacking a salary, taken from its latest row
    (then the smallest title).
    """
    overall = fact.agg(F.avg(LABEL)).scalar()
    means = fact.groupBy("job_category", "seniority_level").agg(F.avg(LABEL).alias("__mean"))
    missing = fact.where(F.col(LABEL).isNull())
    pick = missing.groupBy("job_key").agg(
        F.min(F.struct(descending_time(F.col("extracted_at")).alias("t"), "job_title", "job_category", "seniority_level")).alias("__p")
    )
    chosen = pick.select(
        "job_key", F.col("__p.job_category").alias("job_category"), F.col("__p.seniority_level").alias("seniority_level")
    )
    joined = chosen.join(
        means,
        chosen.job_category.eqNullSafe(means.job_category) & chosen.seniority_level.eqNullSafe(means.seniority_level),
        "left",
    )
    return joined.select(
        "job_key",
        F.coalesce(F.col("__mean"), overall).alias("predicted_salary"),
        ntz(prediction_date).alias("prediction_date"),
    )


def upsert_predictions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch keys take the batch's values; other stored keys keep theirs.

    The batch is first reduced to one row per key, so the result has unique
    keys: the latest prediction date wins, then (when the batch carries
    ``extracted_at`` and ``job_title``) the latest sighting of the posting
    with the smallest title, then the largest estimate.
    """
    if {"extracted_at", "job_title"} <= set(batch.columns):
        order = F.struct(
            descending_time(F.col("prediction_date")).alias("d"),
            descending_time(F.col("extracted_at")).alias("t"),
            "job_title",
            (-F.col("predicted_salary")).alias("s"),
            "predicted_salary",
            "prediction_date",
        )
        one = batch.groupBy("job_key").agg(F.min(order).alias("__p"))
    else:
        one = batch.groupBy("job_key").agg(F.max(F.struct("prediction_date", "predicted_salary")).alias("__p"))
    one = one.select("job_key", F.col("__p.predicted_salary").alias("predicted_salary"), F.col("__p.prediction_date").alias("prediction_date"))
    kept = stored.select("job_key", "predicted_salary", "prediction_date").join(one.select("job_key"), "job_key", "left_anti")
    return kept.unionByName(one)
