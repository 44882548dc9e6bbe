"""Salary-model jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import ml
from jobtide.plans.settings import FACT_PREDICTION_TIME, PREDICTION_TIME, use_utc
from jobtide.schemas import PREDICTIONS_SCHEMA
from jobtide.sources.store import VersionedTable
from jobtide.sources.tables import FACT, PREDICTIONS, fresh_dir, read_table, table_path


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, FACT)


def predict_missing_salaries(spark: SparkSession, data_dir: str, prediction_date=FACT_PREDICTION_TIME, work_dir: str | None = None) -> DataFrame:
    """Forest estimates for every stored posting without a salary, also merged into the stored predictions.

    Nothing is trained or written if every posting has a salary or fewer than 50 have one.
    """
    fact = _fact(spark, data_dir)
    missing = not fact.where(F.col(ml.LABEL).isNull()).isEmpty()
    scored = ml.predict_missing_salaries(fact, prediction_date, keep=("extracted_at", "job_title")) if missing else None
    if scored is None:
        return spark.createDataFrame([], schema=PREDICTIONS_SCHEMA)
    path = fresh_dir(spark, "scores")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    merge_predictions(spark, data_dir, scored, work_dir)
    return scored.select(*PREDICTIONS_SCHEMA.names)


def merge_predictions(spark: SparkSession, data_dir: str, batch: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Merge estimates into the predictions of ``work_dir``, which start from the dataset's stored ones."""
    store = VersionedTable(spark, work_dir or fresh_dir(spark, "predictions"), base_path=table_path(data_dir, PREDICTIONS))
    return store.replace(ml.upsert_predictions(store.read(), batch))


def salary_model_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest error on held-out salaried postings against the train-mean baseline."""
    out = ml.holdout_error(_fact(spark, data_dir))
    if out is None:
        return spark.createDataFrame(
            [], "n_train bigint, n_test bigint, baseline_rmse double, model_rmse double, model_mae double"
        )
    return out


def upsert_salary_predictions(spark: SparkSession, data_dir: str, prediction_date=PREDICTION_TIME, work_dir: str | None = None) -> DataFrame:
    """Merge the group-mean estimates into the stored predictions, written as a new version."""
    return merge_predictions(spark, data_dir, ml.group_mean_estimates(_fact(spark, data_dir), prediction_date), work_dir)


# Reference SQL (DuckDB) for the predictions merge with the group-mean batch.
UPSERT_SALARY_PREDICTIONS_SQL = """
WITH means AS (SELECT job_category, seniority_level, avg(salary_midpoint) AS m FROM posting_facts GROUP BY 1, 2),
     missing AS (SELECT * FROM posting_facts WHERE salary_midpoint IS NULL),
     pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY extracted_at DESC, job_title) AS rn
                             FROM missing) x WHERE rn = 1),
     batch AS (SELECT p.job_key, coalesce(m.m, (SELECT avg(salary_midpoint) FROM posting_facts)) AS predicted_salary,
                      TIMESTAMP '2024-03-31 07:00:00' AS prediction_date
               FROM pick p LEFT JOIN means m ON m.job_category IS NOT DISTINCT FROM p.job_category
                                            AND m.seniority_level IS NOT DISTINCT FROM p.seniority_level)
SELECT job_key, predicted_salary, prediction_date FROM salary_predictions WHERE job_key NOT IN (SELECT job_key FROM batch)
UNION ALL SELECT * FROM batch
"""
