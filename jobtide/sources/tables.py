"""Loading the pipeline's tables and finding a place for its outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of a dataset folder, each stored as <folder>/<name>.parquet.
RAW_LOG = "raw_job_postings"
FEED_PAGES = "feed_pages"
SEARCH_TERMS = "search_terms"
FACT = "posting_facts"
PREDICTIONS = "salary_predictions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Taken from the session's ``spark.checkpoint.dir``. When it is unset in a
    single-machine (``local``) session, a fresh local folder is created once
    and registered in the session so later calls agree; on a cluster the
    setting is required, since executors must share the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="jobtide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
