"""Writers: the raw log, quarantine, CSV export and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import RAW_COLUMNS, RAW_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Empty text is written unquoted, like NULL, and reads back as NULL.
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def append_raw(batch: DataFrame, raw_root: str) -> None:
    """Append a batch to the raw log, partitioned by extraction_date; the first append creates the log."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    batch.select(*cols).write.mode("append").partitionBy("extraction_date").parquet(raw_root)


def read_raw_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw log's 15 columns (layout partition columns dropped)."""
    return spark.read.parquet(raw_root).select(*RAW_COLUMNS)


def write_quarantine(rejects: DataFrame, root: str) -> None:
    """Keep rejected records with their reasons beside the batch."""
    rejects.write.mode("append").parquet(root)


def export_csv(batch: DataFrame, folder: str) -> None:
    """Write a batch as a headed CSV folder; arrays are written as JSON text."""
    cols = []
    for f in batch.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    batch.select(*cols).write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)


def read_csv_strings(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(folder)
    )
