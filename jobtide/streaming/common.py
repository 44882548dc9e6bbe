"""Shared pieces of the streaming jobs: sources, keyed result tables, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.sources.store import list_children
from jobtide.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a dataset folder read as a stream of its files.

    The table may be one Parquet file or a folder of them; new files are
    picked up in modification order. The path is given as a one-match glob
    so a single file is accepted as a source.
    """
    path = table_path(data_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


class KeyedResult:
    """A result table kept up to date from micro-batches of changed rows.

    Micro-batch ``b`` writes only the rows it changed, as partition
    ``b + 1`` of a change log, so each write grows with the batch rather
    than with the table. The table is, per key, the row of the highest
    partition; changed rows come from streaming aggregates, so a batch holds
    one row per key. A replayed batch rewrites its own partition from the
    same input (dynamic partition overwrite), so nothing is applied twice.
    """

    VERSION = "__version"

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def exists(self) -> bool:
        """Whether any micro-batch has written rows yet."""
        return any(n.startswith(self.VERSION + "=") for n in list_children(self.spark, self.root))

    def _latest(self, log: DataFrame) -> DataFrame:
        # The newest row per key is a grouped max of (version, row): partial
        # aggregation before the shuffle, so a hot key never lands whole in
        # one task. Null keys form their own group and are replaced too.
        values = [c for c in log.columns if c not in self.keys and c != self.VERSION]
        pick = F.max(F.struct(self.VERSION, *values)).alias("__row")
        return log.groupBy(*self.keys).agg(pick).select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])

    def before(self, batch_id: int, touched: DataFrame | None = None) -> DataFrame | None:
        """The table as it stood before micro-batch ``batch_id`` (None if empty), or only its rows with the keys ``touched``."""
        if not self.exists():
            return None
        log = self.spark.read.parquet(self.root).where(F.col(self.VERSION) <= batch_id)
        if touched is not None:
            log = log.join(touched.distinct(), self.keys, "left_semi")
        return self._latest(log)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn(self.VERSION, F.lit(batch_id + 1))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.VERSION)
            .parquet(self.root)
        )

    def read(self, spark: SparkSession, schema) -> DataFrame:
        if self.exists():
            return self._latest(spark.read.parquet(self.root))
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err

