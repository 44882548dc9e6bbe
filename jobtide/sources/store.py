"""Table storage on plain Parquet folders.

``VersionedTable`` replaces a table without ever exposing a half-written
state: each write goes to a new ``v<NNNNNN>`` folder and only a folder whose
Spark job committed (it holds ``_SUCCESS``) counts. A failed run leaves the
previous version as the current one. This assumes one writer at a time.

``ChangeLog`` is an append-only table of replacement rows partitioned by a
version number. The current table is, for every key, the rows of the highest
version holding that key. Appending a version costs only the size of the
change, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically: a temporary file, then a rename over the old one."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class VersionedTable:
    """A Parquet table replaced by writing a new committed version."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        """``base_path``: a read-only table that serves as the current version
        until the first write (for instance a fact table handed over by an
        older system)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[1:]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/v{versions[-1]:06d}" if versions else self.base_path

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def path_at_most(self, version: int) -> str | None:
        """Path of the newest committed version numbered ``version`` or lower."""
        older = [v for v in self._versions() if v <= version]
        return f"{self.root}/v{older[-1]:06d}" if older else self.base_path

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as version ``version``, replacing an earlier attempt at it.

        Used where versions follow an outside sequence (micro-batches): a
        replayed batch rewrites its own version and nothing else.
        """
        df.write.mode("overwrite").parquet(f"{self.root}/v{version:06d}")

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back.

        ``df`` may read the current version: the new one goes to a different
        folder, so the source is never overwritten while it is read.
        """
        versions = [int(n[1:]) for n in list_children(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        nxt = (max(versions) + 1) if versions else 1
        path = f"{self.root}/v{nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


class ChangeLog:
    """Replacement rows by version; the table is the newest version per key."""

    VERSION = "__version"

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.root}/_SUCCESS") or bool(
            [n for n in list_children(self.spark, self.root) if n.startswith(self.VERSION + "=")]
        )

    def write_versions(self, rows: DataFrame, version_col: str) -> None:
        """Write rows tagged with their version; rewriting a version replaces it.

        Dynamic partition overwrite makes a repeated write of the same
        versions idempotent, which is what a restart after a failure needs.
        """
        (
            rows.withColumnRenamed(version_col, self.VERSION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.VERSION)
            .parquet(self.root)
        )

    def read_all(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def current(self, columns: list[str], up_to: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table: for each key, the rows of its highest version.

        The highest version per key comes from a grouped max (partial
        aggregation before the shuffle), joined back on (key, version), so a
        hot key never lands in one sort task. ``keys`` (a one-column frame of
        key values) restricts the work to those keys.
        """
        log = self.read_all()
        if up_to is not None:
            log = log.where(F.col(self.VERSION) <= up_to)
        if keys is not None:
            log = log.join(keys, self.key, "left_semi")
        latest = log.groupBy(self.key).agg(F.max(self.VERSION).alias(self.VERSION))
        return log.join(latest, [self.key, self.VERSION], "left_semi").select(*columns)


__all__ = ["VersionedTable", "ChangeLog", "write_text", "read_text", "path_exists"]
