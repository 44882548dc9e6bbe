"""Structured Streaming versions of the recurring loads and monitors.

Every job reads its input table as a stream, keeps its state in the
checkpoint folder it is given (so a restarted query resumes where it
stopped), and writes results from ``foreachBatch`` in a way that makes a
replayed micro-batch harmless. Each job returns the result table after the
available input has been processed (``trigger(availableNow=True)``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.operators import quality
from jobtide.operators.dedup import descending_time
from jobtide.operators.fact import enrich, sync_columns, to_fact
from jobtide.operators.staging import stage_raw_postings
from jobtide.plans.settings import REPORT_DAY, REPORT_NOW, use_utc
from jobtide.plans.feed_jobs import run_batches
from jobtide.schemas import FACT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, STAGED_COLUMNS
from jobtide.sources import feeds
from jobtide.sources.normalize import normalize_with_reasons
from jobtide.sources.store import ChangeLog, list_children
from jobtide.sources.tables import FACT, FEED_PAGES, RAW_LOG, SEARCH_TERMS, fresh_dir, read_table
from jobtide.streaming.common import KeyedResult, run_to_end, stream_table

# A posting's next sighting starts a new listing episode if it comes more than three days later.
SESSION_GAP_SECONDS = 3 * 24 * 3600


def _start(stream: DataFrame, checkpoint: str, handler, mode: str = "update"):
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# Sighting counts ---------------------------------------------------------


def stream_daily_sighting_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running sightings and distinct postings per (run date, feed).

    Two stateful aggregates run side by side: a count of rows, and a count
    over rows deduplicated on (run date, feed, source_id). Their state lives
    in the checkpoints, so late rows update old dates and nothing is dropped.
    Each micro-batch upserts the groups it changed.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_sighting_counts")
    keys = ["extraction_date", "source"]
    sightings = KeyedResult(spark, f"{work}/sightings", keys)
    postings = KeyedResult(spark, f"{work}/postings", keys)
    rows = stream_table(spark, data_dir, RAW_LOG, max_files_per_trigger)
    q1 = _start(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("sightings")),
        f"{work}/checkpoints/sightings",
        lambda df, batch_id: sightings.upsert(df, batch_id),
    )
    run_to_end(q1)
    q2 = _start(
        rows.dropDuplicates([*keys, "source_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("postings")),
        f"{work}/checkpoints/postings",
        lambda df, batch_id: postings.upsert(df, batch_id),
    )
    run_to_end(q2)
    a = sightings.read(spark, "extraction_date date, source string, sightings bigint")
    b = postings.read(spark, "extraction_date date, source string, postings bigint")
    return a.join(b, keys, "full").select(
        *keys,
        F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
    )


# Quality monitor ---------------------------------------------------------


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw-batch checks per extraction run, updated as rows stream in.

    The suite's counters are additive, so one stateful aggregate per run
    keeps them; each micro-batch upserts the runs it changed and writes the
    checks that fail at that point to an alerts folder (one partition per
    micro-batch, rewritten if the batch is replayed).
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_quality")
    sums = KeyedResult(spark, f"{work}/sums", ["extraction_id"])
    alerts = f"{work}/alerts"

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        sums.upsert(changed, batch_id)
        failing = quality.raw_checks_from_sums(changed, ["extraction_id"]).where(~F.col("success"))
        (
            failing.withColumn("micro_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("micro_batch")
            .parquet(alerts)
        )
        changed.unpersist()

    rows = stream_table(spark, data_dir, RAW_LOG, max_files_per_trigger)
    run_to_end(_start(quality.raw_check_sums(rows, ["extraction_id"]), f"{work}/checkpoint", handle))
    if not sums.exists():
        return spark.createDataFrame(
            [], "extraction_id string, check_name string, column_name string, evaluated bigint, failed bigint, success boolean"
        )
    return quality.raw_checks_from_sums(sums.read(spark, None), ["extraction_id"])


# First sightings ---------------------------------------------------------


def stream_first_sightings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Earliest sighting per feed posting, kept as rows stream in out of order.

    The state is one ``min`` per (source, source_id) over (time, title,
    company, posted_date), so a late row with an earlier time replaces the
    pick. Keys seen for the first time in a micro-batch are written to an
    announcements folder, one partition per micro-batch.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_first_sightings")
    keys = ["source", "source_id"]
    firsts = KeyedResult(spark, f"{work}/firsts", keys)
    announce = f"{work}/announcements"

    def handle(changed: DataFrame, batch_id: int) -> None:
        flat = changed.select(
            *keys,
            F.col("__p.title").alias("title"),
            F.col("__p.company").alias("company"),
            F.col("__p.posted_date").alias("posted_date"),
            F.col("__p.extracted_at").alias("first_extracted_at"),
        ).persist()
        # Keys new to this batch, judged against the table before the batch,
        # so a replayed batch announces the same keys into its own partition.
        earlier = firsts.before(batch_id, flat.select(*keys))
        new = flat if earlier is None else flat.join(earlier.select(*keys), keys, "left_anti")
        (
            new.withColumn("micro_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("micro_batch")
            .parquet(announce)
        )
        firsts.upsert(flat, batch_id)
        flat.unpersist()

    rows = stream_table(spark, data_dir, RAW_LOG, max_files_per_trigger)
    pick = F.min(F.struct("extracted_at", "title", "company", "posted_date")).alias("__p")
    run_to_end(_start(rows.groupBy(*keys).agg(pick), f"{work}/checkpoint", handle))
    return firsts.read(
        spark,
        "source string, source_id string, title string, company string, posted_date timestamp_ntz, first_extracted_at timestamp_ntz",
    )


# Listing sessions --------------------------------------------------------


def stream_listing_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Listing episodes per feed posting: sightings separated by over three days.

    Late rows of any age may extend, join or merge episodes, so no episode is
    ever final. The table holds one row per posting with its episodes in time
    order. A micro-batch joins its sightings to the episodes of the postings it
    touches and publishes only those postings' new episodes.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_sessions")
    keys = ["source", "source_id"]
    table = KeyedResult(spark, f"{work}/sessions", keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy(*keys, F.col("extracted_at").alias("session_start")).agg(F.count("*").alias("sightings"))
        parts = seen.withColumn("session_end", F.col("session_start"))
        stored = table.before(batch_id, seen.select(*keys))
        if stored is not None:
            parts = parts.unionByName(stored.select(*keys, F.inline("episodes")))
        episode = F.struct("session_start", "session_end", "sightings")
        table.upsert(join_episodes(parts).groupBy(*keys).agg(F.array_sort(F.collect_list(episode)).alias("episodes")), batch_id)

    run_to_end(_start(stream_table(spark, data_dir, RAW_LOG, max_files_per_trigger), f"{work}/checkpoint", handle, mode="append"))
    episodes = table.read(
        spark,
        "source string, source_id string, episodes array<struct<session_start: timestamp_ntz, session_end: timestamp_ntz, sightings: bigint>>",
    )
    numbered = episodes.select(*keys, F.posexplode("episodes").alias("place", "e"))
    return numbered.select(*keys, (F.col("place") + 1).cast("int").alias("session_no"), "e.*")


def join_episodes(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join episodes (source, source_id, session_start, session_end, sightings) that are at most the gap apart."""
    order = Window.partitionBy("source", "source_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("session_start")) > gap_seconds * 1_000_000)
    marked = parts.withColumn("new", apart.cast("int")).withColumn("no", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("source", "source_id", "no").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("sightings").alias("sightings")
    ).drop("no")


def listing_sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Batch form of the listing episodes, for checking the stream against."""
    order = Window.partitionBy("source", "source_id").orderBy("extracted_at")
    gap = F.timestamp_diff("MICROSECOND", F.lag("extracted_at").over(order), F.col("extracted_at"))
    marked = raw.select("source", "source_id", "extracted_at").withColumn(
        "__new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    )
    numbered = marked.withColumn(
        "session_no", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("source", "source_id", "session_no").agg(
        F.min("extracted_at").alias("session_start"),
        F.max("extracted_at").alias("session_end"),
        F.count(F.lit(1)).alias("sightings"),
    )


# Fact --------------------------------------------------------------------


def _best_staged(staged: DataFrame) -> DataFrame:
    """The latest staged sighting per job_key (ties: smallest title, then all columns)."""
    rest = [c for c in STAGED_COLUMNS if c not in ("job_key", "extracted_at", "job_title")]
    order = F.struct(
        descending_time(F.col("extracted_at")).alias("__t"), "job_title", *rest, "extracted_at"
    )
    picked = staged.groupBy("job_key").agg(F.min(order).alias("__p"))
    return picked.select("job_key", *[F.col(f"__p.{c}").alias(c) for c in STAGED_COLUMNS if c != "job_key"]).select(
        *STAGED_COLUMNS
    )


def stream_posting_fact(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: dt.date = REPORT_DAY,
    now: dt.datetime = REPORT_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold streamed raw sightings into the stored fact, replacing a key only
    with a newer sighting.

    The fact is a change log: the stored fact is version 0 and micro-batch
    ``b`` writes version ``b + 1`` with one row per key it replaces; the
    table is the newest version per key. A micro-batch picks, per key, the
    best of its own staged rows and the key's current replacement (if any),
    and writes it when it is newer than the key's stored rows. Replaying a
    batch rewrites the same version with the same rows.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_fact")
    log = ChangeLog(spark, f"{work}/fact", key="job_key")
    if not log.exists():
        base = sync_columns(read_table(spark, data_dir, FACT)).withColumn("__v", F.lit(0))
        log.write_versions(base, "__v")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        staged = stage_raw_postings(batch, as_of, now).persist()
        keys = staged.select("job_key").distinct()
        # Only the keys this micro-batch touches are read back from the log.
        current = log.current([*FACT_COLUMNS, ChangeLog.VERSION], up_to=batch_id, keys=keys).persist()
        stored_max = (
            current.where(F.col(ChangeLog.VERSION) == 0)
            .join(keys, "job_key", "left_semi")
            .groupBy("job_key")
            .agg(F.max("extracted_at").alias("__stored_max"))
        )
        replaced = current.where(F.col(ChangeLog.VERSION) > 0).join(keys, "job_key", "left_semi").select(*STAGED_COLUMNS)
        best = _best_staged(staged.unionByName(replaced))
        newer = best.join(stored_max, "job_key", "left").where(
            F.col("__stored_max").isNull() | (F.col("extracted_at") > F.col("__stored_max"))
        )
        rows = to_fact(enrich(newer.drop("__stored_max")), as_of).withColumn("__v", F.lit(version))
        log.write_versions(rows, "__v")
        current.unpersist()
        staged.unpersist()

    stream = stream_table(spark, data_dir, RAW_LOG, max_files_per_trigger)
    run_to_end(_start(stream, f"{work}/checkpoint", handle, mode="append"))
    return log.current(FACT_COLUMNS)


# Feed ingest -------------------------------------------------------------


# The stores of landed pages are split into this many buckets by paging series,
# so a micro-batch reads back only the buckets of the series it touched.
SERIES_BUCKETS = 64


def series_bucket(fetch_id: str = "fetch_id"):
    """The landed-store bucket of a paging series."""
    return F.pmod(F.xxhash64(fetch_id), F.lit(SERIES_BUCKETS))


class PageStore:
    """What a page stream has landed, which pages count, and the records taken from them.

    ``landed`` holds whole pages, ``status`` the same without bodies, ``changes``
    the pages that began or ceased to count with each micro-batch, ``raw_log`` and
    ``quarantine`` the accepted and rejected records of pages that began to count.
    Every write is a partition of its micro-batch and depends only on earlier
    ones, so a replayed batch replaces its own output. Nothing is deleted: records
    of pages that ceased to count are left out when the log is read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, batch_id: int, *by: str) -> None:
        (
            df.withColumn("ingest_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by, "ingest_batch")
            .parquet(f"{self.root}/{name}")
        )

    def read(self, name: str, buckets: list[int] | None = None, upto: int | None = None) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if upto is not None and upto < 0:  # before the first micro-batch
            return None
        if not any("=" in child for child in list_children(self.spark, path)):
            return None
        df = self.spark.read.parquet(path)
        if buckets is not None:
            df = df.where(F.col("series_bucket").isin(buckets))
        return df if upto is None else df.where(F.col("ingest_batch") <= upto)

    def counting(self, changes: DataFrame) -> DataFrame:
        """The copies that count after the given changes: pages added and not withdrawn since."""
        latest = changes.groupBy("fetch_id", "page").agg(F.max(F.struct("ingest_batch", "added", "added_batch", "copy")).alias("c"))
        return latest.where("c.added").select("fetch_id", "page", "c.added_batch", "c.copy")

    def records(self, name: str) -> DataFrame | None:
        """The records of ``raw_log`` or ``quarantine`` whose pages still count.

        The withdrawn pages are stored by themselves first. Spark then knows their
        size and, while they are few, joins them without shuffling the records.
        """
        rows = self.read(name)
        if rows is None:
            return None
        changes = self.read("changes")
        withdrawn = changes.where("withdrawn_batch is not null").select("fetch_id", "page", F.col("withdrawn_batch").alias("ingest_batch"))
        path = fresh_dir(self.spark, "withdrawn_pages")
        withdrawn.write.parquet(path)
        return rows.join(self.spark.read.schema(withdrawn.schema).parquet(path), ["fetch_id", "page", "ingest_batch"], "left_anti")


def _first_copies(store: PageStore, status: DataFrame, buckets: list[int], batch_id: int) -> DataFrame:
    """The copy that stands for each page: earliest fetched, then smallest body.

    Bodies are only read back for pages with different copies of the same time.
    """
    first = Window.partitionBy("fetch_id", "page")
    earliest = status.withColumn("__t", F.min("fetched_at").over(first)).where("fetched_at = __t").drop("__t").persist()
    ties = earliest.groupBy("fetch_id", "page").agg(F.min("copy").alias("a"), F.max("copy").alias("b")).where("a <> b").select("fetch_id", "page")
    if not ties.isEmpty():
        bodies = store.read("landed", buckets, batch_id).join(ties, ["fetch_id", "page"], "left_semi")
        least = bodies.groupBy("fetch_id", "page").agg(F.min(F.struct("fetched_at", "body", "source", "search_term", "copy"))["copy"].alias("__least"))
        earliest = earliest.join(least, ["fetch_id", "page"], "left").where("__least is null or __least = copy").drop("__least")
    columns = [c for c in status.columns if c not in ("fetch_id", "page")]
    picked = earliest.groupBy("fetch_id", "page").agg(F.min(F.struct("ingest_batch", *[c for c in columns if c != "ingest_batch"])).alias("p"))
    return picked.select("fetch_id", "page", "p.*")


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landed feed pages continuously into a raw log.

    Pages may land in any order and again. Each micro-batch decides anew which
    pages of the series it touched count, over all pages landed so far: it adds
    the records of pages that now count and withdraws those of pages that no
    longer do, because a page before them turned out bad or another copy
    stands for them. After all pages have landed the log equals a batch ingest.
    """
    use_utc(spark)
    work = work_dir or fresh_dir(spark, "stream_ingest")
    store = PageStore(spark, work)
    terms = read_table(spark, data_dir, SEARCH_TERMS)
    scheduled = terms.where(F.col("is_scheduled")).select("source", "search_term").distinct()

    def handle(pages: DataFrame, batch_id: int) -> None:
        copy = F.xxhash64(F.col("body").isNull(), "body", "fetched_at", "source", "search_term")
        flagged = feeds.page_status(pages.withColumns({"series_bucket": series_bucket(), "copy": copy}))
        pages = flagged.drop("failed", "bad_json", "empty").persist()
        # At most SERIES_BUCKETS values, so the list is bounded.
        buckets = [r[0] for r in pages.select("series_bucket").distinct().collect()]
        if buckets:
            store.write(pages.drop("bad"), "landed", batch_id, "series_bucket")
            store.write(pages.drop("body"), "status", batch_id, "series_bucket")
            _add_and_withdraw(store, pages, terms, scheduled, buckets, batch_id)
        pages.unpersist()

    stream = stream_table(spark, data_dir, FEED_PAGES, max_files_per_trigger)
    run_to_end(_start(stream, f"{work}/checkpoint", handle, mode="append"))
    log = store.records("raw_log")
    return spark.createDataFrame([], RAW_SCHEMA) if log is None else log.select(*RAW_COLUMNS)


def _landed_as(landed: DataFrame, new: DataFrame) -> DataFrame:
    """The landed pages that ``new`` names, each once.

    The partition columns in the join let Spark read only the batches that the
    pages landed with, and repeats are dropped by the columns of the join, so
    bodies are not shuffled again for that.
    """
    return landed.join(new, new.columns, "left_semi").dropDuplicates(new.columns)


def _add_and_withdraw(
    store: PageStore, pages: DataFrame, terms: DataFrame, scheduled: DataFrame, buckets: list[int], batch_id: int
) -> None:
    """Write which pages began or ceased to count with a micro-batch, and the records of those that began to.

    ``pages`` are the micro-batch's own pages; only earlier ones are read back.
    """
    series = pages.select("fetch_id").distinct()
    pages = pages.where("fetch_id is not null").withColumn("ingest_batch", F.lit(batch_id))
    status, earlier = pages.drop("body"), store.read("status", buckets, batch_id - 1)
    if earlier is not None:
        status = status.unionByName(earlier.join(series, "fetch_id", "left_semi"))
    kept = feeds.usable_pages(_first_copies(store, status, buckets, batch_id), terms)
    kept = kept.join(scheduled, ["source", "search_term"], "left_semi")
    kept = kept.select("fetch_id", "page", "copy", "series_bucket", F.col("ingest_batch").alias("landed_batch"))
    changes = store.read("changes", buckets, batch_id - 1)
    if changes is None:
        before = kept.limit(0).select("fetch_id", "page", F.lit(0).alias("added_batch"), "copy")
    else:
        before = store.counting(changes.join(series, "fetch_id", "left_semi"))
    before = before.withColumnRenamed("copy", "__copy")
    changed = kept.join(before, ["fetch_id", "page"], "full").where("not (copy <=> __copy)")
    changed = changed.select(
        "fetch_id", "page", "copy", "landed_batch", F.col("copy").isNotNull().alias("added"), F.lit(batch_id).alias("added_batch"),
        F.col("added_batch").alias("withdrawn_batch"), series_bucket().alias("series_bucket"),
    ).persist()
    store.write(changed.drop("landed_batch"), "changes", batch_id, "series_bucket")
    new = changed.where("added").select("fetch_id", "page", "copy", "series_bucket", F.col("landed_batch").alias("ingest_batch"))
    used = _landed_as(pages.drop("bad"), new)
    earlier = store.read("landed", buckets, batch_id - 1)
    if earlier is not None:
        used = used.unionByName(_landed_as(earlier, new))
    tagged = normalize_with_reasons(feeds.explode_records(used, keep_variant=True)).persist()
    store.write(run_batches(tagged.where("reason is null"), keep=("fetch_id", "page")), "raw_log", batch_id, "extraction_date")
    rejected = tagged.where("reason is not null").select("fetch_id", "page", "pos", "source", "record", "reason")
    store.write(rejected, "quarantine", batch_id)
    tagged.unpersist()
    changed.unpersist()


__all__ = [
    "stream_daily_sighting_counts",
    "stream_quality_monitor",
    "stream_first_sightings",
    "stream_listing_sessions",
    "stream_posting_fact",
    "stream_ingest_pages",
    "listing_sessions",
]
