"""Derive raw log rows again from the feed payloads they were read from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.schemas import RAW_COLUMNS
from jobtide.sources.normalize import FEED_SPECS, normalize_with_reasons

# Everything a feed's rules decide; the time, the payload and the run stay as stored.
MAPPED = [c for c in RAW_COLUMNS if c not in ("source", "extracted_at", "raw_data", "extraction_date", "extraction_id")]


def replay_payloads(raw: DataFrame, specs=None) -> DataFrame:
    """One row per raw row, mapped anew from its payload by its feed's rules.

    ``status`` is ``replayed``, or ``rejected`` where the rules refuse the payload
    and ``unknown_source`` where no feed has that name; such rows keep their
    stored values. ``changed_columns`` names the columns whose value is new.
    """
    chosen = list(FEED_SPECS.values()) if specs is None else list(specs)
    known = F.coalesce(F.col("source").isin(*[s.source for s in chosen]), F.lit(False))
    stored = F.struct(*RAW_COLUMNS).alias("stored")
    no = F.lit(None)
    # Rows of all sources go through one pass, so the log is read once.
    records = raw.select(
        no.cast("long").alias("fetch_id"), no.cast("int").alias("page"), no.cast("int").alias("pos"), "source", F.col("raw_data").alias("record"),
        F.when(known, F.try_parse_json("raw_data")).alias("rec"), F.col("extracted_at").alias("fetched_at"), stored, known.alias("known"),
    ).withColumn("parsed", F.col("rec").isNotNull())
    mapped = normalize_with_reasons(records, chosen, keep=("stored", "known", "parsed"), other_sources=True)
    good = F.col("reason").isNull() & F.col("parsed")
    new = {c: F.when(good, F.col(c)).otherwise(F.col(f"stored.{c}")) for c in MAPPED}
    changed = F.array_sort(F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in MAPPED])))
    return mapped.select(
        *[new.get(c, F.col(f"stored.{c}")).alias(c) for c in RAW_COLUMNS],
        F.when(good, "replayed").when(F.col("known"), "rejected").otherwise("unknown_source").alias("status"),
        changed.alias("changed_columns"),
    )
