"""What each search term of the feeds brings in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.sources import feeds
from jobtide.sources.normalize import normalize_with_reasons


def search_term_yield(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Per feed and search term: series, used pages, records, postings, and postings that no other term found.

    Records are first counted per term and posting. Each posting then lists its
    terms, which are few, so no posting is compared with another. Records
    without an id count as records only. A used page always has a first record,
    which stands for the page, so one pass counts pages and records.
    """
    by = ["source", "search_term"]
    used = feeds.select_fetched_pages(pages, terms)
    records = normalize_with_reasons(feeds.explode_records(used, keep_variant=True), keep=("search_term",))
    first = F.col("pos") == feeds.first_position(F.col("source"))
    found = records.groupBy(*by, "source_id").agg(F.count_if(first).alias("pages"), F.count_if(F.col("reason").isNull()).alias("n"))
    found = found.groupBy("source", "source_id").agg(F.collect_list(F.struct("search_term", "pages", "n")).alias("terms"))
    alone = F.expr("size(filter(terms, t -> t.n > 0)) = 1").alias("alone")
    found = found.select("source", (F.col("source_id") != "None").alias("named"), alone, F.inline("terms"))
    found = found.groupBy(*by).agg(
        F.sum("pages").alias("kept_pages"),
        F.sum("n").alias("records"),
        F.count_if(F.expr("named and n > 0")).alias("postings"),
        F.count_if(F.expr("named and n > 0 and alone")).alias("exclusive_postings"),
    )
    series = pages.groupBy(*by).agg(F.count_distinct("fetch_id").alias("series"))
    return series.join(found, by, "left").fillna(0).select(*by, "series", "kept_pages", "records", "postings", "exclusive_postings")
