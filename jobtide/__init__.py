"""jobtide: a Spark-native analytics pipeline for job postings.

Landed feed pages are normalised into an append-only raw log, staged,
deduplicated, enriched into a posting fact table and rolled up into marts,
quality reports, salary estimates and dashboard queries. Every step is a
DataFrame transformation; the modules group them by role:

- ``functions``: Column expressions (text cleaning, rules, salary maths).
- ``sources``: table loading, feed parsing and normalisation, sinks and
  versioned table storage.
- ``operators``: DataFrame -> DataFrame steps (staging, dedup, fact, marts,
  checks, analytics, model).
- ``plans``: runnable jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the recurring loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
