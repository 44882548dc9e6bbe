"""Text reports and page health against plain-Python counts of the same tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import duckdb

from jobtide.plans import report_jobs


def _rows(path, sql):
    return duckdb.sql(sql.format(t=f"read_parquet('{path}')")).fetchall()


def test_title_word_counts(spark, sf001):
    titles = _rows(os.path.join(sf001, "posting_facts.parquet"), "SELECT job_title FROM {t}")
    counts = Counter()
    for (title,) in titles:
        counts.update({w.lower() for w in re.findall(r"[^\W_]+", title or "")})
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r["place"], r["word"], r["postings"]) for r in report_jobs.title_word_counts(spark, sf001).orderBy("place").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_company_name_variants(spark, sf001):
    companies = _rows(os.path.join(sf001, "raw_job_postings.parquet"), "SELECT company FROM {t} WHERE company IS NOT NULL")
    spellings, sightings = defaultdict(set), Counter()
    for (c,) in companies:
        norm = " ".join(c.split()).lower()
        spellings[norm].add(c)
        sightings[norm] += 1
    want = {n: (sorted(s), sightings[n]) for n, s in spellings.items() if len(s) >= 2}
    got = {r["norm"]: (r["spellings"], r["sightings"]) for r in report_jobs.company_name_variants(spark, sf001).collect()}
    assert got == want


def _records(source, body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if source in ("adzuna", "themuse"):
        recs = doc.get("results") if isinstance(doc, dict) else None
        return recs if isinstance(recs, list) else []
    if source == "remoteok":
        return doc[1:] if isinstance(doc, list) else []
    return []
