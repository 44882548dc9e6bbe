"""Ranked search for the documents that share the weightiest terms with each query.

What a term adds to a document's score is its impact. Every document folds its
impacts into a sketch: each term is hashed to one of ``COORDINATES``, and a
coordinate keeps the greatest impact of its terms. Reading a query's terms off
the sketch gives an upper bound of the score, and one matrix product does so for
many queries and documents. Documents are then scored exactly in descending
order of their bounds, until no bound reaches the score of the last place.

Texts are read once per set of queries, to note which of the queries' terms
each document holds. Statistics and the search use these notes. A task keeps its
best documents per query while it runs, and Spark merges those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.word_hashes import hash_words, mix, text_slices
from jobtide.sources.tables import checkpoint_root, fresh_dir

TERM_BYTES = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
COORDINATES = 2048
# Queries that are searched for in one pass over the texts.
SET_QUERIES = 1000
SET_CHARS = 4_000_000
CHUNK = 512  # documents whose sketches are in memory at once
IMPACT = 1_000_000_000


def _query_sets(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries in sets of bounded size; the driver holds one partition of them at a time."""
    found, chars = [], 0
    for row in queries.toLocalIterator():
        found.append((row[0], row[1] or ""))
        chars += len(found[-1][1])
        if len(found) >= SET_QUERIES or chars >= SET_CHARS:
            yield found
            found, chars = [], 0
    if found:
        yield found


def _terms_held(vocabulary):
    """Task: (id, text) -> id, number of terms, the vocabulary's terms among them, how often each occurs."""

    def run(batches):
        known = vocabulary.value
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words, counts, _, _ = hash_words(batch.column(1)[a:b], TERM_BYTES)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words if len(known) else np.zeros(len(words), bool)
                text = np.repeat(np.arange(b - a), counts)[hit]
                pairs, times = np.unique(text * max(len(known), 1) + at[hit], return_counts=True)
                text, term = np.divmod(pairs, max(len(known), 1))
                ends = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (term, times)]
                out = pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(counts.astype(np.int64)), *lists], names=["id", "n", "terms", "times"])
                yield out.filter(pa.array(counts > 0))

    return run


def _term_documents(size: int):
    """Task: terms of documents -> term, number of documents that hold it."""

    def run(batches):
        n = np.zeros(size, np.int64)
        for batch in batches:
            n += np.bincount(np.asarray(batch.column(0).flatten()), minlength=size)
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], names=["term", "n"])

    return run


class _Best:
    """The ``k`` best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def floor(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search(shared, total_documents: int, total_terms: int, k: int):
    """Task: terms held by documents -> the ``k`` best documents of each query: query, id, score."""

    def run(batches):
        weights, queries = shared.value
        size = max(len(weights), 1)
        coordinate = (mix(np.arange(size, dtype=np.uint64) + np.uint64(1)) % np.uint64(COORDINATES)).astype(np.int64)
        lookup = np.zeros((COORDINATES, len(queries)))
        for q, (terms, times) in enumerate(queries):
            np.add.at(lookup[:, q], coordinate[terms], times)
        best = [_Best(k) for _ in queries]
        for batch in batches:
            ids, n = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for a in range(0, len(ids), CHUNK):
                terms, times = batch.column(2)[a : a + CHUNK], batch.column(3)[a : a + CHUNK]
                doc = np.repeat(np.arange(len(terms)), np.asarray(terms.value_lengths()))
                terms, times = np.asarray(terms.flatten()).astype(np.int64), np.asarray(times.flatten()).astype(np.int64)
                m = 100 - 75 + (75 * n[a : a + CHUNK] * total_documents) // total_terms
                impact = weights[terms] * ((IMPACT * times) // (1000 * times + 8 * m[doc]))
                sketch = np.zeros((len(m), COORDINATES))
                order = np.argsort(impact, kind="stable")  # of equal places the last value stays, which is the greatest
                sketch[doc[order], coordinate[terms[order]]] = impact[order]
                # Whole numbers below 2**53, so the sums are exact.
                bounds = sketch @ lookup
                places = doc * size + terms  # ascending
                reach = bounds >= np.array([b.floor() for b in best])
                for q in np.flatnonzero(reach.any(axis=0)):
                    wanted, repeats = queries[q]
                    candidates = np.flatnonzero(reach[:, q])
                    candidates = candidates[np.argsort(-bounds[candidates, q], kind="stable")]
                    step, at = k, 0
                    while at < len(candidates) and bounds[candidates[at], q] >= best[q].floor():
                        some = candidates[at : at + step]
                        place = some[:, None] * size + wanted
                        found = np.minimum(np.searchsorted(places, place), len(places) - 1)
                        scores = np.where(places[found] == place, impact[found], 0) @ repeats
                        good = scores >= best[q].floor()
                        best[q].add(scores[good], ids[a + some[good]])
                        at, step = at + step, 4 * step
        rows = [(q, i, s) for q, b in enumerate(best) for s, i in zip(b.scores.tolist(), b.ids.tolist(), strict=True)]
        columns = [pa.array([r[c] for r in rows], pa.int64()) for c in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    return run


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best rows of ``docs`` (id, text) for every row of ``queries`` (query_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z lowered. A
    term that occurs ``tf`` times in a document counts the more the rarer it is
    among documents and the shorter the document is; a term repeated in the query
    counts as often. All arithmetic is in whole numbers but for the logarithm
    in a term's weight. Equal scores rank by ascending id; documents without a
    term of the query don't rank. Null texts have no terms, rows of ``docs``
    without an id are left out, and rows of ``queries`` are each searched for,
    equal ones too.
    """
    checkpoint_root(spark)
    texts = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("id is not null")
    kind = queries.schema[0].dataType.simpleString()
    out = None
    for some in _query_sets(queries.select("query_id", F.col("text").cast("string"))):
        words, counts, _, _ = hash_words(pa.array([t for _, t in some], pa.large_string()), TERM_BYTES)
        vocabulary, term = np.unique(words, return_inverse=True)
        wanted = [np.unique(t, return_counts=True) for t in np.split(term, np.cumsum(counts)[:-1])]
        path = fresh_dir(spark, "terms-held")
        shared = spark.sparkContext.broadcast(vocabulary)
        texts.mapInArrow(_terms_held(shared), "id long, n long, terms array<int>, times array<int>").write.parquet(path)
        held = spark.read.parquet(path)
        n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        partial = held.select("terms").mapInArrow(_term_documents(len(vocabulary)), "term long, n long")
        for row in partial.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
            holding[row["term"]] = row["n"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        best = held.mapInArrow(_search(spark.sparkContext.broadcast((weights, wanted)), n_docs, n_terms, k), "query long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(some)], f"query long, query_id {kind}")
        found = ranked.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], f"query_id {kind}, rank int, id long, score long")


def benchmark_search(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    found = search(spark, documents.select(F.col("doc_id").alias("id"), "text"), benchmark.select(F.col("item_id").alias("query_id"), "text"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
