"""Find benchmark items inside training documents.

The benchmark is indexed for BM25, and every passage of every document is a
query. An item that is longer than half a passage is indexed as overlapping
parts, since no passage may hold enough of the whole. Parts are grouped into
blocks, and each term knows its largest score in the index and in each block. A
passage is scored against a part only if these bounds say that the part could
reach the threshold (block-max WAND). Items of which a part is retrieved this
way are then confirmed as a whole: enough of the question's and of the answer's
word sequences must stand in and around the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.word_hashes import hash_words, shingles, text_slices

STEP_WORDS = 64  # a passage has two steps, and the next one starts one step later
BLOCK = 16  # parts of items
PART_CHARS = 16_000_000  # of benchmark text that one index holds
K1, B = 1.2, 0.75
RETRIEVE = 0.6  # share of a part's own score that a passage must reach
GRAM = 5
OVERLAP = 0.5


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words, counts, _, _ = hash_words(pa.array(texts, pa.string()))
    return np.split(words, np.cumsum(counts)[:-1]) if texts else []


def _grams(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Width and hashes of the word sequences of a question or answer; a shorter one is one sequence."""
    width = max(min(GRAM, len(words)), 1)
    return width, np.unique(shingles(words, np.array([len(words)]), width)[0])


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """An item's words as parts of at most a step, each starting half a step after the one before."""
    starts = [*range(0, len(words) - STEP_WORDS, STEP_WORDS // 2), max(len(words) - STEP_WORDS, 0)]
    return [words[a : a + STEP_WORDS] for a in starts]


@dataclass
class Index:
    """BM25 scores of the parts of ``items`` (id, question, answer), as shares of each part's own full score."""

    ids: list
    grams: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    words: list[int]
    item: list[int]  # of each part: place in the three lists above
    terms: np.ndarray
    scores: list[tuple[np.ndarray, np.ndarray]]  # per block: rows of its terms in ``terms``, scores by part
    top: np.ndarray  # largest score of each term
    block_top: np.ndarray  # the same within each block

    @classmethod
    def build(cls, items: list[tuple]) -> Index | None:
        questions, answers = _hashes([i[1] or "" for i in items]), _hashes([i[2] or "" for i in items])
        texts = [np.concatenate([q, a]) for q, a in zip(questions, answers, strict=True)]
        full = [i for i, t in enumerate(texts) if len(t)]
        if not full:
            return None
        sizes = [len(texts[i]) for i in full]
        item, texts = zip(*((k, part) for k, i in enumerate(full) for part in _parts(texts[i])), strict=True)
        terms, n_items = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
        idf = np.log1p((len(texts) - n_items + 0.5) / (n_items + 0.5))
        mean = np.mean([len(t) for t in texts])
        scores, block_top = [], []
        for a in range(0, len(texts), BLOCK):
            block = texts[a : a + BLOCK]
            rows = np.searchsorted(terms, np.unique(np.concatenate(block)))
            table = np.zeros((len(rows), len(block)), np.float32)
            for k, text in enumerate(block):
                own, tf = np.unique(text, return_counts=True)
                at = np.searchsorted(terms, own)
                score = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(text) / mean))
                table[np.searchsorted(rows, at), k] = score / score.sum()
            scores.append((rows, table))
            best = np.zeros(len(terms), np.float32)
            best[rows] = table.max(axis=1)
            block_top.append(best)
        block_top = np.stack(block_top, axis=1)
        grams = [(_grams(questions[i]), _grams(answers[i])) for i in full]
        return cls([items[i][0] for i in full], grams, sizes, list(item), terms, scores, block_top.max(axis=1), block_top)

    def retrieve(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, first word of the passage, part) for every passage and part that reach the threshold."""
        if not len(words):
            return
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        steps = np.maximum(-(-counts // STEP_WORDS), 1)
        first_step = np.cumsum(steps) - steps
        text = np.repeat(np.arange(len(counts)), counts)[known]
        step = first_step[text] + (known - (np.cumsum(counts) - counts)[text]) // STEP_WORDS
        # Each step belongs to the passage it starts and to the one before it in the same text.
        before = step > first_step[text]
        key = np.concatenate([step, step[before] - 1]) * len(self.terms) + np.concatenate([at[known], at[known][before]])
        passage, term = np.divmod(np.unique(key), len(self.terms))
        if not len(passage):
            return
        bound = np.bincount(passage, self.top[term])
        live = bound[passage] >= RETRIEVE - 1e-4
        passage, term = passage[live], term[live]
        if not len(passage):
            return
        starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        ends = np.append(starts[1:], len(passage))
        chunk = max(1, 20_000_000 // self.block_top.shape[1] // 128)
        for a in range(0, len(starts), chunk):
            s, e = starts[a : a + chunk], ends[a : a + chunk]
            blocks = np.add.reduceat(self.block_top[term[s[0] : e[-1]]], s - s[0], axis=0)
            for p, block in zip(*np.nonzero(blocks >= RETRIEVE - 1e-4), strict=True):
                rows, table = self.scores[block]
                own = term[s[p] : e[p]]
                spot = np.minimum(np.searchsorted(rows, own), len(rows) - 1)
                score = table[spot[rows[spot] == own]].sum(axis=0)
                for k in np.flatnonzero(score >= RETRIEVE - 1e-4).tolist():
                    where = int(passage[s[p]])
                    doc = int(np.searchsorted(first_step, where, "right")) - 1
                    yield doc, (where - int(first_step[doc])) * STEP_WORDS, int(block) * BLOCK + k

    def find(self, texts: pa.Array) -> Iterator[tuple[int, object, float, float]]:
        """(text, item id, question overlap, answer overlap) for every confirmed item, once per text."""
        for a, b in text_slices(texts):
            words, counts, _, _ = hash_words(texts[a:b])
            ends = np.cumsum(counts)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for doc, at, item in dict.fromkeys((doc, at, self.item[part]) for doc, at, part in self.retrieve(words, counts)):
                if found.get((doc, item)) == (1.0, 1.0):
                    continue
                first, last = int(ends[doc] - counts[doc]), int(ends[doc])
                # An item may reach over the passage's edges.
                near = words[max(first + at - self.words[item], first) : min(first + at + 2 * STEP_WORDS + self.words[item], last)]
                share = tuple(self._share(near, g) for g in self.grams[item])
                if self._holds(share, self.grams[item]):
                    found[doc, item] = max(found.get((doc, item), (0.0, 0.0)), share)
            for (doc, item), share in sorted(found.items()):
                yield a + doc, self.ids[item], *share

    @staticmethod
    def _share(words: np.ndarray, part: tuple[int, np.ndarray]) -> float:
        width, grams = part
        if not len(grams):
            return 1.0
        present = np.isin(grams, shingles(words, np.array([len(words)]), width)[0])
        return float(present.mean())

    @staticmethod
    def _holds(share: tuple[float, float], parts: tuple) -> bool:
        """Both parts overlap enough; a short answer may differ where nearly the whole item is there."""
        sizes = [len(grams) for _, grams in parts]
        whole = (share[0] * sizes[0] + share[1] * sizes[1]) / max(sum(sizes), 1)
        return min(share) >= OVERLAP or whole >= 0.7


def _indexes(spark: SparkSession, items: DataFrame, question: Column, answer: Column) -> list:
    """Broadcast indexes that hold all items, each over a bounded amount of text."""
    rows = items.where(F.col("item_id").isNotNull()).select("item_id", question.alias("q"), answer.alias("a")).toLocalIterator()
    out, part, size = [], [], 0
    for row in rows:
        part.append(tuple(row))
        size += len(row["q"] or "") + len(row["a"] or "")
        if size > PART_CHARS:
            out.append(Index.build(part))
            part, size = [], 0
    out.append(Index.build(part) if part else None)
    return [spark.sparkContext.broadcast(i) for i in out if i is not None]


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Split an item's text before its last sentence, which is taken as the answer."""
    content = F.coalesce(text.cast("string"), F.lit(""))
    answer = F.regexp_extract(content, r"(?s)(?<=[.!?]\s)([^.!?]++[.!?]*+\s*+)$", 1)
    return F.substring(content, F.lit(1), F.length(content) - F.length(answer)), answer


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for every benchmark item found in a document.

    ``docs``: doc_id and text; ``items``: item_id and text. Null and empty texts hold and match nothing.
    """
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    out = spark.createDataFrame([], schema)
    for index in _indexes(spark, items, *question_and_answer(F.col("text"))):

        def search(batches, index=index):
            for batch in batches:
                rows = [(batch.column(0)[doc].as_py(), *rest) for doc, *rest in index.value.find(batch.column(1))]
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "question_overlap", "answer_overlap"])

        out = out.unionByName(texts.mapInArrow(search, schema))
    return out


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item. Documents stay where they are; nothing is shuffled."""
    for index in _indexes(spark, items, *question_and_answer(F.col("text"))):

        def clean(batches, index=index):
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text)).cast(pa.string()).fill_null("")
                keep = np.ones(batch.num_rows, bool)
                keep[[doc for doc, *_ in index.value.find(texts)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
