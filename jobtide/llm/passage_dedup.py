"""Remove lines and passages that an earlier document already holds.

Texts are cut into lines, and into the sentences within them. A copied passage
may also begin and end inside a sentence, so runs of ``RUN_WORDS`` words are
taken too, at places that the words themselves decide: of every ``NEAR`` runs
that begin one word after another, the one with the least hash. Copies thus
share runs wherever they stand.

All parts are compared by the hash of their words, without regard to case and
white space. Those with the same hash form one group over the whole table; its
first occurrence stays. Of the others, whole lines and runs are removed, and
sentences inside lines that otherwise differ where enough copied words stand in
a row. What was removed is returned as positions in the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.word_hashes import hash_words, run_hashes, text_slices
from jobtide.sources.tables import fresh_dir

UNIT_WORDS = 4  # shorter lines and sentences are common by chance; the sentences follow their neighbours
RUN_WORDS = 20  # copied words in a row that make a passage within lines
NEAR = 8  # of so many runs of words in a row, one is compared at least


def _words(texts: pa.Array):
    """Words of all texts in a row: text, hash, first and last byte, and which of them begin a sentence and a line."""
    words, counts, start, stop = hash_words(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    sentence, line = np.ones((2, len(words)), bool)
    if len(words):
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(raw), np.uint8)
        base = np.concatenate([[0], np.cumsum([len(t) for t in raw])])[text]
        ends_sentence = np.isin(data[base + stop - 1], np.frombuffer(b".!?", np.uint8))
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        line[1:] = (lines[(base + start)[1:]] > lines[(base + stop)[:-1]]) | (text[1:] != text[:-1])
        sentence[1:] = ends_sentence[:-1] | line[1:]
    return text, words, start, stop, sentence, line


def _parts(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of the parts that begin at the marked words."""
    first = np.flatnonzero(begins)
    return first, np.diff(np.append(first, len(begins)))


def _chosen_runs(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """First words of the runs to compare. The choice depends on the words of the same text only."""
    first = np.arange(max(len(words) - RUN_WORDS + 1, 0))
    first = first[text[first] == text[first + RUN_WORDS - 1]]
    if not len(first):
        return first
    # Runs over two texts never win; there are more of them between two texts than NEAR.
    hashes = np.full(len(words) + 2 * NEAR, 2**64 - 1, np.uint64)
    hashes[first + NEAR] = run_hashes(words, first, np.full(len(first), RUN_WORDS))
    least = np.arange(len(hashes) - NEAR + 1)
    best = hashes[least]
    for k in range(1, NEAR):
        other = hashes[k : k + len(best)]
        least = np.where(other < best, np.arange(k, k + len(best)), least)
        best = np.minimum(best, other)
    chosen = np.zeros(len(hashes), bool)
    chosen[least[best < 2**64 - 1]] = True
    return np.flatnonzero(chosen) - NEAR


def _hashed(batches):
    """Task: (id, text) -> id, first word, number of words, hash, for all parts that are compared."""
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            text, words, _, _, sentence, line = _words(batch.column(1)[a:b])
            sentences, lines = _parts(sentence), _parts(line)
            several = np.diff(np.append(np.searchsorted(sentences[0], lines[0]), len(sentences[0]))) > 1
            first, n = (np.concatenate([s, x[several]]) for s, x in zip(sentences, lines, strict=True))
            runs = _chosen_runs(text, words)
            first = np.concatenate([first[n >= UNIT_WORDS], runs])
            n = np.concatenate([n[n >= UNIT_WORDS], np.full(len(runs), RUN_WORDS)])
            ids = batch.column(0)[a:b].take(pa.array(text[first]))
            at = first - np.searchsorted(text, text[first])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(run_hashes(words, first, n).view(np.int64))],
                names=["id", "at", "n", "hash"],
            )


def _runs(marked: np.ndarray) -> np.ndarray:
    """First and last word (exclusive) of every run of marked words."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).reshape(-1, 2)


def _removed(copied: np.ndarray, sentence: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Runs of words to remove: copied lines, and passages with enough copied words; short sentences go with their neighbours."""
    first, n = _parts(line)
    gone = np.repeat(np.logical_and.reduceat(copied, first) & (n >= UNIT_WORDS), n)
    _, n = _parts(sentence)
    for a, b in _runs(copied | np.repeat(n < UNIT_WORDS, n)):
        own = np.flatnonzero(copied[a:b])
        if len(own) >= RUN_WORDS:
            gone[a + own[0] : a + own[-1] + 1] = True
    return _runs(gone)


def _cut(batches):
    """Task: (id, text, copied parts) -> id, text without copied lines and passages, what was removed."""
    for batch in batches:
        ids, texts, removed = batch.column(0), [], []
        copies = batch.column(2)
        for row, text in enumerate(batch.column(1)):
            text, spans = text.as_py(), []
            if copies[row].is_valid:
                _, words, start, stop, sentence, line = _words(pa.array([text], pa.string()))
                at, n = (copies[row].values.field(k).to_numpy() for k in ("at", "n"))
                edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + n, minlength=len(words) + 1)
                raw, kept, done = text.encode(), [], 0
                chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
                for first, last in _removed(np.cumsum(edges)[:-1] > 0, sentence, line):
                    a, b = int(start[first]), int(stop[last - 1])
                    spans.append({"start": int(chars[a]), "stop": int(chars[b])})
                    kept.append(raw[done:a])
                    done = b
                text = b"".join([*kept, raw[done:]]).decode()
            texts.append(text)
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            names=["id", "text", "removed"],
        )


def remove_copied_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as (id, text, removed): texts without copied lines and passages.

    A line of ``UNIT_WORDS`` or more words is removed if all of it stands
    earlier; within other lines, copied sentences are removed where they add up
    to ``RUN_WORDS`` words in a row. Of a copied passage of ``RUN_WORDS + NEAR - 1``
    or more words that begins or ends inside a sentence, fewer than ``NEAR`` words
    stay at either end. ``removed`` lists the positions (code points, end exclusive) of what was
    taken out of the original text. The occurrence with the smallest id, then
    the first in its text, stays. A null text counts as empty. ``id`` must be
    unique and not null.
    """
    texts = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    path = fresh_dir(spark, "text-units")
    texts.mapInArrow(_hashed, "id long, at int, n int, hash long").write.parquet(path)
    # Dealt out once for both uses; that needs the same columns and filters in each.
    units = spark.read.parquet(path).where("id is not null and hash is not null").repartition("hash")
    firsts = (
        units.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("id", "at", "n")).alias("first")).where("times > 1").select("hash", "first")
    )
    # A part that overlaps the first occurrence is a copy only from that one's end on.
    end = F.col("at") + F.col("n")
    at = F.when(F.col("id") == F.col("first.id"), F.greatest("at", F.col("first.at") + F.col("first.n"))).otherwise(F.col("at"))
    copies = (
        units.join(firsts, "hash").where(F.struct("id", "at", "n") != F.col("first"))
        .groupBy("id").agg(F.collect_list(F.struct(at.alias("at"), (end - at).alias("n"))).alias("copied"))
    )
    return texts.join(copies, "id", "left").select("id", "text", "copied").mapInArrow(
        _cut, "id long, text string, removed array<struct<start:long,stop:long>>"
    )


def document_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document: the passages removed as copies, and the size and checksum of the text that stays."""
    out = remove_copied_passages(spark, documents.select(F.col("doc_id").alias("id"), "text"))
    return out.select(
        F.col("id").alias("doc_id"),
        F.size("removed").cast("long").alias("n_removed"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["start"]).alias("removed_chars"),
        "removed",
        F.length("text").cast("long").alias("kept_chars"),
        F.crc32(F.col("text").cast("binary")).alias("kept_crc32"),
    )
