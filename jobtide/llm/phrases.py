"""Find each language's strongest fixed phrases of two and three words.

A phrase grows from its first words, best first. All words are counted, then all
pairs of words that are frequent enough themselves. Three-word phrases are only
counted where they can matter. A pair's count bounds what a phrase that begins
or ends with it can score, so each language has a floor: pairs that score less,
and phrases whose bounds are lower, stay closed. Once enough phrases survive at
or above the floor, nothing that is still closed can enter the ranking. Otherwise
the language's floor is lowered and more phrases open, down to all of them.

Tasks know open pairs from tables of bits under the pairs' hashes. The tables have
a fixed size; two pairs that share a bit only add some counting.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.word_hashes import STEP, hash_words, mix, text_buffer, text_slices
from jobtide.sources.tables import checkpoint_root, fresh_dir

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
PHRASE_WORD_BYTES = ~PIECE_ENDS & ~np.isin(np.arange(256), [0x20, 0x09])
TABLE_BITS = 26  # a table has 2**TABLE_BITS bits
FULL_SCORE = 1_000_000
PARTS = 64  # in which a language's phrases are ranked before the best of each part meet


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _slices(batches):
    """For bounded parts of (lang, text) rows: the rows' languages and texts, and each word's key, row, first and last byte."""
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            texts, langs = batch.column(1)[a:b], batch.column(0)[a:b].dictionary_encode()
            words, counts, start, stop = hash_words(texts, PHRASE_WORD_BYTES)
            codes = np.array([_language_code(x) for x in langs.dictionary.to_pylist()], np.uint64)
            row = np.repeat(np.arange(b - a), counts)
            yield langs, texts, mix(words + codes[np.asarray(langs.indices)[row]]), row, start, stop


def _words(batches):
    """Task: (lang, text) -> lang, key, word, number of times."""
    for langs, texts, keys, row, start, stop in _slices(batches):
        if len(keys):
            raw, bounds = text_buffer(texts)
            low = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw).tobytes()
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            at = bounds[row[first]]
            words = [low[a:b].decode() for a, b in zip((at + start[first]).tolist(), (at + stop[first]).tolist(), strict=True)]
            lang = langs.take(pa.array(row[first])).dictionary_decode()
            yield pa.RecordBatch.from_arrays([lang, pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(n)], names=["lang", "key", "word", "n"])


def _in_one_piece(texts: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For every word but the last: whether the next one follows in the same piece of the same text."""
    raw, bounds = text_buffer(texts)
    ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[raw])])
    return (row[1:] == row[:-1]) & (ends[bounds[row[1:]] + start[1:]] == ends[bounds[row[:-1]] + stop[:-1]])


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * STEP + second)


def _pairs(frequent):
    """Task: (lang, text) -> pairs of frequent words: key of the pair, keys of both words, number of times."""

    def run(batches):
        for _, texts, keys, row, start, stop in _slices(batches):
            if len(keys) > 1:
                often = _marked(frequent.value, keys)
                at = np.flatnonzero(_in_one_piece(texts, row, start, stop) & often[1:] & often[:-1])
                pair, first, n = np.unique(pair_keys(keys[at], keys[at + 1]), return_index=True, return_counts=True)
                columns = [pair, keys[at][first], keys[at + 1][first]]
                yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)], names=["pair", "w1", "w2", "n"])

    return run


def _triples(tables):
    """Task: (lang, text) -> open phrases of three words: keys of the three words and of both pairs, number of times."""

    def run(batches):
        good, begins, ends = tables.value
        for _, texts, keys, row, start, stop in _slices(batches):
            if len(keys) > 2:
                near = _in_one_piece(texts, row, start, stop)
                at = np.flatnonzero(near[1:] & near[:-1])
                pairs = pair_keys(keys[:-1], keys[1:])
                left, right = pairs[at], pairs[at + 1]
                open_ = _marked(good, left) | _marked(good, right) | (_marked(begins, left) & _marked(ends, right))
                at, left, right = at[open_], left[open_], right[open_]
                _, first, n = np.unique(pair_keys(left, right), return_index=True, return_counts=True)
                columns = [keys[at], keys[at + 1], keys[at + 2], left, right]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[first].view(np.int64)) for c in columns), pa.array(n)], names=["w1", "w2", "w3", "left", "right", "n"])

    return run


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table with the bit of every key set; ``keys`` has one column."""
    place = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - TABLE_BITS)
    cells = keys.select(F.shiftright(place, 6).alias("cell"), (place.bitwiseAND(F.lit(63))).cast("int").alias("bit"))
    cells = cells.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def _score(a: str, left: str, right: str) -> Column:
    """How often the parts stand together, against each part alone: a * a / (left * right), in millionths, rounded down."""
    big = lambda c: f"cast({c} as decimal(15,0))"
    return F.expr(f"{big(a)} * {big(a)} * {FULL_SCORE} div ({big(left)} * {big(right)})").cast("long")


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _floors(scored: DataFrame, rank: int) -> DataFrame:
    """(lang, floor): a score that about ``rank`` phrases of the language reach; 0 if it has fewer."""
    step = FULL_SCORE // 1000
    steps = scored.groupBy("lang", F.floor(F.col("score") / step).alias("step")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    steps = steps.withColumn("above", above)
    return steps.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= rank, F.col("step") * step)), F.lit(0)).cast("long").alias("floor"))


def phrases(spark: SparkSession, docs: DataFrame, top: int = 2000, least: int = 10) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language in ``docs`` (lang, text).

    A phrase is two or three words in a row without a punctuation mark or line
    end between them, A-Z lowered, that occur ``least`` times or more (``a``).
    Its weakest cut into a first part (``l`` times) and a rest (``r`` times)
    gives its score. Pairs that mostly occur inside one longer phrase are left out.
    ``n`` is the number of the language's words. Equal scores rank by ``a``, then
    by the phrase's bytes. A null language is ``und``, a null text is empty.
    """
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast
    words = texts.mapInArrow(_words, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
    words = _stored(spark, words, "words")
    often = words.where(F.col("n") >= least)

    counted = texts.mapInArrow(_pairs(shared(_bit_table(often.select("key")))), "pair long, w1 long, w2 long, n long")
    counted = counted.groupBy("pair", "w1", "w2").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    side = lambda k, n: often.select(F.col("key").alias(k), F.col("n").alias(n))
    pairs = counted.join(often.select("lang", F.col("key").alias("w1"), F.col("n").alias("l")), "w1").join(side("w2", "r"), "w2")
    pairs = _stored(spark, pairs.withColumn("score", _score("a", "l", "r")), "word-pairs")

    rank, settled = 2 * top, None
    while True:
        floors = _floors(pairs, rank)
        if settled is not None:
            floors = floors.join(settled.select("lang"), "lang", "left_anti")
        floors = _stored(spark, floors, "score-floors")
        found = _stored(spark, _survivors(spark, texts, pairs, often, floors, least), "phrases")
        enough = found.groupBy("lang").agg(F.count("*").alias("found")).where(F.col("found") >= top)
        done = floors.join(enough, "lang", "left").where("floor = 0 or found is not null").select("lang")
        found = found.join(done, "lang", "left_semi")
        settled = found.unionByName(settled) if settled is not None else found
        if floors.count() == done.count():
            break
        rank *= 8
    return _ranked(settled, words, top)


def _survivors(spark: SparkSession, texts: DataFrame, pairs: DataFrame, often: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """All phrases that reach their language's floor and aren't part of a longer one."""
    near = pairs.join(F.broadcast(floors), "lang")
    reaches = lambda part: FULL_SCORE * F.col("a") >= F.col("floor") * F.col(part)
    tables = [near.where("score >= floor"), near.where(reaches("l")), near.where(reaches("r"))]
    tables = spark.sparkContext.broadcast([_bit_table(t.select("pair")) for t in tables])
    triples = texts.mapInArrow(_triples(tables), "w1 long, w2 long, w3 long, left long, right long, n long")
    triples = triples.groupBy("w1", "w2", "w3", "left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    triples = _stored(spark, triples, "word-triples")

    longer = triples.select(F.explode(F.array("left", "right")).alias("pair"), "a").groupBy("pair").agg(F.max("a").alias("longer"))
    two = near.where("score >= floor").join(longer, "pair", "left").where("longer is null or 100 * longer < 50 * a")
    part = lambda k, n: pairs.select(F.col("pair").alias(k), F.col("a").alias(n))
    word = lambda k, n: often.select("lang", F.col("key").alias(k), F.col("n").alias(n))
    three = triples.join(word("w1", "l1"), "w1").join(part("right", "r1"), "right").join(part("left", "l2"), "left").join(word("w3", "r2").drop("lang"), "w3")
    three = three.withColumns({"s1": _score("a", "l1", "r1"), "s2": _score("a", "l2", "r2")})
    first = F.col("s1") <= F.col("s2")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    three = three.select("lang", "w1", "w2", "w3", "a", pick("l1", "l2").alias("l"), pick("r1", "r2").alias("r"), pick("s1", "s2").alias("score"))
    three = three.join(F.broadcast(floors), "lang").where("score >= floor").drop("floor")
    return two.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score").unionByName(three)


def _ranked(found: DataFrame, words: DataFrame, top: int) -> DataFrame:
    for k in ("w1", "w2", "w3"):
        found = found.join(words.select(F.col("key").alias(k), F.col("word").alias(f"t{k}")), k, "left")
    named = found.select("lang", F.concat_ws(" ", "tw1", "tw2", "tw3").alias("phrase"), "a", "l", "r", "score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of a language are among the best of its parts, so that no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    named = named.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return named.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return phrases(spark, documents.select("lang", "text")).withColumn("rank", F.col("rank").cast("long"))
