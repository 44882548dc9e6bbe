"""Remove byte strings that stand in more than one place, found by sorting suffixes down to a fixed depth.

Two places hold the same string of ``length`` bytes if their suffixes are equal
down to that depth, so suffixes need no further order. They are grouped by
radix passes, the most significant digit first. Digits are hashes of parts of
the string, and a suffix that is alone after a pass is dropped:

1. Neighbouring suffixes move together as one block of up to ``BLOCK``. Their
   first digit is what they all share, the core of the block. Most blocks of a
   corpus are alone with their core and end here.
2. The second digit is all that a block's suffixes cover. If all blocks of a core
   agree on it, so do their suffixes one by one.
3. Other blocks are split into single suffixes, one copy of each different block,
   and the last digit is the whole string.

Equal strings must fall into blocks in the same way, wherever they stand.
A block's place is therefore counted from an anchor inside the string: the
``GRAM`` bytes with the least hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.hot_groups import join_groups
from jobtide.llm.word_hashes import BYTE_CODES, STEP, STEP_BACK, mix, powers, text_buffer
from jobtide.sources.tables import checkpoint_root, fresh_dir

BLOCK = 64
GRAM = 32
PART = 2_000_000  # suffixes hashed at once


def _sizes(length: int) -> tuple[int, int]:
    """Bytes of an anchor and suffixes of a block; smaller for short strings."""
    return max(min(GRAM, length // 4), 1), max(min(BLOCK, length // 4), 1)


def _sums(raw: np.ndarray) -> np.ndarray:
    """Prefix sums, along the last axis, from which any part's hash follows."""
    out = np.zeros((*raw.shape[:-1], raw.shape[-1] + 1), np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(int(STEP), raw.shape[-1]), axis=-1, dtype=np.uint64, out=out[..., 1:])
    return out


def _anchors(sums: np.ndarray, back: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For every string of ``length`` bytes the place of its first gram with the least hash."""
    n, width = len(sums) - gram, length - gram + 1
    keys = mix((sums[gram:] - sums[:-gram]) * back[:n])
    keys = (keys >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    # The least of any ``width`` neighbours is the least of the end of one row and the start of the next.
    rows = np.concatenate([keys, np.full(-n % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    m = n - width + 1
    return (np.minimum(behind[:m], ahead[width - 1 : width - 1 + m]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _blocks(length: int):
    """Task: (id, text) -> blocks of suffixes: id, first place, number of suffixes, hashes of the core and of the whole."""
    gram, block = _sizes(length)

    def run(batches):
        for batch in batches:
            raw, bounds = text_buffer(batch.column(1))
            for at in range(0, len(raw) - length + 1, PART):
                part = raw[at : at + PART + length - 1]
                sums, back = _sums(part), powers(int(STEP_BACK), len(part) + 1)
                hashed = lambda start, n, sums=sums, back=back: mix((sums[start + n] - sums[start]) * back[start]).view(np.int64)
                anchor = _anchors(sums, back, length, gram)
                start = np.arange(len(anchor))
                text = np.searchsorted(bounds, start + at, "right") - 1
                inside = start + at + length <= bounds[text + 1]
                start, text, anchor = start[inside], text[inside], anchor[inside]
                if not len(start):
                    continue
                place = (anchor - start) // block
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(start)))
                core = hashed(anchor[first] - block * place[first], length - block + 1)
                whole = hashed(start[first], n + length - 1)
                owner = text[first]
                columns = [batch.column(0).take(pa.array(owner)), pa.array(start[first] + at - bounds[owner]), pa.array(n.astype(np.int32)), pa.array(core), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "suffixes", "core", "whole"])

    return run


def _single_suffixes(length: int):
    """Task: (text, blocks) -> every suffix of the blocks: core, whole, its number in the block, its hash, copies of the block."""
    _, block = _sizes(length)
    back = powers(int(STEP_BACK), block)

    def run(batches):
        for batch in batches:
            raw, bounds = text_buffer(batch.column(0))
            lists = batch.column(1)
            blocks = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            at, n, core, whole, copies = (np.asarray(blocks.field(k)) for k in ("at", "suffixes", "core", "whole", "copies"))
            for k in range(0, len(at), 4096):
                part = slice(k, k + 4096)
                place = (bounds[owner[part]] + at[part])[:, None] + np.arange(length + block - 1)
                sums = _sums(raw[np.minimum(place, len(raw) - 1)])
                hashes = mix((sums[:, length:] - sums[:, :block]) * back).view(np.int64)
                row, number = np.nonzero(np.arange(block) < n[part][:, None])
                columns = [core[part][row], whole[part][row], number.astype(np.int32), hashes[row, number], copies[part][row]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["core", "whole", "number", "suffix", "copies"])

    return run


def _cut(length: int):
    """Task: (id, text, repeated suffixes) -> id, number of bytes, removed ranges, the bytes that stay."""

    def run(batches):
        for batch in batches:
            raw, bounds = text_buffer(batch.column(1))
            ranges, kept = [], []
            for i, blocks in enumerate(batch.column(2).to_pylist()):
                text, removed = raw[bounds[i] : bounds[i + 1]], []
                if blocks:
                    at = np.array([b["at"] for b in blocks])
                    mask = np.array([b["repeated"] for b in blocks], np.int64).view(np.uint64)
                    row, number = np.nonzero((mask[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, at[row] + number, 1)
                    np.add.at(change, at[row] + number + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    removed, text = edges.reshape(-1, 2).tolist(), text[~gone]
                ranges.append([{"start": a, "stop": b} for a, b in removed])
                kept.append(text.tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [batch.column(0), pa.array(np.diff(bounds)), pa.array(ranges, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "removed", "kept"])

    return run


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def repeated_suffixes(spark: SparkSession, texts: DataFrame, length: int) -> DataFrame:
    """(id, at, repeated): for blocks of suffixes from byte ``at`` on, the bits of those whose first ``length`` bytes stand elsewhere too."""
    blocks = _stored(spark, texts.mapInArrow(_blocks(length), "id long, at long, suffixes int, core long, whole long"), "suffix-blocks")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    met = join_groups(blocks, _stored(spark, cores, "shared-cores"), ["core"], blocks.count())
    met = _stored(spark, met.select("id", "at", "suffixes", "core", "whole", (F.col("low") == F.col("high")).alias("equal")), "shared-blocks")
    total = met.count()

    mixed = met.where("not equal")
    kinds = mixed.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "at", "suffixes")).alias("one"))
    lists = kinds.groupBy(F.col("one.id").alias("id")).agg(F.collect_list(F.struct("one.at", "one.suffixes", "core", "whole", "copies")).alias("blocks"))
    singles = texts.join(lists, "id").select("text", "blocks").mapInArrow(_single_suffixes(length), "core long, whole long, number int, suffix long, copies long")
    singles = _stored(spark, singles, "single-suffixes")
    again = singles.groupBy("core", "suffix").agg(F.sum("copies").alias("n")).where("n > 1")
    again = join_groups(singles, _stored(spark, again, "repeated-suffixes"), ["core", "suffix"], singles.count())
    bits = again.groupBy("core", "whole").agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("repeated"), F.max("copies").alias("n"))
    parts = join_groups(mixed, _stored(spark, bits, "repeated-parts"), ["core", "whole"], total).select("id", "at", "repeated")

    every = F.when(F.col("suffixes") == 64, F.lit(-1).cast("long")).otherwise(F.expr("~shiftleft(-1L, suffixes)"))
    return met.where("equal").select("id", "at", every.alias("repeated")).unionByName(parts)


def remove_repeated(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """(id, n_bytes, removed, kept) for every row of ``docs`` (id, text).

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts at any other place, of the same text or another; all copies go, the
    first one too. ``removed`` lists the ranges, end exclusive, and ``kept`` is
    the rest in a row. It can begin or end inside a character, so it is binary.
    A null text is empty, shorter texts stay whole. ``id`` must be unique and
    not null.
    """
    checkpoint_root(spark)
    texts = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = repeated_suffixes(spark, texts, length).groupBy("id").agg(F.collect_list(F.struct("at", "repeated")).alias("blocks"))
    whole = texts.join(found, "id", "left").select("id", "text", "blocks")
    return whole.mapInArrow(_cut(length), "id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def document_repeated_bytes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them repeated strings cover, in how many runs, and a digest of the rest."""
    found = remove_repeated(spark, documents.select(F.col("doc_id").alias("id"), "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
