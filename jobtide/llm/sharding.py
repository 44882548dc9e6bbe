"""Deal documents into shards of near equal size.

Sharding is vector bin packing: bytes, tokens and rows are balanced together,
and each item goes to the shard whose residual capacity has the largest dot
product with it. Items are made so that their number is bounded however many
documents there are: a few hundred cells per shard that gather small groups of
equal texts by their hash, and the large groups themselves. A group larger than
a shard's fair share is dealt out in parts; all others stay together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.sources.tables import fresh_dir

CELLS_PER_SHARD = 400
ROW_BYTES = 16


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every item; ``items`` has one row per item and one column per quantity to balance.

    Items are placed from the largest to the smallest.
    """
    share = items / np.maximum(items.sum(axis=0), 1)
    residual = np.full((shards, items.shape[1]), 1.0 / shards)
    out = np.zeros(len(items), dtype=np.int32)
    for i in np.lexsort((np.arange(len(items)), -share.sum(axis=1), -share[:, 0])):
        best = int(np.argmax(residual @ share[i]))
        out[i] = best
        residual[best] -= share[i]
    return out


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``docs`` (any columns besides ``id`` and ``text``) as (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus a fixed cost per row; a null text
    has no bytes. ``slot`` numbers a shard's rows from 0 without gaps. An
    empty table gives an empty result.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    path = fresh_dir(spark, "shard-sizes")
    docs.select(
        "id",
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        (F.length(content) - F.length(F.replace(content, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("copy"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    cells = shards * CELLS_PER_SHARD
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # At most ``cells`` groups can be this large, and their parts are at most twice as many.
    least = max(total // cells, 1)
    large = (
        rows.groupBy("copy").agg(F.sum("size").alias("group_size"))
        .where(F.col("group_size") >= least)
        .select("copy", F.when(F.col("group_size") > total // shards, F.ceil(F.col("group_size") / (4 * least))).otherwise(1).alias("parts"))
    )
    placed = rows.join(F.broadcast(large), "copy", "left").withColumn(
        "item",
        F.when(F.col("parts").isNull(), F.struct(F.pmod("copy", F.lit(cells)).alias("key"), F.lit(-1).cast("long").alias("part")))
        .otherwise(F.struct(F.col("copy").alias("key"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))),
    )
    items = placed.groupBy("item").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")).orderBy("item").collect()
    vectors = np.array([(r["size"], r["tokens"], r["n"]) for r in items], dtype=float).reshape(-1, 3)
    shard_of, filled, plan = pack(vectors, shards), [0] * shards, []
    for r, shard in zip(items, shard_of.tolist(), strict=True):
        plan.append((r["item"]["key"], r["item"]["part"], shard, filled[shard]))
        filled[shard] += r["n"]
    plan_df = spark.createDataFrame(plan, "key long, part long, shard int, first long").select(F.struct("key", "part").alias("item"), "shard", "first")
    within = Window.partitionBy("item").orderBy("id", "text_crc32")
    return placed.join(F.broadcast(plan_df), "item").select(
        "id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot")
    )


def document_shards(spark: SparkSession, documents: DataFrame, shards: int = 40) -> DataFrame:
    """Every document with its shard and its place there; shards have near equal bytes."""
    out = assign_shards(spark, documents.select(F.col("doc_id").alias("id"), "text"), shards)
    return out.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
