"""Near-duplicate descriptions by MinHash locality-sensitive hashing.

Descriptions become sets of lower-cased word tokens. Identical token sets
are collapsed first, so the hashing and candidate search run once per
distinct text. Each set gets ``bands * rows`` MinHash values computed with
array functions inside the row (no shuffle); sets that agree on all values
of some band become candidates, and every candidate pair is then scored
with its exact Jaccard similarity. With 16 bands of 8 rows a pair at
similarity 0.9 is found with probability above 0.999 and a pair at 0.85
with about 0.99.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import word_tokens

BANDS = 16
ROWS_PER_BAND = 8
MIN_TOKENS = 10
THRESHOLD = 0.85


def token_sets(fact: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Distinct (job_key, token set) with at least ``min_tokens`` distinct tokens."""
    toks = fact.select("job_key", F.array_sort(F.array_distinct(word_tokens(F.col("description_clean")))).alias("tokens"))
    return toks.where(F.size("tokens") >= min_tokens).distinct()


def minhash_signature(hashes_col: str, n: int):
    """Array of ``n`` MinHash values of an array of 64-bit token hashes.

    Hash function i re-hashes each token's 64-bit hash with seed i, which is
    much cheaper than hashing every token's text ``n`` times.
    """
    return F.expr(f"transform(sequence(0, {n - 1}), i -> array_min(transform({hashes_col}, h -> xxhash64(h, i))))")


def candidate_pairs(sets: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs (set_a < set_b) of distinct token sets sharing at least one band bucket."""
    hashed = sets.select("set_id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("h"))
    sig = hashed.select("set_id", minhash_signature("h", bands * rows).alias("sig"))
    buckets = sig.select(
        "set_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    a = buckets.select(F.col("set_id").alias("set_a"), "band", "bucket")
    b = buckets.select(F.col("set_id").alias("set_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()


def near_duplicate_pairs(fact: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of different job_keys whose descriptions are nearly the same text.

    jaccard is the exact similarity of the closest descriptions of the two
    keys; pairs below ``threshold`` are dropped. Candidate set pairs are
    scored once; key pairs are then formed by joining each side's members
    and ordering the two keys, so no pair list is built twice.
    """
    keyed = token_sets(fact)
    # One id per distinct token set; the digest is only an identifier.
    keyed = keyed.withColumn("set_id", F.sha2(F.concat_ws("\u0001", "tokens"), 256))
    sets = keyed.select("set_id", "tokens").dropDuplicates(["set_id"])
    members = keyed.select("set_id", "job_key").distinct()

    ta = sets.select(F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"))
    tb = sets.select(F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    similar = (
        candidate_pairs(sets)
        .join(ta, "set_a")
        .join(tb, "set_b")
        .select("set_a", "set_b", (inter / union).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    ka = members.select(F.col("set_id").alias("set_a"), F.col("job_key").alias("ka"))
    kb = members.select(F.col("set_id").alias("set_b"), F.col("job_key").alias("kb"))
    across = similar.join(ka, "set_a").join(kb, "set_b").where(F.col("ka") != F.col("kb"))
    across = across.select(
        F.least("ka", "kb").alias("job_key_a"), F.greatest("ka", "kb").alias("job_key_b"), "jaccard"
    )
    # Keys sharing one token set are identical texts: similarity 1.
    same = (
        ka.join(kb, F.col("set_a") == F.col("set_b"))
        .where(F.col("ka") < F.col("kb"))
        .select(F.col("ka").alias("job_key_a"), F.col("kb").alias("job_key_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same).groupBy("job_key_a", "job_key_b").agg(F.max("jaccard").alias("jaccard"))
