"""Find near-duplicate documents with MinHash signatures joined through an inverted index.

Every document has one signature coordinate per hash function: the least hash
of its word shingles. Two documents agree on a coordinate as often as their
shingle sets overlap, so near-duplicates agree on many. Documents are posted
under their coordinate-value pairs, and pairs that collide often enough are
confirmed on their full shingle sets.

Three things keep the lists short. Documents with equal sets are one class
from the start. Values nobody shares are dropped. And since a pair must agree
on at least ``MATCHES`` of the ``COORDINATES``, it also meets in the rarest
``COORDINATES - MATCHES + 1`` values of either document (the prefix), so more
frequent ones are skipped.

Lists of close copies are not expanded into all their pairs. Every list names
a typical member as its centre, and each document is compared with the centre
that agrees with it best. After two rounds with different centres, most copies
stand in one component. Documents of different components are then compared in
pairs where their list is short. Documents in long lists are described by how
they differ from what most of their neighbours hold: shingles they add and
shingles they lack. Two documents that differ little are similar for certain, so
one link to the closest document stands for all of these pairs. Others can only be
similar if they share enough differences, and meet under the rarest of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.hot_groups import join_groups
from jobtide.llm.word_hashes import hash_words, mix, shingles, text_slices
from jobtide.operators.graph import components_of_pairs
from jobtide.sources.tables import checkpoint_root, fresh_dir

COORDINATES = 64
# A pair at a similarity of 0.8 agrees on fewer coordinates with a probability of about 1 in 100,000.
MATCHES = 36
FACTORS = np.random.default_rng(64).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROUNDS = 2  # with other centres; more of them leave fewer pairs for the last step, and the result is the same
SHORT = 16  # documents in a list that is compared in pairs at once
PARITY_BITS = 1024  # of a set, which rule out most pairs that are not similar enough
SET_BYTES = 5  # of each shingle hash in the full sets that links are confirmed on


def _sets(texts: pa.Array, width: int):
    """Sorted distinct shingle hashes of all texts in a row, and their number per text."""
    words, counts, _, _ = hash_words(texts)
    found, n = shingles(words, counts, width)
    text = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(n))


def _signatures(width: int):
    """Task: (id, text) -> id, set size, two digests of the set, signature as bytes."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                found, n = _sets(batch.column(1)[a:b], width)
                full = np.flatnonzero(n)
                starts = (np.cumsum(n) - n)[full]
                signature = np.zeros((b - a, COORDINATES), "<u4")
                digest = np.zeros((2, b - a), np.int64)
                if len(full):
                    for k, factor in enumerate(FACTORS):
                        signature[full, k] = np.minimum.reduceat((found * factor) >> np.uint64(32), starts)
                    digest[0, full] = np.add.reduceat(found, starts).view(np.int64)
                    digest[1, full] = np.add.reduceat(mix(found + np.uint64(1)), starts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(n), pa.array(digest[0]), pa.array(digest[1]), pa.array([s.tobytes() for s in signature])],
                    names=["id", "n", "d1", "d2", "signature"],
                )

    return run


def _full_sets(width: int):
    """Task: (id, text) -> id, set size, the set's hashes as sorted bytes."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                found, n = _sets(batch.column(1)[a:b], width)
                # The highest bytes, so that the order stays.
                short = (found >> np.uint64(64 - 8 * SET_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]
                ends = np.cumsum(n)
                packed = [short[i:j].tobytes() for i, j in zip(ends - n, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(n), pa.array(packed, pa.binary())], names=["id", "n", "hashes"])

    return run


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // SET_BYTES, 8), np.uint8)
    out[:, :SET_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SET_BYTES)
    return out.view("<u8").ravel()


def _confirm(percent: int):
    """Task: (a, b, set of a, set of b) -> the pairs (a, b) that are similar enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _agreeing(batches):
    """Task: (a, b, signature of a, signature of b) -> a, b, number of equal coordinates, if enough."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, COORDINATES) for i in (2, 3))
            n = (x == y).sum(axis=1)
            out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n)], names=["a", "b", "matches"])
            yield out.filter(pa.array(n >= MATCHES))


def _hash_lists(batches):
    """Task: (list, id, component, set size, set) -> the same with the set as a list of numbers, and its parity bits.

    A bit tells whether an odd number of hashes falls on it. Each hash that only one of
    two sets holds turns one bit, so they differ in no more bits than hashes.
    """
    for batch in batches:
        found = [_unpacked(s.as_py()).view(np.int64) for s in batch.column(4)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        hashes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
        odd = [np.packbits(np.bincount(s % PARITY_BITS, minlength=PARITY_BITS) & 1).view(np.int64).tolist() for s in found]
        columns = [*batch.columns[:4], hashes, pa.array(odd, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["hub", "lead", "component", "n_set", "hashes", "parity"])


def _centre(turn: int) -> Column:
    """The member of a list whose values most documents share, each turn preferably from another part of the members."""
    part = F.pmod(F.xxhash64("lead"), F.lit(ROUNDS)) == turn
    return F.max_by(F.struct("lead", "component"), F.struct(part, "weight", "lead"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs`` (id, text).

    Documents whose sets of ``width``-word shingles overlap by ``percent`` of
    their union or more are linked; a component is all that links reach, named
    by its smallest id. A null text is empty; a document without words has no
    shingles and is linked with nothing. ``id`` must be unique and not null.
    """
    checkpoint_root(spark)
    texts = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = _stored(spark, texts.mapInArrow(_signatures(width), "id long, n long, d1 long, d2 long, signature binary"), "signatures")
    # Equal sets are one class, led by its smallest id.
    classes = _stored(
        spark,
        signed.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("lead"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    posts = _stored(spark, _prefix_posts(classes), "signature-posts")
    involved = posts.select(F.col("lead").alias("id")).distinct()
    sets = _stored(spark, texts.join(involved, "id", "left_semi").mapInArrow(_full_sets(width), "id long, n long, hashes binary"), "shingle-sets")

    def linked(pairs: DataFrame, best_only: bool) -> DataFrame:
        side = lambda c: classes.select(F.col("lead").alias(c), F.col("signature").alias(f"s{c}"))
        near = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb")
        near = near.mapInArrow(_agreeing, "a long, b long, matches long")
        if best_only:
            near = near.groupBy("b").agg(F.max_by("a", F.struct("matches", -F.col("a"))).alias("a"))
        # Stored between, or a task would hold a Python worker for each of the two checks.
        near = _stored(spark, near.select("a", "b"), "agreeing-pairs")
        side = lambda c: sets.select(F.col("id").alias(c), F.col("hashes").alias(f"h{c}"), F.col("n").alias(f"n{c}"))
        full = near.join(side("a"), "a").join(side("b"), "b")
        # Sets of too different sizes can't overlap enough.
        full = full.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        return _stored(spark, full.select("a", "b", "ha", "hb").mapInArrow(_confirm(percent), "a long, b long"), "links")

    def placed(component: DataFrame) -> DataFrame:
        """Posts with their component, in lists that hold more than one component."""
        named = posts.join(component.withColumnRenamed("node", "lead"), "lead", "left").select(
            "key", "lead", "weight", F.coalesce("component", "lead").alias("component")
        )
        mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        return named.join(mixed, "key", "left_semi")

    lists, links = posts.withColumn("component", F.col("lead")), None
    for turn in range(ROUNDS):
        centre = lists.groupBy("key").agg(_centre(turn).alias("centre"))
        pairs = lists.join(centre, "key").where("component <> centre.component").select(F.col("centre.lead").alias("a"), F.col("lead").alias("b"))
        found = linked(pairs.distinct(), best_only=True)
        links = found if links is None else links.unionByName(found)
        component = components_of_pairs(links)
        lists = placed(component)
        # From here on, the components stand for the links that made them.
        links = component.select(F.col("component").alias("a"), F.col("node").alias("b"))
    across = _stored(spark, _pairs_across(spark, lists, sets, percent), "pairs-across")
    links = links.unionByName(linked(across, best_only=False))
    component = components_of_pairs(links).withColumnRenamed("node", "lead")
    named = classes.join(component, "lead", "left").select("n", "d1", "d2", F.coalesce("component", "lead").alias("component_id"))
    return signed.join(named, ["n", "d1", "d2"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _pairs_across(spark: SparkSession, lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents of different components that share a list and may be similar enough."""
    # Lists around the same component have mostly the same members, so they are taken together.
    lists = lists.join(lists.groupBy("key").agg(F.count("*").alias("size"), _centre(0)["component"].alias("hub")), "key")
    lists = _stored(spark, lists, "mixed-lists")
    short = lists.where(F.col("size") <= SHORT).select("key", "lead", "component")
    near = short.alias("x").join(short.alias("y"), "key").where("x.component < y.component")
    members = lists.where(F.col("size") > SHORT).select("hub", "lead", "component").distinct()
    far = _pairs_by_differences(spark, members, sets, percent)
    return near.select(F.col("x.lead").alias("a"), F.col("y.lead").alias("b")).unionByName(far).distinct()


def _set_differences(spark: SparkSession, members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` (hub, lead, component) with the size and parity bits of their sets and the hashes that only they or only most members of their hub hold."""
    full = members.join(sets.select(F.col("id").alias("lead"), F.col("n").alias("n_set"), "hashes"), "lead")
    full = full.select("hub", "lead", "component", "n_set", "hashes")
    full = _stored(spark, full.mapInArrow(_hash_lists, "hub long, lead long, component long, n_set long, hashes array<long>, parity array<long>"), "list-members")
    sizes = _stored(spark, full.groupBy("hub").agg(F.count("*").alias("n")), "hub-sizes")
    held = full.select("hub", F.explode("hashes").alias("hash")).groupBy("hub", "hash").agg(F.count("*").alias("held")).where("held > 1")
    usual = held.join(sizes, "hub").where("2 * held > n").groupBy("hub").agg(F.collect_list("hash").alias("usual"))
    hubs = sizes.join(usual, "hub", "left").select("hub", "n", F.coalesce("usual", F.array().cast("array<long>")).alias("usual"))
    met = join_groups(full, _stored(spark, hubs, "usual-sets"), ["hub"], full.count())
    differences = F.array_union(F.array_except("hashes", "usual"), F.array_except("usual", "hashes"))
    return met.select("hub", "lead", "component", "n_set", "parity", differences.alias("differences"))


def _pairs_by_differences(spark: SparkSession, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): members of a hub that may be similar enough, without pairs that other pairs connect for certain.

    Sets of n and m hashes are similar enough if at most (n + m) * (100 - percent) / (100 + percent)
    hashes are in only one of them. Those are the differences of both from the usual set, less
    twice the common ones. With ``excess`` for a member's differences beyond its own part of that limit,
    both in units of 1 / (100 + percent), a pair needs half the sum of its excesses in common.
    """
    unit = 100 + percent
    excess = unit * F.size("differences") - (100 - percent) * F.col("n_set")
    apart = _stored(spark, _set_differences(spark, members, sets).withColumn("excess", excess), "set-differences")
    closest = _stored(spark, apart.groupBy("hub").agg(F.min(F.struct("excess", "lead", "component")).alias("closest")), "closest-members")
    # Nothing in common is needed with the closest member, nor is it between any two that need nothing.
    apart = apart.join(closest, "hub").withColumn("sure", F.col("excess") + F.col("closest.excess") <= 0)
    sure = apart.where("sure and component <> closest.component").select(F.col("closest.lead").alias("a"), F.col("lead").alias("b"))

    component = F.when(F.col("sure"), F.col("closest.component")).otherwise(F.col("component")).alias("component")
    member = F.struct("lead", component, "n_set", "parity", "excess", F.col("closest.excess").alias("least"), "sure")
    each = apart.select("hub", member.alias("m"), F.explode("differences").alias("hash"))
    shared = each.groupBy("hub", "hash").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(shared, ["hub", "hash"]).groupBy("hub", "m").agg(F.sort_array(F.collect_list(F.struct("n", "hash")), asc=False).alias("ranked"))
    # A pair meets in its rarest common difference; what both share is then among those as frequent or more.
    posts = ranked.select("hub", "m.*", F.posexplode("ranked").alias("others", "post"))
    posts = posts.select("hub", "post.hash", "lead", "component", "n_set", "parity", "excess", "least", "sure", (2 * unit * (F.col("others") + 1)).alias("room"))
    # Of a pair, y has less excess and may be a sure one; x can't be.
    posts = _stored(spark, posts.where("room >= excess + if(sure, -least, least)"), "difference-posts")
    x, y = posts.where("not sure").alias("x"), posts.where("room >= 2 * excess").alias("y")
    met = x.join(y, ["hub", "hash"]).where(
        "x.component <> y.component and (y.excess < x.excess or y.excess = x.excess and y.lead < x.lead)"
        " and least(x.room, y.room) >= x.excess + y.excess"
        f" and {unit} * aggregate(zip_with(x.parity, y.parity, (p, q) -> bit_count(p ^ q)), 0, (n, k) -> n + k) <= {100 - percent} * (x.n_set + y.n_set)"
    )
    return sure.unionByName(met.select(F.col("x.lead").alias("a"), F.col("y.lead").alias("b")))


def _prefix_posts(classes: DataFrame) -> DataFrame:
    """(key, lead, weight): every class posted under the rarest of its shared coordinate-value pairs.

    ``weight`` counts how often the class's values are shared in all.
    """
    keys = F.array(*[F.xxhash64(F.substring("signature", 4 * k + 1, 4), F.lit(k)) for k in range(COORDINATES)])
    posts = classes.select("lead", F.explode(keys).alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ranked = posts.join(shared, "key").groupBy("lead").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    prefix = F.size("keys") - MATCHES + 1  # values nobody shares are the rarest and use up the rest of the prefix
    return ranked.where(F.size("keys") >= MATCHES).select(
        "lead", F.aggregate("keys", F.lit(0).cast("long"), lambda a, k: a + k["n"]).alias("weight"), F.explode(F.slice("keys", F.lit(1), prefix)).alias("post")
    ).select("post.key", "lead", "weight")


def document_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document: the size of its 4-word shingle set, its component, and whether it represents it."""
    found = near_duplicates(spark, documents.select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (with doc_id and text) without all but the first document of every near-duplicate group."""
    found = near_duplicates(spark, docs.select(F.col("doc_id").alias("id"), "text"), width, percent)
    kept = found.where("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
