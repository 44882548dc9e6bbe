"""The keyed result of a stream: later micro-batches replace rows by key,
replays are idempotent, and the state before a batch stays readable."""

from __future__ import annotations

from jobtide.streaming.common import KeyedResult

SCHEMA = "day string, feed string, n bigint"


def table(df):
    return sorted((tuple(r) for r in df.select("day", "feed", "n").collect()), key=repr)


def test_later_batches_replace_by_key(spark, tmp_path):
    kr = KeyedResult(spark, str(tmp_path / "counts"), ["day", "feed"])
    assert not kr.exists()
    assert kr.before(0) is None
    assert kr.read(spark, SCHEMA).count() == 0
    kr.upsert(spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), (None, "a", 3)], SCHEMA), 0)
    kr.upsert(spark.createDataFrame([("d1", "a", 5), (None, "a", 7), ("d2", None, 1)], SCHEMA), 1)
    want = [("d1", "a", 5), ("d1", "b", 2), ("d2", None, 1), (None, "a", 7)]
    assert table(kr.read(spark, SCHEMA)) == sorted(want, key=repr)
    # The state before batch 1 is the result of batch 0 alone.
    assert table(kr.before(1)) == sorted([("d1", "a", 1), ("d1", "b", 2), (None, "a", 3)], key=repr)


def test_replayed_batch_rewrites_its_own_rows(spark, tmp_path):
    kr = KeyedResult(spark, str(tmp_path / "counts"), ["day", "feed"])
    kr.upsert(spark.createDataFrame([("d1", "a", 1)], SCHEMA), 0)
    batch = spark.createDataFrame([("d1", "a", 4), ("d2", "a", 1)], SCHEMA)
    kr.upsert(batch, 1)
    kr.upsert(batch, 1)
    assert table(kr.read(spark, SCHEMA)) == [("d1", "a", 4), ("d2", "a", 1)]
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3
