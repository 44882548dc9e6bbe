"""Connected components: right on graphs of all shapes, in few tasks."""

import random

from jobtide.operators.graph import components_of_pairs
from jobtide.sources.tables import checkpoint_root


def _smallest_reachable(pairs):
    root = {n: n for pair in pairs for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def _run(spark, pairs):
    """The components, and how many tasks they took for each shuffle partition."""
    checkpoint_root(spark)
    sc, group = spark.sparkContext, f"components-{random.random()}"
    sc.setJobGroup(group, "components")
    try:
        found = components_of_pairs(spark.createDataFrame(pairs, "a long, b long").coalesce(1))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds}
    tasks = sum(i.numCompletedTasks for s in stages if (i := tracker.getStageInfo(s)))
    rows = found.collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}, tasks / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_components_of_chains_stars_and_random_graphs(spark):
    r = random.Random(5)
    chain = r.sample(range(1000), 300)
    pairs = [*zip(chain, chain[1:], strict=False), *((2000, n) for n in range(1900, 2100) if n != 2000), (3000, 3001), (3001, 3000), (3001, 3001)]
    pairs += [(r.randrange(4000, 4500), r.randrange(4000, 4500)) for _ in range(300)]
    want = _smallest_reachable([p for p in pairs if p[0] != p[1]])
    assert _run(spark, pairs)[0] == want


def test_finished_components_take_few_tasks(spark):
    """Most runs add few links to known components, so their cost is in tasks that have little to do."""
    stars = [(10 * n, 10 * n + k) for n in range(50) for k in range(1, 10)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (done, few), (joined, more) = _run(spark, stars), _run(spark, [*stars, (11, 25), (37, 29)])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert done == _smallest_reachable(stars)
    assert joined == _smallest_reachable([*stars, (11, 25), (37, 29)])
    assert few <= 4
    assert more <= 36
