"""Graph computations as iterated DataFrame joins: connected components and PageRank.

Both iterate until a fixed point. Each iteration is a join and a grouped
aggregate; the state is checkpointed to the shared checkpoint folder as it
goes, which cuts the lineage and lets a lost executor recompute only from the
last cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(
    memberships: DataFrame, node: str = "node", group: str = "link", nodes: DataFrame | None = None
) -> DataFrame:
    """Component label (smallest node id) of every node of a bipartite graph.

    ``memberships`` holds (node, link) pairs: nodes sharing a link are
    connected. Each node is tied to the smallest node of its links, so a link
    shared by a third of all nodes gives no more rows than it has nodes, and
    long chains take few rounds. ``nodes`` (one column ``node``) adds nodes
    that have no link; each is its own component.
    Output: (node, component).
    """
    edges = memberships.select(F.col(node).alias("node"), F.col(group).alias("link"))
    least = edges.groupBy("link").agg(F.min("node").alias("b"))
    components = components_of_pairs(edges.join(least, "link").select(F.col("node").alias("a"), "b"))
    all_nodes = edges.select("node") if nodes is None else nodes.select("node").unionByName(edges.select("node"))
    return all_nodes.distinct().join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of a graph given as pairs (a, b) of node ids.

    The component is its smallest node. Each round moves edges towards smaller
    nodes: first all larger neighbours of a node are tied to its smallest one,
    then the node and its smaller neighbours. Chains shorten by a factor per
    round, so the rounds grow with the logarithm of the longest path, and the
    number of edges never grows. The rounds end when all edges lead to the
    smallest node of their component.
    """
    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.distinct().checkpoint(eager=True)
    while not _are_stars(edges):
        least = _ends(edges).groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("m"))
        edges = edges.join(least, F.col("v") == F.col("node")).select("u", F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        # The edge to the smallest neighbour stays, the others now start at the neighbour.
        start = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = edges.join(least, "u").select(start.alias("u"), F.col("m").alias("v")).distinct().checkpoint(eager=True)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _ends(edges: DataFrame) -> DataFrame:
    """(node, other): every edge (u, v) seen from both of its nodes."""
    both = F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("uv", "vu")])
    return edges.select(F.inline(both))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones; edges (u, v) are distinct, with u > v."""
    smaller = F.count_if(F.col("other") < F.col("node"))
    larger = F.max((F.col("other") > F.col("node")).cast("int"))
    return _ends(edges).groupBy("node").agg((smaller + larger).alias("n")).where("n > 1").isEmpty()


STEPS_PER_JOB = 16


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 2000):
    """Stationary PageRank of a weighted undirected graph.

    ``edges``: (src, dst, weight) with both directions present; ``nodes``:
    (node). A node without edges spreads its score evenly over all nodes.

    Power iteration where one step reads the previous scores exactly once:
    the transition table gets a zero-weight self row per node, so the grouped
    sum over destinations yields every node together with its inflow, its
    previous score and (for a node without edges) the mass it spreads. The
    spread mass is summed over the node list with a global window, whose size
    is the number of nodes. Steps are chained a few at a time into one job and
    checkpointed; iteration stops when one step changes the scores by less
    than ``tol`` in total, and a ValueError says that ``max_iter`` steps were
    too few for that. Output: (node, score).
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    moves = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"), F.lit(False).alias("self")
    )
    flagged = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("__d")), "node", "left")
    selves = flagged.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("p"),
        F.lit(True).alias("self"),
        F.coalesce("__d", F.lit(True)).alias("dangling"),
    )
    table = moves.withColumn("dangling", F.lit(False)).unionByName(selves).persist()

    def step(scores: DataFrame) -> DataFrame:
        contrib = scores.join(table, scores.node == table.src)
        grouped = contrib.groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow"),
            F.sum(F.when(F.col("self"), F.col("score"))).alias("prev"),
            F.sum(F.when(F.col("self") & F.col("dangling"), F.col("score")).otherwise(0.0)).alias("spread"),
        )
        spread = F.sum("spread").over(Window.partitionBy()) / F.lit(n)
        return grouped.select(
            "node",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + spread)).alias("score"),
            "prev",
        )

    scores = nodes.select("node", F.lit(1.0 / n).alias("score"))
    done = 0
    while True:
        if done >= max_iter:
            raise ValueError(f"scores still change after {done} steps")
        for _ in range(STEPS_PER_JOB):
            scores = step(scores.select("node", "score"))
            done += 1
        scores = scores.checkpoint(eager=True)
        delta = scores.agg(F.sum(F.abs(F.col("score") - F.col("prev")))).first()[0]
        if delta is not None and delta < tol:
            break
    table.unpersist()
    return scores.select("node", "score")
