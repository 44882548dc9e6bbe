"""Format conversations for training, one text per chosen path of a reply tree.

Messages form trees: each names the message it answers. A path from a root to
a leaf is one possible conversation. Iterated self-joins that double the
distance each time find all paths in as many rounds as the logarithm of the
longest one; branches are ranked by the mean score of their messages and the
best are written with a template that marks every turn.

Control strings inside texts are escaped, so a formatted text always splits
back into exactly the turns it was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so no control string is left in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jump tables (tree, node, up) for distances 1, 2, 4, ..., and (tree, node, total, depth) from the root.

    A reply to a message that doesn't exist starts a tree of its own.
    """
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    state = _checkpointed(
        nodes.join(known, ["tree", "parent"], "left").select(
            "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("score").alias("total"),
            F.lit(1).cast("long").alias("depth"),
        )
    )
    jumps: list[DataFrame] = []
    left = None
    while True:
        # Messages that have reached their root take no further part, so one long tree costs only its own rows.
        jump = state.where(F.col("up").isNotNull())
        count = jump.count()
        if count == 0:
            return jumps, state.select("tree", "node", "total", "depth")
        if count == left:
            raise ValueError("some messages answer each other in a circle")
        left = count
        jumps.append(jump.select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("t2"), F.col("depth").alias("d2"))
        moved = jump.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.col("t2")).alias("total"), (F.col("depth") + F.col("d2")).alias("depth")
        )
        state = _checkpointed(state.where(F.col("up").isNull()).unionByName(moved))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree: (tree, branch, step, node), branch and step from 0.

    ``messages``: tree, node (unique within its tree), parent (null for a
    root) and score (null counts as 0). Rows without a tree or node id have no
    place in a tree and are left out.
    """
    nodes = _checkpointed(
        messages.where(F.col("tree").isNotNull() & F.col("node").isNotNull())
        .groupBy("tree", "node")
        .agg(F.min("parent").alias("parent"), F.max(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("score"))
    )
    jumps, totals = _ancestors(nodes)
    answered = jumps[0].select("tree", F.col("up").alias("node")) if jumps else nodes.select("tree", "node").limit(0)
    rank = Window.partitionBy("tree").orderBy(F.desc("mean"), "node")
    leaves = (
        totals.join(answered, ["tree", "node"], "left_anti")
        .withColumn("mean", F.col("total") / F.col("depth"))
        .withColumn("branch", F.row_number().over(rank) - 1)
        .where(F.col("branch") < branches)
    )
    path = leaves.select("tree", "branch", "node", (F.col("depth") - 1).alias("step"))
    for k, jump in enumerate(jumps):
        higher = path.join(jump, ["tree", "node"]).select("tree", "branch", F.col("up").alias("node"), (F.col("step") - 2**k).alias("step"))
        path = _checkpointed(path.unionByName(higher))
    return path


def format_conversations(messages: DataFrame, branches: int = 1, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per chosen path: tree, branch, ``formatted`` and ``segments``.

    ``messages`` has the columns of ``best_paths`` and role and text, where
    null counts as empty. ``segments`` cuts the formatted text into
    (text, loss): loss is true for the texts a model learns to write, those
    whose role is in ``learn``. Joined, the segments are the formatted text.
    A node id that occurs twice keeps its first row by role and text.
    """
    content = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = (
        messages.where(F.col("tree").isNotNull() & F.col("node").isNotNull())
        .groupBy("tree", "node")
        .agg(F.min(F.struct(content("role").alias("role"), content("text").alias("text"))).alias("m"))
    )
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = lambda m: F.concat(F.lit(START), F.replace(escape(m["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    turn = lambda m: F.array(
        part(head(m), F.lit(False)), part(escape(m["text"]), m["role"].isin(*learn)), part(F.lit(END + "\n"), F.lit(False))
    )
    return (
        best_paths(messages, branches)
        .join(texts, ["tree", "node"])
        .groupBy("tree", "branch")
        .agg(F.sort_array(F.collect_list(F.struct("step", "m"))).alias("turns"))
        .select("tree", "branch", F.flatten(F.transform("turns", lambda t: turn(t["m"]))).alias("segments"))
        .select("tree", "branch", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text, as they were before escaping."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    cut = lambda p: F.instr(p, "\n")
    role = lambda p: F.replace(F.substring(p, F.lit(len(START) + 1), cut(p) - len(START) - 1), F.lit(NEWLINE), F.lit("\n"))
    return F.transform(
        pieces,
        lambda p: F.struct(unescape(role(p)).alias("role"), unescape(F.substring(p, cut(p) + 1, F.length(p))).alias("text")),
    )


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as trees: each row answers the one before it.

    Rows follow their turn; equal turns follow role and text, and repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
    return place.select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe it by what can be read back from the formatted text."""
    out = format_conversations(reply_chains(conversations))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    out = out.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
