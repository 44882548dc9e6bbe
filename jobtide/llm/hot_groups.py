"""Join rows with a fact about their group when a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per key and in ``n`` at least the number of its rows.

    A group with more than 1/``HOT_GROUPS`` of the ``total`` rows is hot. There
    can't be more than ``HOT_GROUPS`` of them, so they are broadcast and their
    rows stay where they are; only the rows of the others are shuffled.
    Rows whose group is missing are dropped, as are null keys.
    """
    is_hot = F.col("n") > total / HOT_GROUPS + 1000
    hot = groups.where(is_hot)
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(groups.where(~is_hot), keys)
    return rows.join(F.broadcast(hot), keys).unionByName(rest)
