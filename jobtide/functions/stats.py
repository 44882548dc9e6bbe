"""Exact interpolated percentiles from value histograms.

``percentile`` needs every value of a group in one aggregation buffer. When
the same rows feed many groups (a posting counts for each of its skills) it
is cheaper to aggregate a histogram ``(group, value, count)`` once, with
partial aggregation before the shuffle, and read percentiles off running
counts. A group then costs one row per distinct value, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percentiles_from_histogram(
    hist: DataFrame, group_cols: list[str], value_col: str, count_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Linearly interpolated percentiles per group from (group, value, count) rows.

    Matches ``percentile``: with n values sorted, position p = q * (n - 1);
    the result weights v[floor(p)] and v[ceil(p)] by their distance to p.
    Rows with a non-positive count are ignored. Output: group columns, ``n``
    and one column per entry of ``quantiles``.
    """
    h = hist.where(F.col(count_col) > 0)
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    ranked = h.withColumns(
        {
            "__end": F.sum(count_col).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "__n": F.sum(count_col).over(Window.partitionBy(*group_cols)),
        }
    ).withColumn("__start", F.col("__end") - F.col(count_col))
    aggs = [F.max("__n").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("__n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        covers_lo = (F.col("__start") <= lo) & (lo < F.col("__end"))
        covers_hi = (F.col("__start") <= hi) & (hi < F.col("__end"))
        aggs.append(F.max(F.when(covers_lo, F.col(value_col))).alias(f"__{name}_lo"))
        aggs.append(F.max(F.when(covers_hi, F.col(value_col))).alias(f"__{name}_hi"))
        aggs.append(F.max(pos).alias(f"__{name}_pos"))
    agg = ranked.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, "n"]
    for name in quantiles:
        lo_v, hi_v, pos = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_pos")
        lo, hi = F.floor(pos), F.ceil(pos)
        # Same weighting as Spark's percentile, so both agree to the last bit.
        blended = (hi - pos) * lo_v + (pos - lo) * hi_v
        out.append(F.when(lo == hi, lo_v).otherwise(blended).alias(name))
    return agg.select(*out)
