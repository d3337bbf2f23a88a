"""Exact quantiles by sorted position, without holding a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer and,
for a global quantile, merges them all in a single task.  Here values are
range-sorted across the cluster and numbered (see :func:`with_row_index`); the
quantile positions of each group are then picked out with a join against a
table of at most groups x quantiles x 2 positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.keys import with_row_index


def quantile_bounds(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]
) -> DataFrame:
    """Per group and quantile q: the values at positions floor and ceil of (n-1)*q.

    Returns ``groups..., q, n, lo, hi, frac`` where the linear-interpolation
    quantile is ``lo + (hi - lo) * frac``; NULL values are ignored and groups
    without values are absent.
    """
    vals = df.select(*groups, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    indexed = with_row_index(vals, [*groups, "__v"], "__pos")
    starts = indexed.groupBy(*groups).agg(
        F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("n")
    )
    per_q = starts.select(
        *groups, "n", "__start",
        F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"),
    ).withColumn("__pos_q", (F.col("n") - 1) * F.col("q"))
    targets = per_q.select(
        *groups, "n", "q",
        (F.col("__start") + F.floor("__pos_q")).cast("bigint").alias("__lo_pos"),
        (F.col("__start") + F.ceil("__pos_q")).cast("bigint").alias("__hi_pos"),
        (F.col("__pos_q") - F.floor("__pos_q")).alias("frac"),
    )
    wanted = targets.select(F.explode(F.array("__lo_pos", "__hi_pos")).alias("__pos")).distinct()
    picked = indexed.join(F.broadcast(wanted), "__pos").select("__pos", "__v")
    lo = picked.select(F.col("__pos").alias("__lo_pos"), F.col("__v").alias("lo"))
    hi = picked.select(F.col("__pos").alias("__hi_pos"), F.col("__v").alias("hi"))
    return (
        targets.join(lo, "__lo_pos").join(hi, "__hi_pos")
        .select(*groups, "q", "n", "lo", "hi", "frac")
    )


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return lo + (hi - lo) * frac


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], prefix: str = "q"
) -> DataFrame:
    """One row per group with a double column per quantile (``names`` from ``prefix``)."""
    bounds = quantile_bounds(
        df.withColumn(value, F.col(value).cast("double")), groups, value, qs
    )
    values = bounds.withColumn("__qv", interpolate(F.col("lo"), F.col("hi"), F.col("frac")))
    return values.groupBy(*groups).pivot("q", [float(q) for q in qs]).agg(F.first("__qv")).select(
        *groups, *[F.col(f"`{float(q)}`").alias(f"{prefix}{i}") for i, q in enumerate(qs)]
    )
