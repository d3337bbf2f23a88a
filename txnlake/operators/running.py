"""Running totals within groups of any size, carried from one partition to the next."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.session import materialize

_PART, _OWN = "__part", "__own_"


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Add, for each ``name: column`` of ``sums``, the column's total over the group up to and including the row.

    ``df`` has one row per group and place in ``order``; NULLs count as nothing.  Rows are
    sorted across the cluster, each partition is summed on its own, and what a group had in
    earlier partitions is added: at most one group reaches into a partition from an earlier
    one, so that table has no more rows than there are partitions.
    """
    ordered = materialize(df.orderBy(*groups, *order)).withColumn(_PART, F.spark_partition_id())
    within = Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy(_PART, *groups).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(_OWN + n) for n, c in sums.items()])
    carried = totals.select(
        F.col(_PART).alias("__at"), *[F.col(g).alias(f"__group_{g}") for g in groups],
        *[F.sum(_OWN + n).over(earlier).alias(f"__before_{n}") for n in sums],
    ).where(" AND ".join(f"__before_{n} IS NOT NULL" for n in sums))
    same = F.col(_PART) == F.col("__at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"__group_{g}"))
    local = ordered.withColumns({n: F.coalesce(F.sum(c).over(within), F.lit(0)) for n, c in sums.items()})
    joined = local.join(F.broadcast(carried), same, "left")
    return joined.select(*df.columns, *[(F.col(n) + F.coalesce(f"__before_{n}", F.lit(0))).alias(n) for n in sums])
