"""How far apart two sets of transactions are, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import standardize_type
from txnlake.operators.running import running_sums
from txnlake.schemas import SILVER_MONEY
from txnlake.session import materialize

CATEGORIES = ("transaction_type", "hour_of_day")


def _values(silver: DataFrame, is_new: bool) -> DataFrame:
    """(feature, category, number, old, new): each value of each feature and whether it is of the new set."""
    def value(feature: str, category: Column | None = None, number: Column | None = None) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"), (F.lit(None) if category is None else category).cast("string").alias("category"),
            (F.lit(None) if number is None else number).cast("decimal(18,2)").alias("number"),
        )

    each = F.array(
        value("transaction_type", standardize_type("type")), value("hour_of_day", F.hour("datetime")),
        *[value(c, number=F.col(c)) for c in SILVER_MONEY],
    )
    flags = [F.lit(int(is_new == side)).cast("bigint").alias(n) for n, side in (("old", False), ("new", True))]
    return silver.select(F.explode(each).alias("v"), *flags).select("v.*", "old", "new")


def distribution_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature: values and missing ones in both sets, and the distance of their distributions, 0 to 1.

    For money it is the greatest difference between the shares of values up to any amount
    (Kolmogorov-Smirnov), for categories half the summed differences of their shares.  Rows are
    counted per value first, and the cumulative counts are made across partitions.
    """
    counts = materialize(
        _values(old, False).unionByName(_values(new, True)).groupBy("feature", "category", "number")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    known = F.col("category").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(*[
        F.coalesce(F.sum(F.when(cond, F.col(side))), F.lit(0)).alias(f"{side}_{name}")
        for side in ("old", "new") for name, cond in (("values", known), ("missing", ~known))
    ])
    every = old.sparkSession.createDataFrame([(f,) for f in (*CATEGORIES, *SILVER_MONEY)], "feature string")
    totals = every.join(totals, "feature", "left").fillna(0)

    def share(column: str, side: str) -> Column:
        return F.col(column) / F.nullif(f"{side}_values", F.lit(0))

    # One row per feature.
    sized = F.broadcast(totals)
    up_to = running_sums(counts.where("number IS NOT NULL").drop("category"), ["feature"], ["number"], {"old_up_to": "old", "new_up_to": "new"})
    money = up_to.join(sized, "feature").groupBy("feature").agg(
        F.max(F.abs(share("old_up_to", "old") - share("new_up_to", "new"))).alias("distance")
    )
    kinds = counts.where("category IS NOT NULL").join(sized, "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("old", "old") - share("new", "new"))) / 2).alias("distance")
    )
    return totals.join(money.unionByName(kinds), "feature", "left").select(
        "feature", F.col("old_values").alias("training_values"), F.col("old_missing").alias("training_missing"),
        F.col("new_values").alias("batch_values"), F.col("new_missing").alias("batch_missing"), "distance",
    )
