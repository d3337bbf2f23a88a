"""Tables that many readers share: a snapshot with all subtotals, and daily summaries that any range merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.parsing import standardize_type
from txnlake.operators.fraud import count_where, money_sum

#: Share of ranks by which a quantile may be off is about 0.3 % at this size of a sketch.
QUANTILE_SIZE = 1000
#: Distinct counts are off by 0.8 % on average (standard error) with 2^14 counters, and exact while small.
DISTINCT_BITS = 14


def snapshot(silver: DataFrame) -> DataFrame:
    """Fraud indicators per day, type and receiver kind, and for every subtotal up to the grand total.

    Rows are first counted per sender and day, so the eight groupings work on fewer rows; senders
    are counted anew for every subtotal.
    """
    merchant = F.coalesce(F.col("name_dest").startswith("M"), F.lit(False))
    senders = silver.groupBy(
        F.to_date("datetime").alias("day"), standardize_type("type").alias("transaction_type"),
        F.when(merchant, "merchant").otherwise("customer").alias("receiver_kind"), "name_orig",
    ).agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("is_fraud")).alias("f"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum(F.when(F.col("is_fraud"), F.col("amount"))).cast("decimal(38,2)").alias("lost"),
    )
    kinds = {"all_days": "day", "all_types": "transaction_type", "all_receivers": "receiver_kind"}
    totals = senders.cube(*kinds.values()).agg(
        *[(F.grouping(c) == 1).alias(n) for n, c in kinds.items()],
        F.sum("n").alias("transactions"), F.sum("f").alias("frauds"), money_sum("amount").alias("total_amount"),
        money_sum("lost").alias("fraud_amount"), F.count_distinct("name_orig").alias("senders"),
    )
    # Without rows there is no grand total either.
    return totals.where("transactions > 0").select(
        *kinds, *kinds.values(), "transactions", "frauds", "total_amount", "fraud_amount", "senders",
        (F.col("frauds") / F.col("transactions")).alias("fraud_rate"),
    )


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One row per day: exact totals, and sketches of its senders, receivers and amounts."""
    return silver.where("datetime IS NOT NULL").groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), count_where(F.col("is_fraud")).alias("frauds"), money_sum("amount").alias("total_amount"),
        F.hll_sketch_agg("name_orig", DISTINCT_BITS).alias("senders"), F.hll_sketch_agg("name_dest", DISTINCT_BITS).alias("receivers"),
        F.count("amount").alias("amounts"), F.kll_sketch_agg_double(F.col("amount").cast("double"), QUANTILE_SIZE).alias("spread"),
    )


def every_range(summaries: DataFrame) -> DataFrame:
    """Statistics for every range of days, from the daily summaries alone.

    Each first day's ranges are one running merge over the days that follow.
    """
    last = F.array_sort(F.collect_list("day"))
    starts = summaries.agg(last.alias("days")).select(F.explode("days").alias("first_day"), "days")
    pairs = starts.select("first_day", F.explode(F.filter("days", lambda d: d >= F.col("first_day"))).alias("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = pairs.join(summaries, "day").select(
        "first_day", F.col("day").alias("last_day"), *[F.sum(c).over(so_far).alias(c) for c in ("transactions", "frauds", "amounts")],
        F.sum("total_amount").over(so_far).cast("decimal(38,2)").alias("total_amount"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(c) for c in ("senders", "receivers")],
        F.kll_merge_agg_double("spread").over(so_far).alias("spread"),
    )
    return merged.select(
        "first_day", "last_day", "transactions", "frauds", "total_amount", "senders", "receivers",
        *[F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("spread", F.lit(p / 100))).alias(f"p{p}") for p in (25, 50, 75, 99)],
    )
