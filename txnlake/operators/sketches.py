"""Approximate aggregates for inputs too large for exact answers.

* amount percentiles per type with Spark's Greenwald-Khanna ``percentile_approx``;
* daily distinct accounts with HyperLogLog++ (``approx_count_distinct``), made
  exact for small days where a relative error would still show;
* heavy-hitter receivers with mergeable Misra-Gries summaries, one per input
  partition, merged by a grouped sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import standardize_type


def approx_percentiles(
    silver: DataFrame, qs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Per standardised type: exact row count and approximate amount percentiles.

    ``accuracy`` is chosen so the sketch's rank error is a tenth of ``rank_error``.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    rows = silver.where(F.col("amount").isNotNull()).select(
        standardize_type("type").alias("transaction_type"), F.col("amount").cast("double").alias("amount")
    )
    agg = rows.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("amount", list(qs), accuracy).alias("__p"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    return agg.select(
        "transaction_type", "rows", *[F.col("__p")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_per_day(
    silver: DataFrame, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Per day: exact rows and estimated distinct senders and receivers.

    Days whose estimate is under ``exact_below`` are counted exactly in a second,
    much smaller pass restricted to those days (at most one row per day is
    broadcast to select them).
    """
    rows = silver.where(F.col("datetime").isNotNull()).withColumn("day", F.to_date("datetime"))
    est = rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("name_orig", rsd).cast("bigint").alias("senders"),
        F.approx_count_distinct("name_dest", rsd).cast("bigint").alias("receivers"),
    )
    # Both small tables below hold at most one row per day of the span.
    small = est.where((F.col("senders") < exact_below) | (F.col("receivers") < exact_below)).select("day")
    exact = rows.join(F.broadcast(small), "day", "left_semi").groupBy("day").agg(
        F.count_distinct("name_orig").cast("bigint").alias("__s"),
        F.count_distinct("name_dest").cast("bigint").alias("__r"),
    )
    joined = est.join(F.broadcast(exact), "day", "left")
    return joined.select(
        "day", "rows",
        F.when(F.col("__s").isNotNull() & (F.col("senders") < exact_below), F.col("__s"))
        .otherwise(F.col("senders")).alias("senders"),
        F.when(F.col("__r").isNotNull() & (F.col("receivers") < exact_below), F.col("__r"))
        .otherwise(F.col("receivers")).alias("receivers"),
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["value"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                # Merge rule of mergeable Misra-Gries summaries: subtract the
                # (k+1)-th largest counter and keep the positive ones.
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"value": counts.index.astype(object), "est": counts.values.astype("int64")})

    return summarize


def heavy_hitters(
    df: DataFrame, column: str, share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Values holding at least ``share`` of non-NULL rows, with counts within ``error`` of n.

    Each partition keeps ceil(1/error) counters; estimates never exceed the true
    count and undercount by at most ``error`` * n.  Values are reported when the
    estimate reaches ``share - 2 * error``, so every value with ``share`` of the
    rows is reported and none with much less.
    """
    k = int(math.ceil(1.0 / error))
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    summaries = values.mapInPandas(_misra_gries(k), "value string, est long")
    counters = summaries.groupBy("value").agg(F.sum("est").alias("est")).withColumn("__k", F.lit(1))
    # The number of rows is a single row; it is broadcast to every merged counter.
    total = values.agg(F.count(F.lit(1)).alias("__n")).withColumn("__k", F.lit(1))
    return counters.join(F.broadcast(total), "__k").where(
        F.col("est") >= (share - 2 * error) * F.col("__n")
    ).select(F.col("value").alias("account_code"), F.col("est").cast("bigint").alias("est_rows"))
