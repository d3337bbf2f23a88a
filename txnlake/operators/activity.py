"""Account- and time-level activity summaries over Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.parsing import clock_seconds, ntz_literal, standardize_type
from txnlake.operators.fraud import EPOCH, count_where, money_sum
from txnlake.operators.quantiles import exact_quantiles, quantile_bounds
from txnlake.session import materialize


def _fraud() -> Column:
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def class_balance(silver: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows per label value and their share of all labelled rows."""
    counts = silver.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    # At most two rows: a window over the whole result is tiny.
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a gap-free 1-based rank over an already aggregated (small) result."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def type_frequency(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return ranked(counts, [F.col("rows").desc(), F.col("type").asc_nulls_first()])


def fraud_type_frequency(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("type").agg(
        count_where(F.col("is_fraud")).alias("fraud_rows"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).where(F.col("fraud_rows") > 0)
    return ranked(counts, [F.col("fraud_rows").desc(), F.col("type").asc_nulls_first()])


def top_accounts(silver: DataFrame, account: str, k: int, where: Column | None,
                 count_name: str, amount_name: str) -> DataFrame:
    """The ``k`` accounts with the largest summed amount (then rows, then code).

    Aggregation is partial per partition first, so a hot account costs one row
    per partition in the shuffle; the top-k is taken per partition and merged.
    """
    rows = silver.where(F.col(account).isNotNull())
    if where is not None:
        rows = rows.where(where)
    agg = rows.groupBy(F.col(account).alias("account_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        money_sum("amount").alias(amount_name),
    )
    order = [F.col(amount_name).desc(), F.col(count_name).desc(), F.col("account_code").asc()]
    top = agg.orderBy(*order).limit(k)
    return ranked(top, order).select("rank", "account_code", count_name, amount_name)


def by_day(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("datetime").isNotNull())
    return rows.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        count_where(F.col("is_fraud")).alias("frauds"),
        money_sum("amount", _fraud()).alias("fraud_amount"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def by_hour_of_day(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("datetime").isNotNull())
    return rows.groupBy(F.hour("datetime").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        count_where(F.col("is_fraud")).alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def hourly_series(silver: DataFrame) -> DataFrame:
    """Per hour from the first to the last hour: rows, money and frauds, zeros included.

    The hours are numbered from 1970.  Only the first and last number are read back;
    the numbers between them are made in parallel, so one far-off timestamp gives a
    long series but no large row.
    """
    rows = silver.where(F.col("datetime").isNotNull())
    hourly = materialize(rows.groupBy(F.floor(clock_seconds("datetime") / 3600).alias("id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("amount").alias("total_amount"),
        count_where(F.col("is_fraud")).alias("frauds"),
    ))
    first, last = hourly.agg(F.min("id"), F.max("id")).first()
    hours = silver.sparkSession.range(0 if first is None else first, 0 if last is None else last + 1)
    joined = hours.join(hourly, "id", "left")
    # Added in two parts, because one call takes no more than 2^31 hours.
    day = F.timestamp_add("DAY", F.floor(F.col("id") / 24).cast("int"), ntz_literal(EPOCH))
    return joined.select(
        F.timestamp_add("HOUR", F.pmod("id", F.lit(24)).cast("int"), day).alias("hour"),
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(38,2)")).alias("total_amount"),
        F.coalesce("frauds", F.lit(0).cast("bigint")).alias("frauds"),
    )


def merchant_daily_revenue(silver: DataFrame) -> DataFrame:
    """Payments received per merchant and day, with distinct payers.

    The distinct count is planned as a grouping by (merchant, day, payer) first,
    which spreads the hot merchant's rows over many tasks by payer.
    """
    rows = silver.where(
        (standardize_type("type") == "PAYMENT")
        & F.col("name_dest").startswith("M")
        & F.col("datetime").isNotNull()
    )
    return rows.groupBy(
        F.col("name_dest").alias("merchant"), F.to_date("datetime").alias("day")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        money_sum("amount").alias("revenue"),
        F.count_distinct("name_orig").cast("bigint").alias("payers"),
    )


def account_activity(silver: DataFrame) -> DataFrame:
    """Per account code: sent and received counts and amounts, frauds sent, first and last seen."""
    roles = silver.select(
        F.explode(F.array(
            F.struct(F.col("name_orig").alias("code"), F.lit(True).alias("sent")),
            F.struct(F.col("name_dest").alias("code"), F.lit(False).alias("sent")),
        )).alias("r"),
        "amount", "is_fraud", "datetime",
    ).select("r.code", "r.sent", "amount", "is_fraud", "datetime").where(F.col("code").isNotNull())
    sent = F.col("sent")
    return roles.groupBy(F.col("code").alias("account_code")).agg(
        F.count_if(sent).cast("bigint").alias("sent_count"),
        money_sum("amount", sent).alias("sent_amount"),
        F.count_if(~sent).cast("bigint").alias("received_count"),
        money_sum("amount", ~sent).alias("received_amount"),
        F.count_if(sent & _fraud()).cast("bigint").alias("fraud_sent"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def large_transfer_audit(silver: DataFrame, threshold: str = "200000.00") -> DataFrame:
    over = F.when(F.col("type") == "TRANSFER", F.col("amount") > F.lit(threshold).cast("decimal(18,2)")) \
        .otherwise(F.lit(False))
    return silver.groupBy(
        over.alias("over_threshold"), "is_flagged_fraud", "is_fraud"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def balance_errors(silver: DataFrame) -> DataFrame:
    """Per type: rows whose sender and receiver balances do not add up with the amount."""
    zero = F.lit(0).cast("decimal(18,2)")
    cash_in = F.col("type") == "CASH_IN"
    a, oo, no = F.col("amount"), F.col("old_balance_orig"), F.col("new_balance_orig")
    od, nd = F.col("old_balance_dest"), F.col("new_balance_dest")
    orig_checked = a.isNotNull() & oo.isNotNull() & no.isNotNull()
    orig_expected = F.when(cash_in, oo + a).otherwise(F.greatest(zero, oo - a))
    dest_checked = (
        F.coalesce(~F.col("name_dest").startswith("M"), F.lit(False))
        & a.isNotNull() & od.isNotNull() & nd.isNotNull()
    )
    dest_expected = F.when(cash_in, F.greatest(zero, od - a)).otherwise(od + a)
    return silver.groupBy("type").agg(
        F.count_if(orig_checked).cast("bigint").alias("orig_checked"),
        F.count_if(orig_checked & (no != orig_expected)).cast("bigint").alias("orig_errors"),
        F.count_if(dest_checked).cast("bigint").alias("dest_checked"),
        F.count_if(dest_checked & (nd != dest_expected)).cast("bigint").alias("dest_errors"),
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max (doubles)."""
    from txnlake.operators.profile import unpivot_columns

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("p")).select("p.*")
    skeleton = df.sparkSession.createDataFrame(
        [(c, None) for c in columns], "column_name string, v double"
    )
    stats = pairs.unionByName(skeleton).groupBy("column_name").agg(
        F.count("v").cast("bigint").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quarts = exact_quantiles(pairs, ["column_name"], "v", [0.25, 0.5, 0.75], prefix="__q")
    # One row per described column.
    out = stats.join(F.broadcast(quarts), "column_name", "left")
    return out.select(
        "column_name", "count", "mean", "std", "min",
        F.col("__q0").alias("p25"), F.col("__q1").alias("p50"), F.col("__q2").alias("p75"), "max",
    )


def amount_box_stats(silver: DataFrame, below: str = "1000000") -> DataFrame:
    """Box-plot numbers of amounts below ``below`` per fraud class."""
    rows = silver.where(
        (F.col("amount") < F.lit(below).cast("decimal(18,2)")) & F.col("is_fraud").isNotNull()
    ).select("is_fraud", F.col("amount").cast("double").alias("amount"))
    q = exact_quantiles(rows, ["is_fraud"], "amount", [0.25, 0.5, 0.75], prefix="__q")
    q = q.select(
        "is_fraud", F.col("__q0").alias("q1"), F.col("__q1").alias("median"), F.col("__q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # At most one row per label value: broadcast without a size check is safe.
    joined = rows.join(F.broadcast(q), "is_fraud")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    a = F.col("amount")
    whiskers = joined.groupBy("is_fraud", "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(F.when(a >= lo_fence, a)).alias("lower_whisker"),
        F.max(F.when(a <= hi_fence, a)).alias("upper_whisker"),
    )
    outliers = joined.join(
        F.broadcast(whiskers.select("is_fraud", "lower_whisker", "upper_whisker")), "is_fraud"
    ).groupBy("is_fraud").agg(
        F.count_if((a < F.col("lower_whisker")) | (a > F.col("upper_whisker"))).cast("bigint").alias("outliers")
    )
    return whiskers.join(F.broadcast(outliers), "is_fraud").select(
        "is_fraud", "rows", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def median_amount(silver: DataFrame, column: str = "amount"):
    """Exact median of the non-NULL values as decimal(18,2), rounded half-up; None if none."""
    bounds = quantile_bounds(silver.select(F.lit(1).alias("__g"), column), ["__g"], column, [0.5])
    row = bounds.select(
        ((F.col("lo") + F.col("hi")) / F.lit(2)).cast("decimal(18,2)").alias("m")
    ).first()
    return None if row is None else row["m"]


def impute_median(silver: DataFrame, column: str = "amount", flag: str = "amount_imputed") -> DataFrame:
    """Fill missing ``column`` with the exact median of the known values and flag the filled rows."""
    m = median_amount(silver, column)
    if m is None:
        return silver.withColumn(flag, F.lit(False))
    missing = F.col(column).isNull()
    return silver.withColumn(flag, missing).withColumn(
        column, F.coalesce(F.col(column), F.lit(m).cast("decimal(18,2)"))
    ).select(*silver.columns, flag)


def encode_categories(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column and value: a code (0..n-1 in code-point order, -1 for NULL) and rows."""
    from txnlake.operators.keys import with_row_index
    from txnlake.operators.profile import unpivot_columns

    counts = unpivot_columns(silver, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    known = counts.where(F.col("value").isNotNull())
    indexed = with_row_index(known, ["column_name", "value"], "__pos")
    starts = indexed.groupBy("column_name").agg(F.min("__pos").alias("__start"))
    # One row per encoded column.
    coded = indexed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("__pos") - F.col("__start")).cast("int").alias("code"), "rows"
    )
    nulls = counts.where(F.col("value").isNull()).select(
        "column_name", "value", F.lit(-1).cast("int").alias("code"), "rows"
    )
    return coded.unionByName(nulls)
