"""Fraud indicators and fraud-pattern detection over Silver and the star."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.parsing import clock_seconds, standardize_type
from txnlake.schemas import SUM_MONEY
from txnlake.session import materialize

EPOCH = _dt.datetime(1970, 1, 1)


def money_sum(c: Column | str, where: Column | None = None) -> Column:
    """Exact sum as decimal(38,2), 0.00 over no values."""
    value = F.col(c) if isinstance(c, str) else c
    if where is not None:
        value = F.when(where, value)
    return F.coalesce(F.sum(value), F.lit(0)).cast(SUM_MONEY)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def fraud_indicators(df: DataFrame, by: list[Column | str], amount: str = "amount",
                     label: Column | None = None) -> DataFrame:
    """transactions, frauds, total_amount, fraud_amount and fraud_rate per group."""
    is_fraud = label if label is not None else F.col("is_fraud")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(is_fraud).alias("frauds"),
        money_sum(amount).alias("total_amount"),
        money_sum(amount, is_fraud).alias("fraud_amount"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def fraud_by_type(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Fraud indicators per standardised type over the star's fact."""
    rows = fact.join(types, "type_id")
    return fraud_indicators(rows, [standardize_type("transaction_type").alias("transaction_type")])


def emptied_sender(amount: str = "amount", old: str = "old_balance_orig",
                   new: str = "new_balance_orig") -> Column:
    """True when the row moves the sender's whole positive balance (false on NULLs)."""
    cond = (F.col(amount) > 0) & (F.col(old) == F.col(amount)) & (F.col(new) == 0)
    return F.coalesce(cond, F.lit(False))


def emptied_account_summary(silver: DataFrame) -> DataFrame:
    """For TRANSFER and CASH_OUT: rows, rows emptying the sender, and how many are fraud."""
    rows = silver.withColumn("transaction_type", standardize_type("type")).where(
        F.col("transaction_type").isin("TRANSFER", "CASH_OUT")
    )
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    emptied = emptied_sender()
    return rows.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(emptied).cast("bigint").alias("emptied_rows"),
        F.count_if(emptied & fraud).cast("bigint").alias("emptied_frauds"),
        F.count_if(fraud).cast("bigint").alias("frauds"),
    )


def transfer_cashout_pairs(silver: DataFrame, within_hours: int = 24) -> DataFrame:
    """Every TRANSFER t and CASH_OUT c where c's sender is t's receiver, with the same
    amount, and c happens 0 to ``within_hours`` hours after t.

    Time is cut into periods of ``within_hours``: a cash-out in reach of a transfer
    lies in the transfer's own period or the next one.  So the join is on (account,
    amount, period), and an account's rows meet only those near them in time.  NULL
    keys never match.
    """
    std = standardize_type("type")
    hours = F.floor(clock_seconds("datetime") / 3600)
    period = F.floor(hours / F.lit(within_hours))
    t = silver.where(std == "TRANSFER").select(
        F.col("name_orig").alias("victim"), F.col("name_dest").alias("mule"),
        F.col("amount").alias("amount"), F.col("datetime").alias("transfer_time"),
        F.col("is_fraud").alias("transfer_fraud"),
        F.explode(F.array(period, period + 1)).alias("__period"),
    )
    c = silver.where(std == "CASH_OUT").select(
        F.col("name_orig").alias("__c_mule"), F.col("amount").alias("__c_amount"),
        F.col("name_dest").alias("cashout_dest"), F.col("datetime").alias("cashout_time"),
        F.col("is_fraud").alias("cashout_fraud"), period.alias("__c_period"),
    )
    cond = (
        (F.col("mule") == F.col("__c_mule"))
        & (F.col("amount") == F.col("__c_amount"))
        & (F.col("__period") == F.col("__c_period"))
        & (F.col("cashout_time") >= F.col("transfer_time"))
        & (F.col("cashout_time") <= F.col("transfer_time") + F.expr(f"INTERVAL {within_hours} HOURS"))
    )
    return t.join(c, cond, "inner").select(
        "victim", "mule", "cashout_dest", "amount", "transfer_time", "cashout_time",
        "transfer_fraud", "cashout_fraud",
    )


def prior_activity(
    silver: DataFrame,
    account: str = "name_orig",
    time: str = "datetime",
    amount: str = "amount",
    hours: int = 24,
) -> DataFrame:
    """Add prior_count and prior_amount: the account's rows in [time - hours, time).

    Rows are first collapsed to one per (account, instant), so a very active
    account is windowed over its distinct instants rather than all its rows; the
    per-instant totals are then joined back.  Rows without account or time get
    0 and 0.00.
    """
    per_instant = (
        silver.where(F.col(account).isNotNull() & F.col(time).isNotNull())
        .groupBy(account, time)
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__amt"))
    )
    # Seconds on the zone-free clock: the distance between two instants.
    per_instant = per_instant.withColumn("__t", clock_seconds(time))
    w = Window.partitionBy(account).orderBy("__t").rangeBetween(-hours * 3600, -1)
    totals = per_instant.select(
        F.col(account).alias("__acct"), F.col(time).alias("__time"),
        F.coalesce(F.sum("__n").over(w), F.lit(0)).cast("bigint").alias("prior_count"),
        F.coalesce(F.sum("__amt").over(w), F.lit(0)).cast("decimal(38,2)").alias("prior_amount"),
    )
    joined = silver.join(
        totals,
        (F.col(account) == F.col("__acct")) & (F.col(time) == F.col("__time")),
        "left",
    )
    return joined.drop("__acct", "__time").withColumns({
        "prior_count": F.coalesce(F.col("prior_count"), F.lit(0).cast("bigint")),
        "prior_amount": F.coalesce(F.col("prior_amount"), F.lit(0).cast("decimal(38,2)")),
    })


def thefts(silver: DataFrame) -> DataFrame:
    """Fraudulent rows that take money from its owner.

    A mule that cashes out what a fraudulent transfer brought it, then or earlier, robs nobody.
    """
    fraud = silver.where("is_fraud")
    kind = standardize_type("type")
    mules = materialize(
        fraud.where(kind == "TRANSFER").groupBy(F.col("name_dest").alias("__mule")).agg(F.min("datetime").alias("__paid"))
    )
    # Without a match, or a time to compare, the fraud stays a theft.
    by_mule = (kind == "CASH_OUT") & (F.col("name_orig") == F.col("__mule")) & (F.col("__paid") <= F.col("datetime"))
    return fraud.join(mules, by_mule, "left_anti")


def fraud_features(silver: DataFrame) -> DataFrame:
    """Per-row fraud features from the row itself and its sender's previous 24 hours."""
    with_prior = prior_activity(silver)
    return with_prior.select(
        standardize_type("type").alias("transaction_type"),
        "amount",
        "datetime",
        F.hour("datetime").cast("int").alias("hour_of_day"),
        (F.col("old_balance_orig") - F.col("amount") - F.col("new_balance_orig"))
        .cast("decimal(38,2)").alias("orig_error"),
        (F.col("old_balance_dest") + F.col("amount") - F.col("new_balance_dest"))
        .cast("decimal(38,2)").alias("dest_error"),
        emptied_sender().alias("emptied"),
        F.coalesce(F.col("name_dest").startswith("M"), F.lit(False)).alias("dest_is_merchant"),
        "prior_count",
        "is_fraud",
    )
