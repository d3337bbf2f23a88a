"""Tables behind dashboards: a snapshot with all subtotals, and statistics for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.jobs import sqltext as q
from txnlake.operators import dashboard
from txnlake.session import new_run_dir, read_table
from txnlake.sources.sinks import read_current, write_parquet, write_version


def dashboard_snapshot(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Refresh the dashboards' snapshot and return it as readers see it.

    Each refresh is a new version of the table at ``base`` (by default in a fresh folder), which
    readers see only once it is complete.
    """
    base = base or f"{new_run_dir(spark, 'dashboards')}/snapshot"
    write_version(dashboard.snapshot(read_table(spark, tables_dir, "txn_silver")), base)
    return read_current(spark, base)


DASHBOARD_SNAPSHOT_SQL = f"""
WITH t AS (
    SELECT datetime::DATE AS day, {q.std_type("type")} AS transaction_type, name_orig, amount, coalesce(is_fraud, false) AS f,
        CASE WHEN starts_with(name_dest, 'M') THEN 'merchant' ELSE 'customer' END AS receiver_kind
    FROM txn_silver
)
SELECT grouping(day) = 1 AS all_days, grouping(transaction_type) = 1 AS all_types, grouping(receiver_kind) = 1 AS all_receivers,
    day, transaction_type, receiver_kind, count(*) AS transactions, count_if(f)::BIGINT AS frauds,
    coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount, coalesce(sum(amount) FILTER (f), 0)::DECIMAL(38,2) AS fraud_amount,
    count(DISTINCT name_orig) AS senders, count_if(f) / count(*) AS fraud_rate
FROM t GROUP BY CUBE (day, transaction_type, receiver_kind)
"""


def date_range_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts, totals and spread of amounts for every range of days, from stored daily summaries."""
    path = f"{new_run_dir(spark, 'summaries')}/daily"
    write_parquet(dashboard.daily_summaries(read_table(spark, tables_dir, "txn_silver")), path)
    return dashboard.every_range(spark.read.parquet(path))
