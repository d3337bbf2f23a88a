"""Physical plans: what a large input needs from them.

No Cartesian products or nested-loop joins, no row-at-a-time Python, predicates
pushed into the Parquet scan, and only the needed columns read.
"""

from __future__ import annotations

import pytest

from txnlake.jobs import analytics, landing, silver

LAZY_REPORTS = [
    landing.drop_missing_required, landing.describe_categorical, landing.null_counts,
    landing.duplicate_audit, landing.quality_scorecard, landing.landing_file_summary,
    landing.redelivered_rows_audit, landing.late_arrival_report, landing.quarantine_invalid_rows,
    silver.class_balance, silver.type_frequency, silver.fraud_by_day, silver.hourly_volume_series,
    silver.top_receivers_by_amount, silver.merchant_daily_revenue, silver.account_activity_summary,
    silver.transfer_then_cashout_pairs, silver.prior_day_sender_activity, silver.fraud_features,
    silver.large_transfer_flag_audit, silver.balance_consistency_errors,
    analytics.approx_amount_quantiles,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=lambda f: f.__name__)
def test_no_cross_products_or_python_rows(spark, sf001, report):
    text = plan_text(report(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, (node, text[:2000])


def test_required_fields_filter_reaches_the_scan(spark, sf001):
    text = plan_text(landing.drop_missing_required(spark, sf001))
    assert "PushedFilters: [IsNotNull(step), Not(EqualTo(step,))" in text


def test_top_receivers_reads_only_two_columns(spark, sf001):
    text = plan_text(silver.top_receivers_by_amount(spark, sf001))
    assert "ReadSchema: struct<amount:decimal(18,2),name_dest:string>" in text


def test_transfer_pairs_join_on_account_and_amount(spark, sf001):
    text = plan_text(silver.transfer_then_cashout_pairs(spark, sf001))
    assert "SortMergeJoin [mule" in text or "BroadcastHashJoin [mule" in text or "ShuffledHashJoin [mule" in text
