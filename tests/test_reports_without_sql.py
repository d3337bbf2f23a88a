"""Reports that have no SQL statement: checked against direct computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnlake.jobs import landing, star
from txnlake.session import read_table


def test_schema_report_lists_every_column_with_types_and_counts(spark, sf0001):
    rows = {(r.table_name, r.column_name): r for r in star.schema_report(spark, sf0001).collect()}
    silver = read_table(spark, sf0001, "txn_silver")
    assert len([k for k in rows if k[0] == "txn_silver"]) == len(silver.columns)
    assert rows[("txn_silver", "amount")].data_type == "decimal(18,2)"
    assert rows[("txn_silver", "datetime")].data_type == "timestamp_ntz"
    assert rows[("txn_landing", "landed_at")].data_type == "timestamp"
    assert rows[("txn_types", "type_id")].position == 1
    assert rows[("txn_silver", "amount")].non_null == silver.where("amount IS NOT NULL").count()


def test_exploration_run_covers_every_section(spark, sf0001):
    found = landing.explore_ledger(spark, sf0001)
    sections = {r.section for r in found.select("section").distinct().collect()}
    assert sections == {
        "shape", "schema", "text_summary", "money_summary", "missing_values", "empty_values",
        "duplicates", "class_balance", "type_distribution", "derived_hour", "derived_log_amount",
    }
    rows = found.where("section = 'shape' AND metric = 'rows'").first().value
    assert int(rows) == read_table(spark, sf0001, "txn_landing").count()
    dup = {r.metric: int(r.value) for r in found.where("section = 'duplicates'").collect()}
    assert dup["rows"] - dup["distinct_ledger_rows"] == dup["ledger_duplicates"]
    assert found.where(F.col("value").isNull() & (F.col("section") == "shape")).count() == 0
