"""Cleaning operators on small hand-built ledgers, including awkward rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnlake.operators import clean
from txnlake.schemas import CSV_SCHEMA, LEDGER_COLUMNS, SILVER_COLUMNS
from txnlake.sources.landing import LayoutError, check_layout, read_landing_csv
from txnlake.schemas import LANDING_SCHEMA


def raw(spark, rows):
    return spark.createDataFrame(rows, CSV_SCHEMA)


def row(**kw):
    base = dict(step="1", type="PAYMENT", amount="12.5", nameOrig="C77", oldbalanceOrg="100.0",
                newbalanceOrig="87.5", nameDest="M42", oldbalanceDest="0.0", newbalanceDest="0.0",
                isFraud="0", isFlaggedFraud="0")
    base.update(kw)
    return tuple(base[c] for c in LEDGER_COLUMNS)


def test_drop_missing_keeps_complete_and_blank_rows(spark):
    df = raw(spark, [row(), row(type=None), row(amount=None), row(nameOrig=""), row(nameOrig=" "),
                     row(oldbalanceDest=None)])
    out = clean.drop_missing(df)
    assert out.count() == 3
    assert {r.nameOrig for r in out.collect()} == {"C77", " "}


def test_drop_missing_with_no_columns_keeps_everything(spark):
    df = raw(spark, [row(type=None), row()])
    assert clean.drop_missing(df, []).count() == 2


def test_drop_missing_on_numeric_columns_does_not_compare_with_empty_text(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b")], "amount double, type string")
    assert clean.drop_missing(df, ["amount", "type"]).count() == 1


def test_drop_duplicates_is_exact_and_idempotent(spark):
    df = raw(spark, [row(), row(), row(amount="9839.640"), row(type=None), row(type=None)])
    once = clean.drop_exact_duplicates(df)
    assert once.count() == 3
    assert clean.drop_exact_duplicates(once).count() == 3


def test_fill_unknown_only_replaces_nulls(spark):
    df = raw(spark, [row(type=None), row(nameOrig=None), row(nameDest=None), row(type="")])
    out = clean.fill_unknown(df).collect()
    assert out[0].type == "UNKNOWN" and out[1].nameOrig == "UNKNOWN" and out[2].nameDest == "UNKNOWN"
    assert out[3].type == ""
    again = clean.fill_unknown(clean.fill_unknown(df)).collect()
    assert again == out


def test_step_to_timestamp_keeps_the_hour_in_any_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = raw(spark, [row(step="0"), row(step="24"), row(step="744"), row(step="-3"),
                         row(step="12.0"), row(step="7h"), row(step=" 10 ")])
        out = [r.datetime for r in clean.step_to_timestamp(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 2, 1),
                   dt.datetime(2024, 12, 31, 21), None, None, dt.datetime(2025, 1, 1, 10)]


def test_cast_types_exact_money_and_strict_flags(spark):
    df = raw(spark, [row(amount="1234567.89", isFraud="1", isFlaggedFraud="true"),
                     row(amount="1.234568E+07", isFraud=" FALSE ", isFlaggedFraud="2"),
                     row(amount="abc", isFraud="1.0", isFlaggedFraud=None),
                     row(amount="1,234.56"), row(amount="1.005")])
    out = clean.cast_ledger_types(df).collect()
    assert [r.amount for r in out] == [Decimal("1234567.89"), Decimal("12345680.00"), None, None, Decimal("1.01")]
    assert [r.isFraud for r in out[:3]] == [True, False, None]
    assert [r.isFlaggedFraud for r in out[:3]] == [True, None, None]
    types = dict(clean.cast_ledger_types(df).dtypes)
    assert types["amount"] == "decimal(18,2)" and types["datetime"] == "timestamp_ntz"


def test_to_silver_types_and_names(spark):
    df = raw(spark, [row(), row(), row(type=None)])
    silver = clean.to_silver(df)
    assert silver.columns == SILVER_COLUMNS
    assert silver.count() == 1


def test_equal_rows_spelled_differently_stay_apart(spark):
    df = raw(spark, [row(amount="181.0"), row(amount="181.00")])
    silver = clean.to_silver(df).collect()
    assert len(silver) == 2 and silver[0].amount == silver[1].amount


def test_rename_ignores_absent_columns(spark):
    df = spark.createDataFrame([("1", "C1")], "step string, nameOrig string")
    assert clean.rename_to_snake_case(df).columns == ["step", "name_orig"]


def test_log_amount_guards_the_domain(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("-1"),), (None,), (Decimal("-5"),)], "amount decimal(18,2)")
    assert [r.amount_log for r in clean.log_amount(df).collect()] == [0.0, None, None, None]


def test_merchant_balances_are_blanked(spark):
    df = spark.createDataFrame(
        [("M1", Decimal("1.00"), Decimal("2.00")), (" M1", Decimal("1.00"), Decimal("2.00"))],
        "name_dest string, old_balance_dest decimal(18,2), new_balance_dest decimal(18,2)")
    out = clean.mark_merchants(df).collect()
    assert out[0].is_merchant and out[0].old_balance_dest is None and out[0].new_balance_dest is None
    assert not out[1].is_merchant and out[1].old_balance_dest == Decimal("1.00")


def test_layout_check_rejects_renamed_columns():
    bad = LANDING_SCHEMA.fromJson(LANDING_SCHEMA.jsonValue())
    bad.fields[2].name = "amt"
    with pytest.raises(LayoutError):
        check_layout(bad, LANDING_SCHEMA)
    check_layout(LANDING_SCHEMA, LANDING_SCHEMA)


def test_csv_reader_fails_on_a_wrong_header(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text(",".join(LEDGER_COLUMNS) + "\n" + ",".join(["1", " PAYMENT", "", "C1", "1", "0", "M2", "", "", "0", "0"]) + "\n")
    rows = read_landing_csv(spark, str(good)).collect()
    assert rows[0].type == " PAYMENT" and rows[0].amount is None
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(["amount", "step"] + LEDGER_COLUMNS[2:]) + "\n" + ",".join(["1"] * 11) + "\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, str(bad)).collect()


def test_empty_table_gives_zero_funnel(spark):
    from txnlake.plans.cleaning import clean_to_silver

    empty = raw(spark, [])
    report = clean_to_silver(empty, str(spark.conf.get("spark.checkpoint.dir")) + "/empty-silver")
    assert (report.rows_in, report.rows_complete, report.rows_distinct) == (0, 0, 0)
