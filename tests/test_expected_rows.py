"""Reports over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from txnlake.functions.parsing import standardize_type, standardize_type_sql
from txnlake.operators import activity, fraud
from txnlake.plans.cleaning import CleaningReport, clean_to_silver
from txnlake.schemas import LANDING_SCHEMA, LEDGER_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA

NOON = dt.datetime(2025, 1, 1, 12)
GOOD = dict(step="10", type="PAYMENT", amount="30.50", nameOrig="C11", oldbalanceOrg="100.00", newbalanceOrig="69.50",
            nameDest="M22", newbalanceDest="", isFraud="0", isFlaggedFraud="0")
BEYOND = dict(step="745", newbalanceOrig="0.00")
# What differs from GOOD, the file, and the hours after noon at which it landed.
LANDED = [
    ({}, "a.csv", 0),
    ({}, "a.csv", 0),
    (dict(step="7", type=" transfer ", amount="1.5E2", newbalanceOrig="0"), "a.csv", 0),
    ({}, "b.csv", 1),
    (BEYOND, "b.csv", 1),
    (BEYOND, "c.csv", 1),
    (dict(type="CASH_IN", amount="20", newbalanceOrig="120.0", isFraud="true", nameOrig=" C1"), "c.csv", 1),
    (dict(type="REFUND", amount="abc", step="", nameDest=None, isFlaggedFraud="2"), "c.csv", 1),
]


@pytest.fixture(scope="module")
def landing(spark):
    rows = [tuple({**GOOD, **change}.get(c) for c in LEDGER_COLUMNS) + (file, NOON + dt.timedelta(hours=late))
            for change, file, late in LANDED]
    return spark.createDataFrame(rows, LANDING_SCHEMA).cache()


def silver(spark, *rows):
    """Silver rows from dicts; money as text, ``hour`` counts from noon."""
    def value(row, column):
        if column == "datetime":
            return None if row.get("hour") is None else NOON + dt.timedelta(hours=row["hour"])
        v = row.get(column)
        return Decimal(v) if v is not None and ("amount" in column or "balance" in column) else v

    return spark.createDataFrame([tuple(value(r, c) for c in SILVER_COLUMNS) for r in rows], SILVER_SCHEMA)


def found(df):
    return Counter(tuple(r) for r in df.collect())


def test_balances_that_do_not_add_up(spark):
    def row(kind, amount, old, new, dest, old_dest, new_dest):
        return dict(type=kind, amount=amount, old_balance_orig=old, new_balance_orig=new, name_dest=dest,
                    old_balance_dest=old_dest, new_balance_dest=new_dest)

    rows = silver(
        spark, row("CASH_IN", "5", "10", "15", "C2", "3", "0"), row("CASH_IN", "5", "10", "5", "C2", "3", "-2"),
        row("DEBIT", "20", "10", "0", "M2", "1", "1"), row("DEBIT", "20", "10", "0.01", "C2", "1", "21"),
        row("DEBIT", None, "10", "0", "C2", "1", "21"),
    )
    assert found(activity.balance_errors(rows)) == Counter([("CASH_IN", 2, 1, 2, 1), ("DEBIT", 2, 1, 1, 0)])


def test_flags_of_large_transfers(spark):
    def row(kind, amount, flagged=False):
        return dict(type=kind, amount=amount, is_flagged_fraud=flagged, is_fraud=True)

    rows = silver(spark, row("TRANSFER", "200000.00"), row("TRANSFER", "200000.01", True), row("TRANSFER", "200000.01", True),
                  row("TRANSFER", None, None), row("transfer", "300000.00"))
    assert found(activity.large_transfer_audit(rows)) == Counter([(False, False, True, 2), (True, True, True, 2), (None, None, True, 1)])


def test_activity_and_features_of_the_day_before(spark):
    sent = [("C1", 0, "1.00"), ("C1", 0, "1.00"), ("C1", 1, None), ("C1", 24, "4.00"), ("C1", 25, "8.00"), (None, 1, "1.00"), ("C1", None, "1.00")]
    rows = silver(spark, *(dict(type=" cash-out ", name_orig=s, name_dest="M1", hour=h, amount=a, old_balance_orig="4.00",
                                new_balance_orig="0.00", is_fraud=False) for s, h, a in sent))
    prior = fraud.prior_activity(rows)
    assert Counter((r.name_orig, r.datetime and (r.datetime - NOON) // dt.timedelta(hours=1), r.prior_count, str(r.prior_amount))
                   for r in prior.collect()) == Counter([
        ("C1", 0, 0, "0.00"), ("C1", 0, 0, "0.00"), ("C1", 1, 2, "2.00"), ("C1", 24, 3, "2.00"), ("C1", 25, 2, "4.00"),
        (None, 1, 0, "0.00"), ("C1", None, 0, "0.00"),
    ])
    features = {(r.hour_of_day, r.amount): r for r in fraud.fraud_features(rows).collect()}
    assert tuple(features[12, Decimal("4.00")]) == (
        "CASH_OUT", Decimal("4.00"), NOON + dt.timedelta(days=1), 12, Decimal("0.00"), None, True, True, 3, False,
    )
    assert features[13, None].orig_error is None and not features[13, None].emptied
    assert features[13, Decimal("8.00")].orig_error == Decimal("-4.00")


def test_type_rule_is_the_same_in_saved_models(spark):
    texts = spark.createDataFrame([("\t cash-in \n",), ("Debit",), (" a b ",), ("",), (None,)], "type string")
    want = ["CASH_IN", "DEBIT", "A B", "", None]
    assert [r[0] for r in texts.select(standardize_type("type")).collect()] == want
    assert [r[0] for r in texts.selectExpr(standardize_type_sql("type")).collect()] == want


def test_funnel_counts_rows_of_which_none_is_complete(spark, landing, tmp_path):
    incomplete = landing.where("nameDest IS NULL")
    assert clean_to_silver(incomplete, str(tmp_path / "none")) == CleaningReport(1, 0, 0)
    assert clean_to_silver(landing, str(tmp_path / "some")) == CleaningReport(8, 7, 4)
