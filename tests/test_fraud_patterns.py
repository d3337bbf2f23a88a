"""Pairs of transfer and cash-out, hourly series and segments on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txnlake.operators import activity, fraud, segments
from txnlake.schemas import SILVER_SCHEMA

START = dt.datetime(2025, 1, 3, 5)


def silver(spark, rows):
    """Silver rows of (type, amount, sender, receiver, hours after START or None)."""
    return spark.createDataFrame([
        (kind, Decimal(amount), sender, None, None, receiver, None, None, False, False,
         None if hours is None else START + dt.timedelta(hours=hours))
        for kind, amount, sender, receiver, hours in rows
    ], SILVER_SCHEMA)


def test_cashouts_pair_with_transfers_up_to_a_day_before(spark):
    rows = [("TRANSFER", "7.00", "C1", "C2", 0), ("TRANSFER", "7.00", "C9", "C2", 0), ("TRANSFER", "7.00", "C1", "C2", None)]
    rows += [("CASH_OUT", "7.00", "C2", f"C{100 + h}", h) for h in range(-2, 50)]
    rows += [("CASH_OUT", "7.01", "C2", "C3", 1), ("CASH_OUT", "7.00", "C4", "C3", 1), ("CASH_OUT", "7.00", "C2", "C3", None)]
    found = sorted((r.victim, r.cashout_dest) for r in fraud.transfer_cashout_pairs(silver(spark, rows)).collect())
    assert found == sorted((v, f"C{100 + h}") for v in ("C1", "C9") for h in range(25))


def test_hourly_series_has_every_hour_once(spark):
    rows = silver(spark, [("PAYMENT", "2.00", "C1", "M1", -50_000 * 24), ("PAYMENT", "3.00", "C1", "M1", 0),
                          ("PAYMENT", "4.00", "C1", "M1", 0), ("PAYMENT", "5.00", "C1", "M1", None)])
    series = activity.hourly_series(rows)
    assert series.count() == series.select("hour").distinct().count() == 50_000 * 24 + 1
    full = {r.hour: (r.transactions, r.total_amount) for r in series.where("transactions > 0").collect()}
    assert full == {START: (2, Decimal("7.00")), START - dt.timedelta(days=50_000): (1, Decimal("2.00"))}
    assert activity.hourly_series(rows.limit(0)).count() == 0


def test_segments_take_senders_with_negative_totals(spark):
    rows = silver(spark, [("DEBIT", f"{i}.00", f"C{i}", "C0", i) for i in (-5, -1, 0, 1, 2, 3, 50, 60)])
    found = {r.account_code: r.segment for r in segments.segment_senders(rows, 2).collect()}
    assert len(found) == 8 and set(found.values()) == {0, 1}
