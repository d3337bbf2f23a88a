"""Account reports, dashboard tables and drift, against plain computations over small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from txnlake.jobs import dashboards, models, star
from txnlake.operators import activity, dashboard, drift, fraud, ml, segments
from txnlake.operators.running import running_sums
from txnlake.schemas import LEDGER_COLUMNS, SILVER_SCHEMA
from txnlake.session import new_run_dir, read_table
from txnlake.sources.landing import read_landing_csv

START = dt.datetime(2025, 1, 1)


def ledger(spark, rows):
    """Silver rows from (type, amount, sender, receiver, hour or None, is_fraud)."""
    return spark.createDataFrame([
        (kind, None if amount is None else Decimal(amount), sender, None, None, receiver, None, None, bad, False,
         None if hour is None else START + dt.timedelta(hours=hour))
        for kind, amount, sender, receiver, hour, bad in rows
    ], SILVER_SCHEMA)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_sums_go_on_over_partitions(spark, partitions):
    random = np.random.default_rng(4)
    rows = [(g, i, int(random.integers(-9, 10)) if random.random() < 0.9 else None) for g, n in (("a", 900), ("b", 3), (None, 40), ("c", 60)) for i in range(n)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g string, i int, n int").repartition(5)
        found = {(r.g, r.i): r.total for r in running_sums(df, ["g"], ["i"], {"total": "n"}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = defaultdict(int)
    for g, i, n in rows:
        total[g] += n or 0
        assert found.pop((g, i)) == total[g]
    assert not found


def edits(a, b):
    if a == b:
        return 0
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))) else None


def test_snapshot_is_replaced_as_a_whole(spark, sf0001):
    base = f"{new_run_dir(spark, 'dashboards')}/snapshot"
    first = dashboards.dashboard_snapshot(spark, sf0001, base)
    again = dashboards.dashboard_snapshot(spark, sf0001, base)
    assert first.count() == again.count() and first.inputFiles() != again.inputFiles()
    assert dashboard.snapshot(ledger(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_range_is_within_its_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "txn_silver").where("datetime IS NOT NULL").select("datetime", "amount", "name_orig", "name_dest", "is_fraud").toPandas()
    found = dashboards.date_range_statistics(spark, tables).toPandas()
    days = rows["datetime"].dt.date
    assert len(found) == days.nunique() * (days.nunique() + 1) // 2
    for r in found.iloc[::7].itertuples():
        part = rows[(days >= r.first_day) & (days <= r.last_day)]
        amounts = np.sort(part["amount"].dropna().astype(float))
        assert (r.transactions, r.frauds, r.total_amount) == (len(part), int(part["is_fraud"].eq(True).sum()), part["amount"].dropna().sum())
        for estimate, exact in ((r.senders, part["name_orig"].nunique()), (r.receivers, part["name_dest"].nunique())):
            assert abs(estimate - exact) <= (0.05 * exact if exact >= 100 else 0)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            low, high = np.searchsorted(amounts, value), np.searchsorted(amounts, value, "right")
            slack = max(1, 0.01 * len(amounts))
            assert low < high and low - slack <= q * len(amounts) <= high + slack


def test_distances_of_equal_and_disjoint_sets(spark):
    old = ledger(spark, [("PAYMENT", "1.00", "C1", "C2", h, False) for h in range(5)])
    new = ledger(spark, [("DEBIT", "2.00", "C1", "C2", h, False) for h in range(12, 15)])
    found = {r.feature: r for r in drift.distribution_distances(old, new).collect()}
    assert [found[f].distance for f in ("transaction_type", "hour_of_day", "amount")] == pytest.approx([1.0] * 3)
    assert found["old_balance_orig"].distance is None and found["old_balance_orig"].batch_missing == 3
    assert {r.distance for r in drift.distribution_distances(old, old).collect()} == {0.0, None}


def test_the_better_model_is_kept(spark, sf001):
    path = f"{new_run_dir(spark, 'chosen')}/model"
    rows = models.select_fraud_model(spark, sf001, path).collect()
    (chosen,) = [r for r in rows if r.is_chosen]
    assert {r.model for r in rows} == {"random_forest", "boosted_trees"} and chosen.validation_area == max(r.validation_area for r in rows)
    assert chosen.test_area > chosen.test_frauds / chosen.test_rows
    loaded = ml.PipelineModel.load(path)
    assert ml.score(loaded, read_table(spark, sf001, "txn_silver")).count() == read_table(spark, sf001, "txn_silver").count()
    nothing = ml.compare_models(ledger(spark, []))
    assert [c.validation.area_under_pr for c in nothing] == [None, None] and all(c.model is None for c in nothing)
    with pytest.raises(ValueError, match="no labelled row"):
        ml.fit_fraud_model(ledger(spark, []))


def test_hours_do_not_depend_on_the_time_zone(spark):
    # New York has no 02:00 on 2025-03-09, but the ledger's clock does.
    rows = ledger(spark, [("TRANSFER", "1.00", "C1", "C2", 67 * 24 + h, False) for h in (1, 2, 3)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.transactions for r in activity.hourly_series(rows).orderBy("hour").collect()] == [1, 1, 1]
        assert [r.prior_count for r in fraud.prior_activity(rows).orderBy("datetime").collect()] == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_segments_of_one_sender_or_none(spark):
    one = ledger(spark, [("TRANSFER", "1.00", "C1", "C2", 1, False)])
    assert [tuple(r) for r in segments.segment_senders(one).collect()] == [("C1", 0)]
    assert segments.segment_senders(ledger(spark, [])).count() == 0


def test_silver_without_days_is_counted(spark, tmp_path):
    ledger(spark, []).write.parquet(str(tmp_path / "txn_silver.parquet"))
    assert star.write_silver_by_day(spark, str(tmp_path)).count() == 0
    ledger(spark, [("DEBIT", "1.00", "C1", "C2", None, False)]).write.mode("overwrite").parquet(str(tmp_path / "txn_silver.parquet"))
    found = star.write_silver_by_day(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(None, 1)] and dict(found.dtypes)["day"] == "date"


def test_a_row_may_repeat_the_header(spark, tmp_path):
    header = ",".join(LEDGER_COLUMNS)
    (tmp_path / "x.csv").write_text("\n".join([header, header.lower(), ",".join("1" * 11)]) + "\n")
    assert read_landing_csv(spark, str(tmp_path / "x.csv")).count() == 2
