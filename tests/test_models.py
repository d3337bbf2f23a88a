"""The fraud model: leakage-free features, ranking quality and threshold laws."""

from __future__ import annotations

from txnlake.jobs import models
from txnlake.operators import ml
from txnlake.session import read_table


def test_features_leave_out_the_fraud_flags():
    assert not any("flag" in f or "fraud" in f for f in ml.FEATURES)


def test_model_ranks_frauds_above_chance(spark, sf001):
    result = models.train_fraud_model(spark, sf001).collect()[0]
    assert result.test_rows > 0 and result.test_frauds > 0
    assert result.area_under_pr > result.test_frauds / result.test_rows


def test_threshold_report_is_monotone(spark, sf001):
    rows = sorted(models.fraud_threshold_report(spark, sf001).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for a, b in zip(rows, rows[1:]):
        assert b.predicted <= a.predicted
        assert (b.recall or 0) <= (a.recall or 0)


def test_scores_are_probabilities_and_unscorable_rows_stay_null(spark, sf001):
    scored = models.score_fraud_batch(spark, sf001)
    bad = scored.where("fraud_score < 0 OR fraud_score > 1").count()
    assert bad == 0
    assert scored.where("amount IS NULL AND fraud_score IS NOT NULL").count() == 0
    assert scored.where("fraud_score IS NOT NULL AND is_fraud_predicted <> (fraud_score >= 0.5)").count() == 0


def test_rows_to_score_are_computed_once(spark, sf001):
    silver = read_table(spark, sf001, "txn_silver")
    scored = ml.score(ml.fit_fraud_model(ml.labelled(silver)[0]), silver)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
