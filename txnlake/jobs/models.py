"""Fraud model jobs: train with a time split, choose a threshold, score new batches."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnlake.jobs import sqltext as q
from txnlake.operators import ml
from txnlake.operators.clean import to_silver
from txnlake.operators.drift import distribution_distances
from txnlake.session import new_run_dir, read_table
from txnlake.sources.sinks import write_parquet


def train_and_save(spark: SparkSession, tables_dir: str, name: str = "fraud_model") -> tuple[str, DataFrame]:
    """Fit the fraud model on Silver's training period, save it, and return (path, test rows)."""
    silver = read_table(spark, tables_dir, "txn_silver")
    train, test = ml.labelled(silver)
    model = ml.fit_fraud_model(train)
    path = f"{new_run_dir(spark, name)}/model"
    model.write().overwrite().save(path)
    return path, test


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, and report the area under the precision-recall curve on the later period.

    Without a row to learn from nothing is saved, and there is no area.
    """
    train, test = ml.labelled(read_table(spark, tables_dir, "txn_silver"))
    known = not train.where(ml.SCORABLE).isEmpty()
    result = ml.evaluate(PipelineModel.load(train_and_save(spark, tables_dir)[0]) if known else None, test)
    return spark.createDataFrame(
        [(result.test_rows, result.test_frauds, result.area_under_pr)],
        "test_rows bigint, test_frauds bigint, area_under_pr double",
    )


def fraud_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the saved model on the test period at thresholds 0.1 to 0.9."""
    path, test = train_and_save(spark, tables_dir)
    return ml.threshold_table(PipelineModel.load(path), test)


def score_fraud_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the cleaned landed batch with the saved model and write the scored rows."""
    path, _ = train_and_save(spark, tables_dir)
    batch = to_silver(read_table(spark, tables_dir, "txn_landing"))
    scored = ml.score(PipelineModel.load(path), batch)
    out = f"{new_run_dir(spark, 'scored')}/txn_scored"
    write_parquet(scored, out)
    return spark.read.parquet(out)


def select_fraud_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Compare a random forest with boosted trees on a validation period and save the better one.

    Later jobs load it from ``path`` (by default in a fresh folder) with ``PipelineModel.load``.
    """
    ranked = ml.compare_models(read_table(spark, tables_dir, "txn_silver"))
    if ranked[0].model is not None:
        ranked[0].model.write().overwrite().save(path or f"{new_run_dir(spark, 'selected_model')}/model")
    rows = [(
        c.kind, c.validation.test_rows, c.validation.test_frauds, c.test.test_rows, c.test.test_frauds,
        c.validation.area_under_pr, c.test.area_under_pr, c is ranked[0],
    ) for c in ranked]
    return spark.createDataFrame(
        rows, "model string, validation_rows bigint, validation_frauds bigint, test_rows bigint, test_frauds bigint, "
        "validation_area double, test_area double, is_chosen boolean",
    )


def scoring_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the batch to be scored has moved from the rows that the fraud model learned from, per feature."""
    training, _ = ml.labelled(read_table(spark, tables_dir, "txn_silver"))
    return distribution_distances(training, to_silver(read_table(spark, tables_dir, "txn_landing")))


def _scoring_drift_sql() -> str:
    money = {"amount": "amount", "old_balance_orig": "oldbalanceOrg", "new_balance_orig": "newbalanceOrig",
             "old_balance_dest": "oldbalanceDest", "new_balance_dest": "newbalanceDest"}
    batch = ", ".join(f'{q.money(raw)} AS {name}' for name, raw in money.items())
    sides = f"""
training AS (SELECT {q.std_type("type")} AS transaction_type, hour(datetime) AS hour_of_day, {", ".join(money)}
    FROM txn_silver WHERE is_fraud IS NOT NULL AND datetime < TIMESTAMP '2025-01-25'),
landed AS (SELECT DISTINCT {q.LEDGER} FROM txn_landing WHERE {q.complete()}),
batch AS (SELECT {q.std_type("type")} AS transaction_type, hour({q.step_datetime("step")}) AS hour_of_day, {batch} FROM landed)"""
    parts = []
    for name in ("transaction_type", "hour_of_day", *money):
        distance = "max(abs(ct / nullif(nt, 0) - cb / nullif(nb, 0)))" if name in money else "sum(abs(t / nullif(nt, 0) - b / nullif(nb, 0))) / 2"
        parts.append(f"""
SELECT '{name}' AS feature, any_value(nt) AS training_values, (SELECT count(*) - count({name}) FROM training) AS training_missing,
    any_value(nb) AS batch_values, (SELECT count(*) - count({name}) FROM batch) AS batch_missing, {distance} AS distance
FROM (SELECT v, t, b, sum(t) OVER (ORDER BY v) AS ct, sum(b) OVER (ORDER BY v) AS cb, (SELECT count({name}) FROM training) AS nt,
        (SELECT count({name}) FROM batch) AS nb
    FROM (SELECT v, sum(t) AS t, sum(b) AS b FROM (SELECT {name} AS v, 1 AS t, 0 AS b FROM training UNION ALL SELECT {name}, 0, 1 FROM batch)
        WHERE v IS NOT NULL GROUP BY v))""")
    return "WITH " + sides + "UNION ALL".join(parts)


SCORING_DRIFT_REPORT_SQL = _scoring_drift_sql()
