"""Fraud scoring with MLlib: features, time-split training, saved model, scoring.

The saved model is one ``PipelineModel``: a SQL stage that derives the features
from Silver columns, an assembler and a gradient-boosted tree classifier.  A
batch job and a streaming job can therefore load it and score Silver-shaped
rows without sharing any Python code.  Features use only the row itself, so a
row's score never depends on which other rows share its batch.  Both fraud
flags stay out of the features; the label is weighted so the rare fraud class
carries as much weight as the legitimate one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import ntz_literal, standardize_type_sql
from txnlake.schemas import KNOWN_TYPES

# Start of the period on which candidate models are compared.
VALIDATION_START = _dt.datetime(2025, 1, 19, 0, 0, 0)
# Start of the test period: rows at or after it are held out.
TEST_START = _dt.datetime(2025, 1, 25, 0, 0, 0)
# A row is predicted fraud when its score reaches this value.
DECISION_THRESHOLD = 0.5

FEATURES = (
    [f"type_{t.lower()}" for t in KNOWN_TYPES]
    + ["amount_d", "log_amount", "old_orig", "new_orig", "old_dest", "new_dest", "dest_missing",
       "orig_error", "dest_error", "emptied", "dest_is_merchant", "hour_of_day"]
)

# Scorable rows: the sender side and the time are known.
SCORABLE = "amount IS NOT NULL AND old_balance_orig IS NOT NULL AND new_balance_orig IS NOT NULL " \
           "AND datetime IS NOT NULL AND type IS NOT NULL"


def _feature_sql() -> str:
    """Every row gets all features; a value that is missing, as in rows that can't be scored, counts as 0."""
    types = {f"type_{t.lower()}": f"{standardize_type_sql('type')} = '{t}'" for t in KNOWN_TYPES}
    features = types | {
        "amount_d": "amount",
        "log_amount": "ln(1 + greatest(CAST(amount AS DOUBLE), 0))",
        "old_orig": "old_balance_orig",
        "new_orig": "new_balance_orig",
        "old_dest": "old_balance_dest",
        "new_dest": "new_balance_dest",
        "dest_missing": "old_balance_dest IS NULL OR new_balance_dest IS NULL",
        "orig_error": "old_balance_orig - amount - new_balance_orig",
        "dest_error": "old_balance_dest + amount - new_balance_dest",
        "emptied": "amount > 0 AND old_balance_orig = amount AND new_balance_orig = 0",
        "dest_is_merchant": "startswith(name_dest, 'M')",
        "hour_of_day": "hour(datetime)",
    }
    columns = ", ".join(f"coalesce(CAST({value} AS DOUBLE), 0) AS {name}" for name, value in features.items())
    return f"SELECT *, {columns} FROM __THIS__"


def labelled(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows before TEST_START, test rows from it on), labelled rows only."""
    rows = silver.where(F.col("is_fraud").isNotNull() & F.col("datetime").isNotNull())
    start = ntz_literal(TEST_START)
    return rows.where(F.col("datetime") < start), rows.where(F.col("datetime") >= start)


def _weighted(train: DataFrame) -> DataFrame:
    counts = {r["is_fraud"]: r["n"] for r in train.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(True, 0), counts.get(False, 0)
    w_pos = (neg / pos) if pos else 1.0
    return train.withColumn("label", F.col("is_fraud").cast("double")).withColumn(
        "weight", F.when(F.col("is_fraud"), F.lit(float(w_pos))).otherwise(F.lit(1.0))
    )


def _classifier(kind: str, seed: int):
    columns = {"labelCol": "label", "featuresCol": "features", "weightCol": "weight", "seed": seed}
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=60, maxDepth=8, **columns)
    return GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, **columns)


def fit_fraud_model(train: DataFrame, kind: str = "boosted_trees", seed: int = 11) -> PipelineModel:
    """A model of ``kind`` "boosted_trees" or "random_forest"; ``train`` must have a row that can be scored."""
    if train.where(SCORABLE).isEmpty():
        raise ValueError("no labelled row before the test period has the values that a fraud model learns from")
    stages = [
        SQLTransformer(statement=_feature_sql()),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        _classifier(kind, seed),
    ]
    return Pipeline(stages=stages).fit(_weighted(train).where(SCORABLE))


def score(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """``rows`` with fraud_score (probability of fraud) and is_fraud_predicted.

    Rows without the values the model needs keep NULL score and prediction.  All rows
    pass through the model together, so that whatever made them is computed once.
    """
    fraud = F.when(F.expr(SCORABLE), vector_to_array("probability")[1])
    return model.transform(rows).select(*rows.columns, fraud.alias("fraud_score")).withColumn(
        "is_fraud_predicted", F.col("fraud_score") >= F.lit(threshold)
    )


@dataclass(frozen=True)
class Evaluation:
    test_rows: int
    test_frauds: int
    area_under_pr: float | None


def evaluate(model: PipelineModel | None, test: DataFrame) -> Evaluation:
    """Rows, frauds and area under the precision-recall curve; rows that can't be scored rank last.

    Without a model, or frauds and other rows to tell apart, there is no area.
    """
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f")).first()
    n, f = int(counts["n"]), int(counts["f"] or 0)
    aupr = None
    if model is not None and f > 0 and n > f:
        scored = score(model, test).select(
            F.col("is_fraud").cast("double").alias("label"), F.coalesce("fraud_score", F.lit(0.0)).alias("fraud_score")
        )
        aupr = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", metricName="areaUnderPR").evaluate(scored)
    return Evaluation(n, f, aupr)


def threshold_table(model: PipelineModel, test: DataFrame,
                    thresholds=tuple(round(0.1 * i, 1) for i in range(1, 10))) -> DataFrame:
    """Predicted rows, true positives, precision and recall per score threshold, in one pass."""
    scored = score(model, test)
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    s = F.col("fraud_score")
    aggs = [F.count_if(fraud).alias("__frauds")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(s >= t).alias(f"__p{i}"))
        aggs.append(F.count_if((s >= t) & fraud).alias(f"__tp{i}"))
    stats = scored.agg(*aggs)
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"__p{i}").cast("bigint").alias("predicted"),
                 F.col(f"__tp{i}").cast("bigint").alias("true_positives"), F.col("__frauds").alias("__frauds"))
        for i, t in enumerate(thresholds)
    ])).alias("r")).select("r.*")
    return rows.select(
        "threshold", "predicted", "true_positives",
        F.when(F.col("predicted") > 0, F.col("true_positives") / F.col("predicted")).alias("precision"),
        F.when(F.col("__frauds") > 0, F.col("true_positives") / F.col("__frauds")).alias("recall"),
    )


@dataclass(frozen=True)
class Candidate:
    """A fitted model (None without frauds to learn from) and how it does on the two later periods."""

    kind: str
    model: PipelineModel | None
    validation: Evaluation
    test: Evaluation


def compare_models(silver: DataFrame, kinds: Sequence[str] = ("random_forest", "boosted_trees")) -> list[Candidate]:
    """Candidates fitted before VALIDATION_START, the one with the highest validation area first.

    The test period only shows how they would have done; it plays no part in the order.
    """
    before, test = labelled(silver)
    start = ntz_literal(VALIDATION_START)
    train, validation = before.where(F.col("datetime") < start), before.where(F.col("datetime") >= start)
    learnable = not train.where(F.col("is_fraud")).where(SCORABLE).isEmpty()
    found = []
    for kind in kinds:
        model = fit_fraud_model(train, kind) if learnable else None
        found.append(Candidate(kind, model, evaluate(model, validation), evaluate(model, test)))
    return sorted(found, key=lambda c: -1.0 if c.validation.area_under_pr is None else c.validation.area_under_pr, reverse=True)
