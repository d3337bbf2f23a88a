"""Sketch-based, graph and segmentation analyses over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import graph, segments, sketches
from txnlake.session import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_silver")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per standardised type, rank error under 0.1% of rows."""
    return sketches.approx_percentiles(_silver(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders and receivers per day (within 5%, exact on small days)."""
    return sketches.approx_distinct_per_day(_silver(spark, tables_dir))


def approx_top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers taking at least 1% of all transactions, with counts within 0.1% of the total."""
    return sketches.heavy_hitters(_silver(spark, tables_dir), "name_dest")


def mule_ring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked by fraudulent flows, grouped into connected rings."""
    return graph.mule_rings(_silver(spark, tables_dir))


MULE_RING_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT name_orig AS a, name_dest AS b FROM txn_silver
  WHERE is_fraud AND name_orig IS NOT NULL AND name_dest IS NOT NULL
  UNION SELECT name_dest, name_orig FROM txn_silver
  WHERE is_fraud AND name_orig IS NOT NULL AND name_dest IS NOT NULL),
reach(node, comp) AS (SELECT a, a FROM e UNION SELECT e.b, reach.comp FROM reach JOIN e ON reach.node = e.a),
c AS (SELECT node, min(comp) AS component FROM reach GROUP BY node)
SELECT node AS account_code, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM c
"""


def segment_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five behaviour segments of sending accounts (stable k-means partition)."""
    return segments.segment_senders(_silver(spark, tables_dir), 5)


def mule_ring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mule ring: accounts, fraudulent transactions, money moved, first and last fraud."""
    silver = _silver(spark, tables_dir)
    return graph.ring_summary(silver, graph.mule_rings(silver))


MULE_RING_SUMMARY_SQL = """
WITH RECURSIVE e AS (
  SELECT name_orig AS a, name_dest AS b FROM txn_silver
  WHERE is_fraud AND name_orig IS NOT NULL AND name_dest IS NOT NULL
  UNION SELECT name_dest, name_orig FROM txn_silver
  WHERE is_fraud AND name_orig IS NOT NULL AND name_dest IS NOT NULL),
reach(node, comp) AS (SELECT a, a FROM e UNION SELECT e.b, reach.comp FROM reach JOIN e ON reach.node = e.a),
c AS (SELECT node, min(comp) AS component FROM reach GROUP BY node),
r AS (SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM c),
f AS (SELECT * FROM txn_silver WHERE is_fraud AND name_orig IS NOT NULL AND name_dest IS NOT NULL)
SELECT r.component, any_value(r.component_size)::BIGINT AS accounts, count(*)::BIGINT AS fraud_transactions,
       coalesce(sum(f.amount), 0)::DECIMAL(38,2) AS fraud_amount, min(f.datetime) AS first_fraud,
       max(f.datetime) AS last_fraud
FROM f JOIN r ON r.node = f.name_orig GROUP BY r.component
"""
