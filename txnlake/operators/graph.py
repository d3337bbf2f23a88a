"""Connected components of an account graph with the large-star / small-star rounds.

Each round is two aggregations and two joins over the edge list, so it scales
with the edges, not with the size of the largest component, and needs only
O(log^2 n) rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014).  Edges are checkpointed after every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.session import materialize


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, each once."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of each ``u``.

    The minima are computed first and joined as a table of their own, so that Spark can
    split the pairs of a hub node over several tasks.
    """
    return pairs.join(materialize(pairs.groupBy("u").agg(F.min("v").alias("m"))), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node u links its larger neighbours to the smallest node of u's neighbourhood.
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    larger = _with_smallest(both).where("v > u")
    return _normalized(larger.select(F.col("v").alias("a"), F.least("u", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node u links itself and its smaller neighbours to the smallest of them.
    linked = _with_smallest(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return _normalized(
        linked.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a smallest one or linked to just one, which itself is smallest."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("top"), F.lit(0).alias("low")),
                                          F.struct(F.col("b").alias("n"), F.lit(0).alias("top"), F.lit(1).alias("low")))).alias("e"))
    roles = ends.groupBy("e.n").agg(F.max("e.top").alias("top"), F.sum("e.low").alias("low"))
    return roles.where(F.col("top") + F.col("low") > 1).isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component, component_size) for every endpoint of ``edges``.

    ``component`` is the smallest node of the component; an edge from a node to
    itself makes the node a component of its own.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current = materialize(_normalized(pairs))
    while not _all_stars(current):
        current = materialize(_small_star(materialize(_large_star(current))))
    # Converged: every component is a star around its smallest node.
    leader = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    labelled = nodes.join(leader, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")


def mule_rings(silver: DataFrame) -> DataFrame:
    """Accounts linked by fraudulent money flows, grouped into connected rings."""
    fraud_edges = silver.where(F.coalesce(F.col("is_fraud"), F.lit(False)))
    comps = connected_components(fraud_edges, "name_orig", "name_dest")
    return comps.select(F.col("node").alias("account_code"), "component", "component_size")


def ring_summary(silver: DataFrame, rings: DataFrame) -> DataFrame:
    """Per mule ring: its accounts, fraudulent transactions, money moved, first and last fraud.

    Every fraud edge lies inside one ring, so edges are keyed to the ring of their
    sender; the ring table has one row per account and is joined, not broadcast.
    """
    fraud = silver.where(
        F.coalesce(F.col("is_fraud"), F.lit(False)) & F.col("name_orig").isNotNull() & F.col("name_dest").isNotNull()
    )
    keyed = fraud.join(
        rings.select(F.col("account_code").alias("name_orig"), "component", "component_size"), "name_orig"
    )
    return keyed.groupBy("component").agg(
        F.first("component_size").alias("accounts"),
        F.count(F.lit(1)).cast("bigint").alias("fraud_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("fraud_amount"),
        F.min("datetime").alias("first_fraud"),
        F.max("datetime").alias("last_fraud"),
    )
