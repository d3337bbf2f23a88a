"""Approximate, graph, segmentation and quantile operators against brute force."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnlake.jobs import analytics
from txnlake.operators import activity, graph, sketches
from txnlake.operators.quantiles import exact_quantiles
from txnlake.session import read_table


def test_quartiles_interpolate_like_the_linear_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double").withColumn("g", F.lit(1))
    q = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()[0]
    assert (q.q0, q.q1, q.q2) == (1.75, 2.5, 3.25)


def test_describe_single_value_and_all_null(spark):
    df = spark.createDataFrame([(Decimal("5.00"), None)], "a decimal(18,2), b decimal(18,2)")
    out = {r.column_name: r for r in activity.describe_numeric(df, ["a", "b"]).collect()}
    assert out["a"]["count"] == 1 and out["a"].std is None and out["a"].p50 == 5.0
    assert out["b"]["count"] == 0 and out["b"].mean is None and out["b"].p50 is None


def test_median_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("1.02"),)], "amount decimal(18,2)")
    assert activity.median_amount(df) == Decimal("1.02")


def test_top_accounts_break_ties_by_code(spark):
    df = spark.createDataFrame(
        [("B", Decimal("5.00")), ("A", Decimal("5.00")), ("C", Decimal("1.00"))],
        "name_dest string, amount decimal(18,2)")
    out = activity.top_accounts(df, "name_dest", 2, None, "rows", "received_amount").collect()
    assert [(r["rank"], r.account_code) for r in out] == [(1, "A"), (2, "B")]


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    sizes = Counter(comp.values())
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    # A long chain, a star, a self-loop and a pair: made up for the test.
    edges = [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]
    edges += [("M900", f"C{500 + i}") for i in range(10)] + [("C777", "C777"), ("C888", "C111")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(df, "a", "b").collect()}
    assert got == _components_brute(edges)


def test_approx_percentiles_stay_within_rank_error(spark, sf001):
    silver = read_table(spark, sf001, "txn_silver")
    approx = {r.transaction_type: r for r in sketches.approx_percentiles(silver).collect()}
    from txnlake.functions.parsing import standardize_type

    rows = silver.where("amount IS NOT NULL").select(
        standardize_type("type").alias("t"), F.col("amount").cast("double").alias("a")).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.t, []).append(r.a)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert approx[t].rows == n
        tol = max(1, math.ceil(0.001 * n))
        for q, name in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = approx[t][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - tol <= target <= hi + tol, (t, name, v, lo, hi, target)


def test_approx_distinct_within_bounds(spark, sf001):
    silver = read_table(spark, sf001, "txn_silver")
    got = {r.day: r for r in analytics.approx_distinct_accounts(spark, sf001).collect()}
    exact = silver.where("datetime IS NOT NULL").groupBy(F.to_date("datetime").alias("day")).agg(
        F.count_distinct("name_orig").alias("s"), F.count_distinct("name_dest").alias("r")).collect()
    for e in exact:
        for est, true in ((got[e.day].senders, e.s), (got[e.day].receivers, e.r)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_heavy_hitters_report_every_large_account(spark, sf001):
    silver = read_table(spark, sf001, "txn_silver").where("name_dest IS NOT NULL")
    n = silver.count()
    exact = {r.name_dest: r["count"] for r in silver.groupBy("name_dest").count().collect()}
    got = {r.account_code: r.est_rows for r in analytics.approx_top_receivers(spark, sf001).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n
    assert "M1999999999" in got


def test_heavy_hitters_bound_holds_with_tiny_summaries(spark):
    # Many partitions and few counters per summary: the error bound must still hold.
    values = [("HOT",)] * 400 + [(f"C{i}",) for i in range(3000)] + [("WARM",)] * 60
    df = spark.createDataFrame(values, "v string").repartition(12)
    got = {r.account_code: r.est_rows for r in sketches.heavy_hitters(df, "v", share=0.05, error=0.01).collect()}
    n = len(values)
    assert "HOT" in got and abs(got["HOT"] - 400) <= 0.01 * n
    assert all(k in ("HOT", "WARM") for k in got)


def test_segments_are_a_stable_five_means_partition(spark, sf001):
    seg = {r.account_code: r.segment for r in analytics.segment_accounts(spark, sf001).collect()}
    from txnlake.operators.segments import sender_points, standardize

    points, cols = sender_points(read_table(spark, sf001, "txn_silver"))
    pts = {r.account_code: [r[c] for c in cols] for r in standardize(points, cols).collect()}
    assert set(seg) == set(pts) and set(seg.values()) == set(range(5))
    means = {}
    for code, s in seg.items():
        means.setdefault(s, []).append(pts[code])
    centre = {s: [sum(v[i] for v in vs) / len(vs) for i in range(len(cols))] for s, vs in means.items()}
    for code, s in seg.items():
        d = {j: sum((a - b) ** 2 for a, b in zip(pts[code], c)) for j, c in centre.items()}
        assert d[s] <= min(d.values()) + 1e-9
