"""Behaviour segments of sending accounts by k-means, refined to a stable partition.

MLlib's k-means (k-means|| seeding) gives the first assignment; Lloyd steps
then run until no account changes segment, so every account ends nearest to
the mean of its own segment.  Each step is one aggregation to k small centre
vectors (collected: k x d numbers) and one JVM-side reassignment; the assigned
table is checkpointed every step to keep the lineage short.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import standardize_type
from txnlake.schemas import KNOWN_TYPES
from txnlake.session import materialize


def sender_points(silver: DataFrame) -> tuple[DataFrame, list[str]]:
    """One point per sending account: log activity, log money and type shares."""
    std = standardize_type("type")
    agg = silver.where(F.col("name_orig").isNotNull()).groupBy(
        F.col("name_orig").alias("account_code")
    ).agg(
        F.count(F.lit(1)).alias("__n"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("__amt"),
        *[F.count_if(std == t).alias(f"__{t}") for t in KNOWN_TYPES],
    )
    # Money sent may sum to less than zero; its logarithm then keeps the sign.
    money = F.signum("__amt") * F.log1p(F.abs("__amt"))
    feats = {"x1": F.log1p(F.col("__n").cast("double")), "x2": money}
    for t in KNOWN_TYPES:
        feats[f"share_{t.lower()}"] = F.col(f"__{t}") / F.col("__n")
    points = agg.select("account_code", *[v.alias(k) for k, v in feats.items()])
    return points, list(feats)


def standardize(points: DataFrame, cols: list[str]) -> DataFrame:
    """Scale each coordinate to mean 0 and standard deviation 1 (constant ones unscaled)."""
    stats = points.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    scaled = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None or s == 0 or m is None:
            continue
        scaled[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return points.withColumns(scaled) if scaled else points


def _distances(cols: list[str], centres: list[list[float]]) -> list[Column]:
    """The squared distance of a point to every centre."""
    return [
        sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))
        for centre in centres
    ]


def _smallest(dists: list[Column]) -> Column:
    return F.least(*dists) if len(dists) > 1 else dists[0]


def _nearest(cols: list[str], centres: list[list[float]]) -> Column:
    dists = _distances(cols, centres)
    best = _smallest(dists)
    out = F.lit(None).cast("int")
    for j in reversed(range(len(dists))):
        out = F.when(dists[j] == best, F.lit(j)).otherwise(out)
    return out


def _means(assigned: DataFrame, cols: list[str]) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r["segment"]: [r[c] for c in cols] for r in rows}


def stable_kmeans(points: DataFrame, cols: list[str], k: int = 5, seed: int = 7) -> DataFrame:
    """Assign every point a segment 0..k-1 such that it is nearest its segment's mean.

    Each step lowers the summed distance of the points to their means.  The steps end when
    no point moves, or when points only move between means that are equally near to them
    and the sum no longer falls; as it cannot fall for ever, they always end.
    """
    vec = materialize(VectorAssembler(inputCols=cols, outputCol="__features").transform(points))
    n_distinct = points.select(*cols).distinct().limit(k).count()
    k_eff = max(1, min(k, n_distinct))
    if k_eff == 1:
        return vec.drop("__features").withColumn("segment", F.lit(0))
    # Let MLlib iterate to a fixed point; the Lloyd steps below then only confirm it
    # (or finish the job when MLlib stops at its iteration limit).
    model = KMeans(k=k_eff, seed=seed, maxIter=200, tol=0.0, featuresCol="__features",
                   predictionCol="segment").fit(vec)
    assigned = materialize(model.transform(vec).drop("__features"))
    cost = math.inf
    while True:
        means = _means(assigned, cols)
        full = len(means) == k_eff
        if not full:
            # A segment emptied out: restart it at the point farthest from its mean.
            centres = [means[j] for j in sorted(means)]
            gap = _smallest(_distances(cols, centres))
            far = assigned.orderBy(gap.desc(), F.col("account_code")).select(*cols).first()
            for j in range(k_eff):
                if j not in means:
                    means[j] = [float(far[c]) for c in cols]
        centres = [means[j] for j in range(k_eff)]
        nxt = materialize(assigned.withColumn("__next", _nearest(cols, centres)))
        moved, now = nxt.agg(
            F.count_if(F.col("__next") != F.col("segment")), F.sum(_smallest(_distances(cols, centres)))
        ).first()
        assigned = nxt.drop("segment").withColumnRenamed("__next", "segment")
        if (full and moved == 0) or now >= cost:
            return assigned
        cost = now


def segment_senders(silver: DataFrame, k: int = 5) -> DataFrame:
    points, cols = sender_points(silver)
    scaled = standardize(points, cols)
    assigned = stable_kmeans(scaled, cols, k)
    return assigned.select("account_code", F.col("segment").cast("int").alias("segment"))
