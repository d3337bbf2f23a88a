"""Keys, dimensions and the star on small tables built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from txnlake.operators.keys import with_row_index
from txnlake.schemas import SILVER_SCHEMA


def silver(spark, rows):
    full = []
    for r in rows:
        t, orig, dest, amount, hour = r
        full.append((t, Decimal(amount) if amount is not None else None, orig, Decimal("10.00"), Decimal("0.00"),
                     dest, None, None, False, False, None if hour is None else __import__("datetime").datetime(2025, 1, 1, hour)))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_row_index_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"))
    one = with_row_index(df.coalesce(1), ["a", "b"], "k")
    many = with_row_index(df.repartition(16), ["a", "b"], "k")
    a = sorted((r.k, r.a, r.b) for r in one.collect())
    b = sorted((r.k, r.a, r.b) for r in many.collect())
    assert a == b
    assert [r[0] for r in a] == list(range(500))


def test_row_index_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert with_row_index(df, ["a"], "k").count() == 0


def test_row_index_splits_a_mass_of_identical_rows(spark):
    # A third of the rows are one repeated value: they must not land in one task.
    # Adaptive execution would merge these small partitions; keep them apart to see the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("v"))
        out = with_row_index(df.repartition(8), ["v"], "k")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 10000
        assert out.agg(F.count_distinct("k")).first()[0] == 30000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
