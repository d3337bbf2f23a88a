"""The modelling job: Silver -> a star of two dimensions and one fact.

Dimensions are written first and read back, and the fact is keyed against the
stored copies, so every written fact key resolves in the written dimensions.
Keys are dense code-point ranks (dimensions) and time-ordered row positions
(fact), so a rerun over the same Silver writes the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.star import (
    account_dimension,
    join_star,
    transaction_fact,
    transaction_type_dimension,
)
from txnlake.sources.sinks import write_parquet


@dataclass(frozen=True)
class StarPaths:
    transaction_type: str
    account: str
    transaction: str

    @classmethod
    def under(cls, out_dir: str) -> "StarPaths":
        base = out_dir.rstrip("/")
        return cls(f"{base}/transaction_type", f"{base}/account", f"{base}/transaction")


@dataclass(frozen=True)
class Star:
    transaction_type: DataFrame
    account: DataFrame
    transaction: DataFrame

    def joined(self) -> DataFrame:
        """The fact with type and account texts recovered from the dimensions."""
        return join_star(self.transaction, self.transaction_type, self.account)


def build_star(silver: DataFrame, out_dir: str) -> StarPaths:
    """Write the type and account dimensions, then the fact keyed against them."""
    spark = silver.sparkSession
    paths = StarPaths.under(out_dir)
    write_parquet(transaction_type_dimension(silver), paths.transaction_type)
    write_parquet(account_dimension(silver), paths.account)
    stored = read_star(spark, paths, with_fact=False)
    fact = transaction_fact(silver, stored.transaction_type, stored.account)
    write_parquet(fact, paths.transaction)
    return paths


def read_star(spark: SparkSession, paths: StarPaths, with_fact: bool = True) -> Star:
    types = spark.read.parquet(paths.transaction_type)
    accounts = spark.read.parquet(paths.account)
    fact = spark.read.parquet(paths.transaction) if with_fact else None
    return Star(types, accounts, fact)
