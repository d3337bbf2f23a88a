"""Profiling operators: shape, head and tail, column summaries, missing values.

All statistics of one kind are computed in a single aggregation over the input
(one pass, one small result), then unpivoted to a row per column.  Frequencies
go through a grouped count first, so repeated values collapse on the map side
before any shuffle, and a hot value cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows (bigint) and columns (int)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def head_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULL first); a top-k, not a sort."""
    return df.orderBy(*[_asc(c) for c in order]).limit(n)


def tail_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order`` (ascending, NULL first), returned in that order."""
    last = df.orderBy(*[F.col(c).desc_nulls_last() for c in order]).limit(n)
    return last.orderBy(*[_asc(c) for c in order])


def unpivot_columns(df: DataFrame, columns: Sequence[str], value: str = "value",
                    name: str = "column_name") -> DataFrame:
    """One row per input row and listed column: (column_name, value as text)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value))
                      for c in columns])
        ).alias("__kv")
    ).select(f"__kv.{name}", f"__kv.{value}")


def stats_to_rows(stats: DataFrame, columns: Sequence[str], fields: Sequence[str],
                  name: str = "column_name") -> DataFrame:
    """Turn one wide row ``<field>__<column>`` into one row per column."""
    return stats.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias(name), *[F.col(f"{f}__{c}").alias(f) for f in fields])
                for c in columns
            ])
        ).alias("__r")
    ).select("__r.*")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: count, distinct_values, top (most frequent, ties to the smallest) and freq."""
    pairs = unpivot_columns(df, columns)
    freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    # One zero-weight row per column, so a column without values still reports zeros.
    skeleton = spark.createDataFrame(
        [(c, None, 0) for c in columns], "column_name string, value string, n bigint"
    )
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    return freq.unionByName(skeleton).groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.when(present & (F.col("n") > 0), F.lit(1))).cast("bigint").alias("distinct_values"),
        best.alias("__best"),
    ).select(
        "column_name", "count", "distinct_values",
        F.col("__best.v").alias("top"), (-F.col("__best.neg")).cast("bigint").alias("freq"),
    )


def max_text_length(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Longest non-NULL value per column, in characters (NULL if none)."""
    stats = df.agg(*[F.max(F.char_length(c)).cast("int").alias(f"max_length__{c}") for c in columns])
    return stats_to_rows(stats, columns, ["max_length"])


def empty_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose value is exactly "" per column."""
    stats = df.agg(*[
        F.count_if(F.coalesce(F.col(c) == F.lit(""), F.lit(False))).cast("bigint").alias(f"empty_values__{c}")
        for c in columns
    ])
    return stats_to_rows(stats, columns, ["empty_values"])


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs per column over all rows and over distinct rows (NULL equals NULL).

    One grouped count over the listed columns gives both: summing group sizes
    counts all rows, counting groups counts distinct rows.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    aggs = []
    for c in columns:
        isnull = F.col(c).isNull()
        aggs.append(F.coalesce(F.sum(F.when(isnull, F.col("__n"))), F.lit(0)).cast("bigint").alias(f"nulls_raw__{c}"))
        aggs.append(F.count_if(isnull).cast("bigint").alias(f"nulls_distinct__{c}"))
    return stats_to_rows(groups.agg(*aggs), columns, ["nulls_raw", "nulls_distinct"])


def duplicate_audit(df: DataFrame, ledger_columns: Sequence[str]) -> DataFrame:
    """rows, distinct rows by ledger content and by whole row, and the repeats of each."""
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    ledger = full.groupBy(*ledger_columns).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__full"))
    counts = ledger.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__full"), F.lit(0)).cast("bigint").alias("distinct_full_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ledger_rows"),
    )
    return counts.select(
        "rows", "distinct_ledger_rows", "distinct_full_rows",
        (F.col("rows") - F.col("distinct_ledger_rows")).alias("ledger_duplicates"),
        (F.col("rows") - F.col("distinct_full_rows")).alias("full_duplicates"),
    )


def value_frequency(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL included)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def schema_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table, 1-based position, name, Spark SQL type and present values."""
    stats = df.agg(*[F.count(F.col(f"`{c}`")).cast("bigint").alias(f"non_null__{i}")
                     for i, c in enumerate(df.columns)])
    rows = []
    for i, field in enumerate(df.schema.fields):
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(type_name(field.dataType)).alias("data_type"),
            F.col(f"non_null__{i}").alias("non_null"),
        ))
    return stats.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def type_name(data_type: T.DataType) -> str:
    """Spark SQL type name in lower case, e.g. decimal(18,2), timestamp_ntz."""
    return data_type.simpleString().lower()
