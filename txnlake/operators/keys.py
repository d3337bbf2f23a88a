"""Repeatable, dense row keys without funnelling rows through one task.

``row_number() OVER (ORDER BY ...)`` without a partition runs in a single task.
Instead the rows are range-partitioned and sorted on the full order, pinned with
a reliable checkpoint (so the partition contents cannot change between the two
passes below), counted per partition, and each row gets the number of rows in
earlier partitions plus its place inside its own partition.  The per-partition
count table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.session import materialize

_PART = "__part"
_MONO = "__mono"
_COUNT = "__count"
_START = "__start"
_TIE = "__tie"


def _asc(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str = "row_key"
) -> DataFrame:
    """Add ``index_col``: the row's 0-based position in ``order`` (ascending, NULL first).

    Texts compare by Unicode code point and false sorts before true.  Rows equal
    in every order column take consecutive positions in either order, so the
    output is the same for any partitioning or file order of the input.
    """
    # Rows equal in every order column may take their keys in any order, so a
    # unique tie-breaker is appended: it lets the range partitioner split even a
    # huge run of identical rows across tasks.
    ties = df.withColumn(_TIE, F.monotonically_increasing_id())
    ordered = materialize(ties.orderBy(*[_asc(c) for c in order], F.col(_TIE))).drop(_TIE)
    tagged = ordered.withColumns(
        {_PART: F.spark_partition_id(), _MONO: F.monotonically_increasing_id()}
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: a window over it is tiny.
    starts = counts.select(
        _PART,
        F.coalesce(
            F.sum(_COUNT).over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_START),
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    indexed = tagged.join(F.broadcast(starts), _PART).withColumn(
        index_col, (F.col(_START) + local).cast("bigint")
    )
    return indexed.select(index_col, *df.columns)


def dense_codes(
    values: DataFrame, column: str, code_col: str, code_type: str = "bigint"
) -> DataFrame:
    """Number the distinct values of ``column`` from 0 in ascending order, NULL first."""
    distinct = values.select(column).distinct()
    indexed = with_row_index(distinct, [column], code_col)
    return indexed.select(column, F.col(code_col).cast(code_type).alias(code_col))
