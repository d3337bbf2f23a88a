"""Cleaning operators: from landed text to typed Silver rows.

Each operator is a plain function from DataFrame to DataFrame that names the
columns it works on, so the same steps apply to any table laid out like the
ledger.  All of them are narrow (no shuffle) except the de-duplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.parsing import (
    ORIGIN,
    hours_to_datetime,
    parse_flag,
    parse_money,
    parse_whole,
    standardize_type,
)
from txnlake.schemas import (
    FLAG_COLUMNS,
    LEDGER_COLUMNS,
    MONEY_COLUMNS,
    RENAMES,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    TEXT_COLUMNS,
)


def present(df: DataFrame, column: str) -> Column:
    """True when the column holds a value: not NULL, and not "" for text."""
    cond = F.col(column).isNotNull()
    if isinstance(df.schema[column].dataType, T.StringType):
        cond = cond & (F.col(column) != F.lit(""))
    return cond


def complete_condition(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """One predicate: every listed column is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(df, c)
    return cond


def drop_missing(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any listed column is NULL or, for text, exactly "".

    Blank-only text counts as present.  An empty list keeps every row.  The
    predicate is a single filter, so it is pushed into the scan.
    """
    columns = list(columns)
    if not columns:
        return df
    return df.where(complete_condition(df, columns))


def drop_exact_duplicates(df: DataFrame, columns: Iterable[str] = LEDGER_COLUMNS) -> DataFrame:
    """Keep one copy of rows equal in every listed column (NULL equals NULL).

    Only the listed columns are returned.  Spark plans this as a partial
    aggregate on each input partition before the shuffle, so repeats collapse
    map-side; rows hash on all columns, so a hot account does not skew it.
    """
    return df.select(*columns).distinct()


def fill_unknown(
    df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS, word: str = "UNKNOWN"
) -> DataFrame:
    """Replace NULL with ``word`` in the listed text columns; "" and blanks stay."""
    present_cols = [c for c in columns if c in df.columns]
    return df.fillna(word, subset=present_cols)


def step_to_timestamp(
    df: DataFrame, step: str = "step", out: str = "datetime", origin=ORIGIN
) -> DataFrame:
    """Replace the hour number ``step`` with the zone-free timestamp origin + step hours."""
    # The hours are a column of their own, so that each text is read once.
    hours = df.withColumn("__hours", parse_whole(step))
    return hours.withColumn(out, hours_to_datetime(F.col("__hours"), origin)).drop(step, "__hours")


def cast_ledger_types(df: DataFrame, step: str = "step", out: str = "datetime") -> DataFrame:
    """Type raw ledger text: exact money, boolean flags and the hourly timestamp.

    Money is read as decimal(18,2) rounded half-up, flags accept 0/1/true/false in
    any case, and anything unparseable becomes NULL.  ``step`` is replaced by
    ``out`` at the end of the row.
    """
    typed = {c: parse_money(c) for c in MONEY_COLUMNS if c in df.columns}
    typed.update({c: parse_flag(c) for c in FLAG_COLUMNS if c in df.columns})
    result = df.withColumns(typed)
    if step in df.columns:
        result = step_to_timestamp(result, step, out)
    return result


def rename_to_snake_case(df: DataFrame, renames: Mapping[str, str] = RENAMES) -> DataFrame:
    """Apply the raw -> Silver name map; names the input lacks are ignored."""
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def to_silver(landing: DataFrame) -> DataFrame:
    """Clean landed ledger rows into Silver.

    Steps: drop incomplete rows, keep one copy of rows equal in all eleven texts
    (so 181.0 and 181.00 stay apart), fill missing codes, derive the hour, type
    the text and rename.  One shuffle (the de-duplication) and no Python.
    """
    complete = drop_missing(landing, REQUIRED_COLUMNS)
    distinct = drop_exact_duplicates(complete, LEDGER_COLUMNS)
    filled = fill_unknown(distinct)
    typed = cast_ledger_types(filled)
    return rename_to_snake_case(typed).select(*SILVER_COLUMNS)


def standardize_type_column(df: DataFrame, column: str = "type", out: str | None = None) -> DataFrame:
    """Standardise a type column in place (or into ``out``)."""
    return df.withColumn(out or column, standardize_type(column))


def log_amount(df: DataFrame, column: str = "amount", out: str = "amount_log") -> DataFrame:
    """Add ln(amount + 1) as a double; NULL where amount + 1 is not positive."""
    x = F.col(column).cast("double") + F.lit(1.0)
    return df.withColumn(out, F.when(x > 0, F.ln(x)))


def mark_merchants(
    df: DataFrame,
    dest: str = "name_dest",
    balances: Iterable[str] = ("old_balance_dest", "new_balance_dest"),
    out: str = "is_merchant",
) -> DataFrame:
    """Flag merchant receivers (code starts with 'M') and NULL their balances."""
    is_merchant = F.coalesce(F.col(dest).startswith("M"), F.lit(False))
    marked = df.withColumn(out, is_merchant)
    return marked.withColumns(
        {b: F.when(~F.col(out), F.col(b)) for b in balances}
    )
