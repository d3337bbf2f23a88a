"""SQL fragments that state the ledger's parsing rules, for the reports' SQL forms.

They mirror ``txnlake.functions.parsing`` in plain SQL (DuckDB dialect), so a
report's SQL statement can be checked against its Spark plan.
"""

from __future__ import annotations

from txnlake.schemas import LEDGER_COLUMNS, REQUIRED_COLUMNS

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_RE = r"[+-]?[0-9]+"


def trim(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def std_type(c: str) -> str:
    return f"replace(upper({trim(c)}), '-', '_')"


def is_decimal(c: str) -> str:
    return f"regexp_full_match({trim(c)}, '{DECIMAL_RE}')"


def money(c: str) -> str:
    return f"(CASE WHEN {is_decimal(c)} THEN TRY_CAST({trim(c)} AS DECIMAL(18,2)) END)"


def whole(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({trim(c)}, '{WHOLE_RE}') THEN TRY_CAST({trim(c)} AS BIGINT) END)"


def flag(c: str) -> str:
    t = f"lower({trim(c)})"
    return f"(CASE WHEN {t} IN ('1', 'true') THEN true WHEN {t} IN ('0', 'false') THEN false END)"


def step_datetime(c: str) -> str:
    return f"(TIMESTAMP '2025-01-01 00:00:00' + to_hours({whole(c)}))"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def complete() -> str:
    return " AND ".join(present(c) for c in REQUIRED_COLUMNS)


LEDGER = ", ".join(LEDGER_COLUMNS)
