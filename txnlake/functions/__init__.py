"""Column expressions shared by the operators: parsing, standardising, checks."""

from txnlake.functions.parsing import (
    ORIGIN,
    is_account_code,
    is_decimal_text,
    is_whole_text,
    parse_flag,
    parse_money,
    parse_whole,
    standardize_type,
    step_to_datetime,
    strip_blanks,
)

__all__ = [
    "ORIGIN",
    "is_account_code",
    "is_decimal_text",
    "is_whole_text",
    "parse_flag",
    "parse_money",
    "parse_whole",
    "standardize_type",
    "step_to_datetime",
    "strip_blanks",
]
