"""Parsing of raw ledger text into typed values, as JVM-side column expressions.

Every parser is total: text that does not fit gives NULL instead of an error, so
one bad value never stops a job.  Validity is decided by an explicit pattern
first and only then cast, so results do not depend on ANSI mode or on what a
particular cast happens to accept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schemas import KNOWN_TYPES, MONEY

# Start of the ledger's hour count: step 0 is this instant, zone-free.
ORIGIN = _dt.datetime(2025, 1, 1, 0, 0, 0)

# White space removed around a value: the ASCII blanks (tab, line feed, vertical
# tab, form feed, carriage return, space) and every Unicode space, line and
# paragraph separator, which covers the no-break space.
BLANKS = (
    "\t\n\u000b\f\r "
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number, plain or with an exponent: 12, -3.5, .5, 1.234568E+07.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with an optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# An account code: C (customer) or M (merchant) and 1 to 14 digits.
ACCOUNT_PATTERN = r"^[CM][0-9]{1,14}\z"

# Microseconds that a timestamp can hold, before and after 1970.
_TIMESTAMP_RANGE = (-(2**63), 2**63 - 1)
_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space, no-break spaces included."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL."""
    return strip_blanks(c).rlike(DECIMAL_PATTERN)


def is_whole_text(c: Column | str) -> Column:
    """True when the trimmed text is a whole number with an optional sign."""
    return strip_blanks(c).rlike(WHOLE_PATTERN)


def _parse_number(c: Column | str, pattern: str, data_type) -> Column:
    """Trimmed text that fits ``pattern`` as a number; only texts that don't fit as they are get trimmed."""
    text = strip_blanks(c)
    bare = _col(c).rlike(pattern.removesuffix("$") + r"\z")
    return F.when(bare, _col(c).try_cast(data_type)).when(text.rlike(pattern), text.try_cast(data_type))


def parse_money(c: Column | str, data_type=MONEY) -> Column:
    """Trimmed decimal text as an exact decimal, rounded half-up; else NULL."""
    return _parse_number(c, DECIMAL_PATTERN, data_type)


def parse_whole(c: Column | str) -> Column:
    """Trimmed whole-number text as a bigint; NULL when not whole or too large."""
    return _parse_number(c, WHOLE_PATTERN, "bigint")


def parse_flag(c: Column | str) -> Column:
    """'1'/'true' -> true, '0'/'false' -> false, ignoring case and blanks; else NULL."""
    text = F.lower(strip_blanks(c))
    return (
        F.when(_col(c) == "0", F.lit(False))
        .when(text.isin("1", "true"), F.lit(True))
        .when(text.isin("0", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def step_to_datetime(c: Column | str, origin: _dt.datetime = ORIGIN) -> Column:
    """The origin plus ``step`` hours as TIMESTAMP_NTZ.

    NULL when step is not whole, or leads to a time that a timestamp cannot hold.
    """
    return hours_to_datetime(parse_whole(c), origin)


def hours_to_datetime(hours: Column, origin: _dt.datetime = ORIGIN) -> Column:
    """The origin plus a whole number of hours, NULL beyond what a timestamp can hold."""
    start = (origin - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    first, last = -((start - _TIMESTAMP_RANGE[0]) // _HOUR), (_TIMESTAMP_RANGE[1] - start) // _HOUR
    safe = F.when(hours.between(first, last), hours)
    # Added in two parts, because one call takes no more than 2^31 hours.
    days = F.timestamp_add("DAY", F.floor(safe / 24).cast("int"), ntz_literal(origin))
    return F.timestamp_add("HOUR", F.pmod(safe, F.lit(24)).cast("int"), days)


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so no time zone shifts it)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clock_seconds(c: Column | str) -> Column:
    """Seconds from 1970 on the zone-free clock of a TIMESTAMP_NTZ.

    Made from its date and time of day: ``timestamp_diff`` would read it in the session's time
    zone, where an hour may occur twice or not at all.
    """
    time = F.hour(_col(c)) * 3600 + F.minute(_col(c)) * 60 + F.second(_col(c))
    return F.unix_date(F.to_date(_col(c))).cast("bigint") * 86400 + time


def standardize_type(c: Column | str) -> Column:
    """Standard type name: blanks removed, upper case, '-' made '_'."""
    return F.translate(F.upper(strip_blanks(c)), "-", "_")


def standardize_type_sql(column: str) -> str:
    """:func:`standardize_type` of a column as SQL text, for saved model stages."""
    return f"translate(upper(btrim({column}, '{BLANKS}')), '-', '_')"


def is_known_type(c: Column | str) -> Column:
    return _col(c).isin(*KNOWN_TYPES)


def is_account_code(c: Column | str) -> Column:
    """True when the text is exactly 'C' or 'M' and 1 to 14 digits."""
    return _col(c).rlike(ACCOUNT_PATTERN)
