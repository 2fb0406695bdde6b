"""Parsing of the text the source systems send.

A value that fails to parse becomes null; the ``bad_*`` predicates tell a
non-null value that failed from a genuine null, for quarantine and counts.
"""

from __future__ import annotations

from pyspark.sql import Column

from .sql import expr, lit
from .text import strip_ws_sql

# A plain decimal number: optional sign, digits, optional fraction; no
# thousands separators, exponents or words such as 'n/a'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# An ISO date yyyy-MM-dd, optionally followed by a time of day that is dropped.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_plain_decimal_sql(c: str) -> str:
    """Text to double after trimming white space; anything else is null."""
    t = strip_ws_sql(c)
    return f"CASE WHEN {t} RLIKE {lit(PLAIN_DECIMAL)} THEN try_cast({t} AS DOUBLE) END"


def bad_plain_decimal_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND ({parse_plain_decimal_sql(c)}) IS NULL)"


def parse_iso_date_sql(c: str) -> str:
    """ISO date text, time part dropped, to a date; anything else is null."""
    return f"CASE WHEN {c} RLIKE {lit(ISO_DATE)} THEN try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') END"


def bad_iso_date_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND ({parse_iso_date_sql(c)}) IS NULL)"


def nan_to_null_sql(c: str) -> str:
    """NaN becomes null so that sums and counts ignore it."""
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def parse_plain_decimal(c: str) -> Column:
    return expr(parse_plain_decimal_sql(c))


def bad_plain_decimal(c: str) -> Column:
    return expr(bad_plain_decimal_sql(c))


def parse_iso_date(c: str) -> Column:
    return expr(parse_iso_date_sql(c))


def bad_iso_date(c: str) -> Column:
    return expr(bad_iso_date_sql(c))


def nan_to_null(c: str) -> Column:
    return expr(nan_to_null_sql(c))
