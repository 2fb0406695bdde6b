"""Helpers for writing column expressions as Spark SQL text.

A whole expression written as SQL text reaches the JVM in one call and is
parsed there, instead of one call per operator from Python; the resulting
plan is the same as with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value: str) -> str:
    """A SQL string literal, with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def expr(sql: str) -> Column:
    return F.expr(sql)
