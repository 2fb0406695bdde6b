"""Columns that are worked out once, however often later steps name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with ``columns`` added or replaced.

    The optimizer copies the expression of an ordinary column into every filter and
    lambda that names it. The output of a generator is left alone.
    """
    old = [c for c in rows.columns if c not in columns]
    values = F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    return rows.select(*old, F.inline_outer(values))


def set_aside(rows: DataFrame, *used: str) -> DataFrame:
    """``rows`` with all columns but ``used`` in one, named others, where no name can clash."""
    return rows.select(*used, F.struct(F.lit(True).alias("none"), *(c for c in rows.columns if c not in used)).alias("others"))


def put_back(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that a table had before :func:`set_aside`, ``used`` as they are now."""
    return rows.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns))
