"""Single-month valuation jobs: model points, reserve (lenient and strict)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..operators.model_points import MODEL_POINT_COLUMNS, duplicate_lookup_keys, model_points
from ..operators.valuation import (
    LENIENT, RESERVE_AUDIT, RESERVE_COLUMNS, STRICT, RunStamp, Valuation, raise_if_any, reserve_table,
    value_scenarios,
)
from ..session import materialize
from ..sources.extracts import Extracts, _as_date, read_extracts
from .scenarios import monthly_scenarios, require_configured

DEFAULT_MONTH = "2024-12-31"
MONTH_KEYS = ["valuation_month"]


def month_valuation(ex: Extracts, month, mode: str = LENIENT) -> tuple[Valuation, DataFrame]:
    """Valuation of one month under its own assumptions (scenario BASE)."""
    m = _as_date(month)
    scen = monthly_scenarios(ex, require_configured(ex, m))
    return value_scenarios(ex, scen, MONTH_KEYS, mode, months=[m]), scen


def value_month(ex: Extracts, month, mode: str = LENIENT, stamp: RunStamp | None = None,
                gate: bool = True) -> DataFrame:
    """Reserve rows of one month; raises ``DataQualityError`` when a check fails.

    The gates run first (one aggregate over the violation rows); the returned
    rows are lazy, so nothing is valued twice.
    """
    m = _as_date(month)
    val, _ = month_valuation(ex, m, mode)
    if gate:
        raise_if_any(val.problems, f"{mode} valuation of {m}")
    stamp = stamp or RunStamp.new("reserve" if mode == LENIENT else "reserve_strict", m)
    return reserve_table(val.rows, stamp, MONTH_KEYS)


def model_points_for_month(ex: Extracts, month) -> DataFrame:
    """Model points of one month, gated on unique lookup keys."""
    m = require_configured(ex, month)[0]
    raise_if_any(duplicate_lookup_keys(ex, [m]).withColumn("check", F.concat(
        F.lit("duplicate_key:"), F.col("table_name"))), f"model points of {m}")
    return model_points(ex, [m])


# Jobs over a folder of extracts, each returning its published table.

def model_points_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Waived model points of month ``month``."""
    return model_points_for_month(read_extracts(spark, folder), month).select(*MODEL_POINT_COLUMNS)


def reserve_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                clock: datetime | None = None) -> DataFrame:
    """Lenient reserve of month ``month``, per model point, with the month's assumptions."""
    ex = read_extracts(spark, folder)
    return value_month(ex, month, LENIENT, RunStamp.new("reserve", month, clock)).select(
        *RESERVE_COLUMNS, *RESERVE_AUDIT)


def reserve_strict_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                       clock: datetime | None = None) -> DataFrame:
    """Strict reserve of month ``month``: every bad input rejects the month."""
    ex = read_extracts(spark, folder)
    return value_month(ex, month, STRICT, RunStamp.new("reserve_strict", month, clock)).select(*RESERVE_COLUMNS)


__all__ = ["DataQualityError", "materialize"]
