"""A month valued on assumptions of the caller's own, as for a rate or FX scenario."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.valuation import (
    LENIENT, RESERVE_AUDIT, RESERVE_COLUMNS, RunStamp, raise_if_any, reserve_table, value_scenarios,
)
from ..sources.extracts import _as_date, read_extracts
from .monthly import MONTH_KEYS
from .scenarios import BASE_SCENARIO, monthly_scenarios, require_configured

def reserve_with(
    spark: SparkSession, folder: str, month: str | date, interest_rates: dict[str, float] | None = None,
    usd_to_idr_rate: float | None = None, valuation_date: str | date | None = None, basis: str | None = None,
    scenario_name: str = BASE_SCENARIO,
) -> DataFrame:
    """Lenient reserve of ``month`` with each given value in place of the month's own.

    Given rates replace the month's whole list, so a currency they lack falls back to
    the default rate. Extracts, mortality and rider codes stay those of the month.
    """
    ex = read_extracts(spark, folder)
    months = require_configured(ex, month)
    given = {"scenario_name": F.lit(scenario_name)}
    if interest_rates is not None:
        rates = [F.struct(F.lit(c).alias("currency"), F.lit(float(r)).alias("rate")) for c, r in interest_rates.items()]
        given["interest_rate"] = F.array(*rates).cast("array<struct<currency:string,rate:double>>")
    if usd_to_idr_rate is not None:
        given["usd_to_idr_rate"] = F.lit(float(usd_to_idr_rate))
    if valuation_date is not None:
        given["valuation_date"] = F.lit(_as_date(valuation_date))
    if basis is not None:
        given["basis"] = F.lit(basis)
    scenarios = monthly_scenarios(ex, months).withColumns(given)
    valuation = value_scenarios(ex, scenarios, MONTH_KEYS, LENIENT, months=months)
    raise_if_any(valuation.problems, f"valuation of {months[0]} on given assumptions")
    return reserve_table(valuation.rows, RunStamp.new("reserve", months[0]), MONTH_KEYS).select(
        *RESERVE_COLUMNS, *RESERVE_AUDIT)


def reserve_what_if_job(spark: SparkSession, folder: str) -> DataFrame:
    """August 2024 valued in mid-September at 6.5 % for rupiah and 4.5 % for dollar policies."""
    return reserve_with(spark, folder, "2024-08-31", {"IDR": 0.065, "USD": 0.045}, valuation_date="2024-09-15")
