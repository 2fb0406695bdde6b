"""Valuation scenarios as rows.

A scenario names the month whose extracts, mortality, rider codes and basis it
values (``data_month``) and the valuation date, rate list and FX rate it
applies. Because scenarios are rows, one plan values one month, a five-step
bridge or every month of the book: points join the scenario table on their
month, and the scenario table is a small broadcast side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions.actuarial import DEFAULT_RATE
from ..sources.extracts import Extracts, _as_date, month_filter

# The five cumulative steps from last month's reserve to this month's, in order.
BRIDGE_STEPS = (
    "reserve_last_month",
    "reserve_after_interest_rate",
    "reserve_after_fx_rate",
    "reserve_after_aging",
    "reserve_this_month",
)

BASE_SCENARIO = "BASE"

SCENARIO_FIELDS = [
    "scenario_name", "scenario_order", "data_month", "valuation_date", "basis",
    "interest_rate", "default_rate", "usd_to_idr_rate", "rider_codes", "config_path",
]


def month_index(df: DataFrame, column: str = "extract_month") -> DataFrame:
    """Each distinct month of ``df`` with its position and neighbours.

    The distinct months are few (one per month end), so they are gathered into
    one sorted array and exploded again: no global window, no self-join.
    Columns: ``column``, month_index (0-based), prev_month, next_month, latest_month.
    """
    months = df.select(column).distinct().agg(F.array_sort(F.collect_list(column)).alias("m"))
    exploded = months.select("m", F.posexplode("m").alias("month_index", column))
    idx = F.col("month_index")
    return exploded.select(
        F.col(column), idx.cast("int").alias("month_index"),
        F.when(idx > 0, F.try_element_at("m", idx)).alias("prev_month"),
        F.try_element_at("m", idx + 2).alias("next_month"),
        F.element_at("m", -1).alias("latest_month"),
    )


def consecutive_pairs(assumptions: DataFrame) -> DataFrame:
    """(last_month, this_month) for consecutive valuation months."""
    return (
        month_index(assumptions, "valuation_month")
        .filter(F.col("prev_month").isNotNull())
        .select(F.col("prev_month").alias("last_month"), F.col("valuation_month").alias("this_month"))
    )


def _config(assumptions: DataFrame) -> DataFrame:
    cols = assumptions.columns
    return assumptions.select(
        "valuation_month", "valuation_date",
        F.coalesce(F.col("basis"), F.lit("Local")).alias("basis"),
        "interest_rate", "usd_to_idr_rate",
        F.col("waiver_rider_plan_codes").alias("rider_codes"),
        (F.col("config_path") if "config_path" in cols else F.lit(None).cast("string")).alias("config_path"),
    )


def require_configured(ex: Extracts, *months) -> list:
    """The given months as dates; raises, naming them, if any has no assumptions row."""
    months = [_as_date(m) for m in months]
    known = {r[0] for r in month_filter(ex.assumptions, months, "valuation_month").select("valuation_month").distinct().collect()}
    missing = sorted({m.isoformat() for m in months if m not in known})
    if missing:
        raise DataQualityError("assumptions_missing", len(missing), missing, "months without assumptions")
    return months


def monthly_scenarios(ex: Extracts, months=None) -> DataFrame:
    """One BASE scenario per valuation month: the month valued on its own terms."""
    a = _config(month_filter(ex.assumptions, months, "valuation_month"))
    return a.select(
        "valuation_month",
        F.lit(BASE_SCENARIO).alias("scenario_name"), F.lit(0).alias("scenario_order"),
        F.col("valuation_month").alias("data_month"), "valuation_date", "basis",
        "interest_rate", F.lit(DEFAULT_RATE).alias("default_rate"), "usd_to_idr_rate",
        "rider_codes", "config_path",
    )


def _step(name: str, order: int, data: str, date_: str, rates: str, fx: str, cfg: str) -> Column:
    return F.struct(
        F.lit(name).alias("scenario_name"), F.lit(order).alias("scenario_order"),
        F.col(f"{data}.valuation_month").alias("data_month"),
        F.col(f"{date_}.valuation_date").alias("valuation_date"),
        F.col(f"{cfg}.basis").alias("basis"),
        F.col(f"{rates}.interest_rate").alias("interest_rate"),
        F.lit(DEFAULT_RATE).alias("default_rate"),
        F.col(f"{fx}.usd_to_idr_rate").alias("usd_to_idr_rate"),
        F.col(f"{cfg}.rider_codes").alias("rider_codes"),
        F.col(f"{cfg}.config_path").alias("config_path"),
    )


def bridge_scenarios(ex: Extracts, pairs: DataFrame) -> DataFrame:
    """Five cumulative scenarios per (last_month, this_month) pair.

    Rates change first, then FX, then the valuation date, then the data: the
    first four value last month's extracts, mortality, rider codes and basis.
    """
    cfg = _config(ex.assumptions)
    last = cfg.alias("l")
    this = cfg.alias("t")
    joined = (
        pairs.join(last, F.col("last_month") == F.col("l.valuation_month"))
        .join(this, F.col("this_month") == F.col("t.valuation_month"))
    )
    steps = F.array(
        _step(BRIDGE_STEPS[0], 0, "l", "l", "l", "l", "l"),
        _step(BRIDGE_STEPS[1], 1, "l", "l", "t", "l", "l"),
        _step(BRIDGE_STEPS[2], 2, "l", "l", "t", "t", "l"),
        _step(BRIDGE_STEPS[3], 3, "l", "t", "t", "t", "l"),
        _step(BRIDGE_STEPS[4], 4, "t", "t", "t", "t", "t"),
    )
    return joined.select(
        "last_month", "this_month",
        F.col("l.valuation_date").alias("last_valuation_date"),
        F.col("t.valuation_date").alias("this_valuation_date"),
        F.col("l.config_path").alias("last_config_path"),
        F.col("t.config_path").alias("this_config_path"),
        F.explode(steps).alias("s"),
    ).select("last_month", "this_month", "last_valuation_date", "this_valuation_date",
             "last_config_path", "this_config_path", "s.*")


def pair_frame(ex: Extracts, last_month, this_month) -> DataFrame:
    """A one-pair table for a bridge between two given month ends."""
    return ex.assumptions.sparkSession.createDataFrame(
        [tuple(require_configured(ex, last_month, this_month))], "last_month date, this_month date")


def shifted_scenarios(ex: Extracts, month, rate_shifts, fx_factors) -> DataFrame:
    """Sensitivity scenarios of one month: every rate (and the fallback) raised
    by s and the FX rate multiplied by f, for each pair (s, f) of the grid."""
    base = monthly_scenarios(ex, require_configured(ex, month))
    grid = F.array(*[
        F.struct(F.lit(float(s)).alias("rate_shift"), F.lit(float(f)).alias("fx_factor"))
        for s in rate_shifts for f in fx_factors
    ])
    g = base.withColumn("g", F.explode(grid))
    shift = F.col("g.rate_shift")
    return g.select(
        "valuation_month", F.col("g.rate_shift").alias("rate_shift"),
        F.col("g.fx_factor").alias("fx_factor"),
        F.concat(F.lit("shift_"), shift.cast("string"), F.lit("_fx_"),
                 F.col("g.fx_factor").cast("string")).alias("scenario_name"),
        "scenario_order", "data_month", "valuation_date", "basis",
        F.transform("interest_rate", lambda e: F.struct(
            e["currency"].alias("currency"), (e["rate"] + shift).alias("rate"))).alias("interest_rate"),
        (F.col("default_rate") + shift).alias("default_rate"),
        (F.col("usd_to_idr_rate") * F.col("g.fx_factor")).alias("usd_to_idr_rate"),
        "rider_codes", "config_path",
    )


def mortality_scaled_scenarios(ex: Extracts, month, q_factors) -> DataFrame:
    """Sensitivity scenarios of one month: every death probability multiplied
    by f (capped at 1), one scenario per factor f; rates and FX unchanged."""
    base = monthly_scenarios(ex, require_configured(ex, month))
    grid = F.array(*[F.lit(float(f)) for f in q_factors])
    g = base.withColumn("q_factor", F.explode(grid))
    return g.select(
        "valuation_month", "q_factor",
        F.concat(F.lit("q_x_"), F.col("q_factor").cast("string")).alias("scenario_name"),
        "scenario_order", "data_month", "valuation_date", "basis", "interest_rate", "default_rate",
        "usd_to_idr_rate", "rider_codes", "config_path",
    )
