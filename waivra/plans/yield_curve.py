"""Reserves discounted on a yield curve, and the flat rates that would give the same.

A premium due in k years is discounted at the curve's spot rate for k years, so each
row needs the rates for all terms up to its last payment. A curve is a map from term to
rate per month and currency; there is no default, so terms that it lacks are found
before anything is valued.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions import actuarial as A
from ..operators.valuation import RunStamp, Valuation, raise_if_any, reserve_table, value_scenarios, with_qmap
from ..sources.extracts import Extracts, _as_date, month_filter, read_extracts, require_columns
from .monthly import DEFAULT_MONTH, MONTH_KEYS
from .scenarios import monthly_scenarios, require_configured

CURVE_COLUMNS = ["valuation_month", "currency", "term_years", "spot_rate"]
#: A curve has a term per year of a life, so curves of this many rows in all fit a broadcast.
MAX_CURVE_ROWS = 1_000_000
CURVE_BASIS = "Local"

IFRS17_COLUMNS = [
    "policy_number", "Currency", "Company", "Prod_Name", "Plan_Code", "remaining_waiver_years",
    "annuity_factor", "annual_premium_waived_idr", "reserve_amount_ccy", "reserve_amount_idr",
]


def read_curves(spark: SparkSession, folder: str, months=None) -> DataFrame:
    """Per month and currency, a map from whole term to spot rate.

    Terms that aren't whole years, and rates that are null or -1 or less, are left out:
    no payment can be discounted with them.
    """
    curve = require_columns(spark.read.parquet(f"{folder}/yield_curve.parquet"), "yield_curve", CURVE_COLUMNS)
    usable = month_filter(curve, months, "valuation_month").where(
        "term_years = rint(term_years) and spot_rate > -1 and not isnan(spot_rate)")
    terms = usable.groupBy("valuation_month", "currency", F.col("term_years").cast("int").alias("term")).agg(
        F.min("spot_rate").alias("rate"))
    if terms.count() > MAX_CURVE_ROWS:
        raise DataQualityError("yield_curve_too_large", MAX_CURVE_ROWS, [], "more terms than a broadcast can hold")
    return terms.groupBy("valuation_month", "currency").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "rate"))).alias("curve"))


def _with_curve(rows: DataFrame, curves: DataFrame) -> DataFrame:
    """``rows`` with the curve of their month and normalized currency; an empty one where there is none."""
    named = F.broadcast(curves.withColumnRenamed("currency", "normalized_currency"))
    return rows.join(named, ["valuation_month", "normalized_currency"], "left").withColumn(
        "curve", F.coalesce("curve", F.expr("cast(map() as map<int,double>)")))


def missing_terms(rows: DataFrame) -> DataFrame:
    """Terms that ``rows`` (with their curve) need and the curve lacks, once per run, currency and term."""
    needed = F.expr("if(remaining_waiver_years > 1, filter(sequence(1, remaining_waiver_years - 1), "
                    "k -> not map_contains_key(curve, k)), array())")
    return rows.groupBy("valuation_month", "normalized_currency").agg(
        F.array_sort(F.flatten(F.collect_set(needed))).alias("terms")).select(
        "valuation_month", F.col("normalized_currency").alias("currency"), F.explode(F.array_distinct("terms")).alias("term"))


def _discounted(rows: DataFrame) -> DataFrame:
    """``rows`` (with curve and qmap) with annuity factor and reserves on the curve."""
    factor = A.annuity_factor_sql("current_age_at_val", "remaining_waiver_years", "IF(k_ = 0, 0.0D, try_element_at(curve, k_))", "qmap")
    return rows.withColumn("annuity_factor", F.expr(factor)).withColumns({
        "reserve_amount_ccy": F.expr("annuity_factor * annual_premium_waived_ccy"),
        "reserve_amount_idr": F.expr("annuity_factor * annual_premium_waived_ccy * fx_rate_used")})


def curve_valuation(ex: Extracts, curves: DataFrame, months=None) -> tuple[Valuation, DataFrame, DataFrame]:
    """Months valued on their curves: the valuation, its scenarios and the missing terms.

    A month's basis plays no part, all its other checks do. Rows whose curve lacks a
    term have no reserve; they keep ``curve`` and ``qmap`` for further use.
    """
    scenarios = monthly_scenarios(ex, months).withColumn("basis", F.lit(CURVE_BASIS))
    valued = value_scenarios(ex, scenarios, MONTH_KEYS, months=months)
    rows = with_qmap(_with_curve(valued.rows, curves), ex, months)
    return Valuation(_discounted(rows), valued.problems, valued.keys), scenarios, missing_terms(rows)


def reserve_on_curve(spark: SparkSession, folder: str, month: str | date = DEFAULT_MONTH,
                     clock: datetime | None = None) -> DataFrame:
    """Reserve rows of ``month`` with each future premium discounted at the curve's rate for its term.

    Fails as the lenient valuation does, except for the month's basis, and if the curve
    lacks a term that a policy needs; the message names currencies and terms.
    """
    ex = read_extracts(spark, folder)
    months = require_configured(ex, _as_date(month))
    valued, _, missing = curve_valuation(ex, read_curves(spark, folder, months), months)
    raise_if_any(valued.problems, f"valuation of {months[0]} on its yield curve")
    lacking = [f"{r.currency} {r.term}" for r in missing.orderBy("currency", "term").collect()]
    if lacking:
        raise DataQualityError("yield_curve_terms_missing", len(lacking), lacking,
                               f"currencies and terms in years without a usable rate in {months[0]}")
    return reserve_table(valued.rows, RunStamp.new("reserve_curve", months[0], clock), MONTH_KEYS)


def reserve_ifrs17_job(spark: SparkSession, folder: str, month: str | date = DEFAULT_MONTH) -> DataFrame:
    """One month's waived policies on an IFRS 17 basis, without risk adjustment or service margin."""
    return reserve_on_curve(spark, folder, month).select(*IFRS17_COLUMNS)


def equivalent_flat_rates_job(spark: SparkSession, folder: str, low: float = -0.5, high: float = 1.0,
                              parts: int = 64, rounds: int = 7) -> DataFrame:
    """Per month and currency, the flat rate between ``low`` and ``high`` that gives the curve's reserve.

    The reserve at a flat rate i is a sum of payments per year, each divided by
    (1 + i)^k. So the expected payments are added up per year once, and the rate is then
    looked for in the few sums: each round cuts the interval with a change of sign into
    ``parts``. Null if no rate fits, or every one does.
    """
    ex = read_extracts(spark, folder)
    valued, scenarios, missing = curve_valuation(ex, read_curves(spark, folder))
    failed = valued.problems.select("valuation_month").union(missing.select("valuation_month")).distinct()
    passing = scenarios.select("valuation_month", "interest_rate").join(failed, "valuation_month", "left_anti")
    rows = valued.rows.join(F.broadcast(passing.select("valuation_month")), "valuation_month", "left_semi")
    alive = A.survival_sql("current_age_at_val", "remaining_waiver_years", "qmap")
    paid = rows.select("valuation_month", F.col("normalized_currency").alias("Currency"),
                       "annual_premium_waived_ccy", F.posexplode(F.expr(alive)).alias("k", "p"))
    per_year = paid.groupBy("valuation_month", "Currency", "k").agg(
        F.sum(F.col("p") * F.col("annual_premium_waived_ccy")).alias("amount"))
    flows = per_year.groupBy("valuation_month", "Currency").agg(
        F.array_sort(F.collect_list(F.struct("k", "amount"))).alias("flows"))
    totals = rows.groupBy("valuation_month", F.col("normalized_currency").alias("Currency")).agg(
        F.sum("reserve_amount_ccy").alias("curve_reserve_ccy"))
    found = totals.join(flows, ["valuation_month", "Currency"]).join(F.broadcast(passing), "valuation_month")
    found = found.withColumn("configured_rate", F.expr(A.raw_key_rate_sql("interest_rate", "Currency")))

    def reserve_at(rate: str) -> str:
        return f"aggregate(flows, 0.0D, (s_, f_) -> s_ + f_.amount / power(1.0D + {rate}, f_.k))"

    # A year's payments other than the first give every rate the same reserve if they are all 0.
    found = found.withColumns({
        "low": F.when(F.expr("exists(flows, f_ -> f_.k > 0 and f_.amount <> 0)"), F.lit(low)), "width": F.lit(high - low)})
    for number in range(rounds):
        # Later on, rounding can hide the change of sign.
        fallback = "low" if number else "null"
        points = f"transform(sequence(0, {parts}), j_ -> low + width * j_ / {parts})"
        found = found.withColumn("gaps", F.expr(
            f"transform({points}, i_ -> named_struct('i', i_, 'gap', {reserve_at('i_')} - curve_reserve_ccy))"))
        first = ("try_element_at(filter(gaps, (g_, j_) -> g_.gap = 0 or "
                 "signum(g_.gap) * signum(get(gaps, j_ + 1).gap) < 0), 1)")
        found = found.withColumn("low", F.expr(f"coalesce({first}.i, {fallback})")).withColumn("width", F.col("width") / parts).drop("gaps")
    return found.select(
        "valuation_month", "Currency", "curve_reserve_ccy", F.col("low").alias("equivalent_rate"), "configured_rate",
        F.when(F.col("configured_rate").isNotNull(), F.expr(reserve_at("configured_rate"))).alias("configured_reserve_ccy"))
