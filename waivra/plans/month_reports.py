"""Reports on one month's valuation: premiums, terms, projections, rankings,
cubes, sensitivities and per-policy diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions import actuarial as A
from ..functions.text import clean_dimension, normalize_currency
from ..operators.model_points import MODEL_POINT_COLUMNS
from ..operators.projection import annuity_projection
from ..operators.valuation import (
    LENIENT, STRICT, raise_if_any, value_scenarios, valued_points, with_qmap,
)
from ..sources.extracts import Extracts, _as_date, month_filter, read_extracts
from .monthly import DEFAULT_MONTH, MONTH_KEYS, model_points_for_month, month_valuation, value_month
from .scenarios import monthly_scenarios, mortality_scaled_scenarios, require_configured, shifted_scenarios


def _valuation_date(ex: Extracts, month) -> DataFrame:
    a = month_filter(ex.assumptions, [_as_date(month)], "valuation_month")
    return a.select(F.col("valuation_month").alias("extract_month"), "valuation_date")


def annual_premium_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Basic and rider premium annualized by payment mode, per model point."""
    pts = model_points_for_month(read_extracts(spark, folder), month)
    f = A.payment_factor("Payment_Mode")
    basic = F.coalesce(F.col("ANN_REG_PREM_CCY"), F.lit(0.0)) * f
    rider = F.coalesce(F.col("rider_premium"), F.lit(0.0)) * f
    return pts.select(
        "policy_number", "Payment_Mode", f.cast("int").alias("payment_factor"),
        basic.alias("annual_basic_premium"), rider.alias("annual_rider_premium"),
        (basic + rider).alias("annual_premium_waived"))


def age_and_term_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Age at the valuation date, remaining term and whether the point is valued."""
    ex = read_extracts(spark, folder)
    pts = model_points_for_month(ex, month).join(ex.small(_valuation_date(ex, month)), "extract_month")
    since = A.years_between_sql("Waived_Start_Date", "valuation_date")
    raw = A.years_between_sql("valuation_date", "Waived_End_Date")
    return pts.selectExpr(
        "policy_number", f"{since} AS years_since_start",
        f"Insured_Age_at_entry + {since} AS current_age_at_val",
        f"{raw} AS years_remaining_raw", f"{A.remaining_term_sql(raw)} AS remaining_waiver_years",
        f"coalesce({raw} >= 0, false) AS kept")


def _gated_rows(ex: Extracts, month, mode: str = LENIENT) -> DataFrame:
    val, _ = month_valuation(ex, month, mode)
    raise_if_any(val.problems, f"{mode} valuation of {_as_date(month)}")
    return val.rows


def annuity_projection_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Policy-years behind each lenient reserve row."""
    ex = read_extracts(spark, folder)
    rows = with_qmap(_gated_rows(ex, month), ex, [_as_date(month)])
    return annuity_projection(rows).select(
        "policy_number", "year_index", "age_used", "q", "q_fallback", "survival", "discount",
        "term_value")


def _policy_reserve(rows: DataFrame) -> DataFrame:
    """Reserve summed per policy with its cleaned company."""
    return rows.groupBy("policy_number", clean_dimension("Company").alias("Company")).agg(
        F.sum("reserve_amount_idr").alias("reserve_idr"))


TOP_N = 10


def top_policies_by_reserve_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                                top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` largest reserves per company (ties by policy number).

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so even a company holding most policies sends only n rows
    per task to the final ranking.
    """
    from pyspark.sql.window import Window

    per_policy = _policy_reserve(_gated_rows(read_extracts(spark, folder), month))
    w = Window.partitionBy("Company").orderBy(F.col("reserve_idr").desc(), F.col("policy_number"))
    return (per_policy.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n)
            .select("Company", F.col("rank").cast("int").alias("rank"), "policy_number", "reserve_idr"))


def reserve_cube_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Reserve at product, company and grand-total level in one table.

    Rows are first reduced to one per policy and product; the grouping sets
    then count those, which equals the distinct policy count because a policy
    carries one mapping row per month. The total is there even without reserves.
    """
    rows = _gated_rows(read_extracts(spark, folder), month)
    per_policy = rows.groupBy(
        clean_dimension("Company").alias("Company"), clean_dimension("Prod_Name").alias("Prod_Name"),
        "policy_number",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("reserve_amount_idr").alias("r"),
          F.sum("annual_premium_waived_idr").alias("p"))
    sums = [F.count(F.lit(1)).alias("policy_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("r"), F.lit(0.0)).alias("reserve_idr"),
            F.coalesce(F.sum("p"), F.lit(0.0)).alias("premium_idr")]
    groups = per_policy.rollup("Company", "Prod_Name").agg(*sums, F.grouping_id().alias("gid")).filter("gid < 3")
    cube = groups.unionByName(per_policy.agg(*sums).withColumn("gid", F.lit(3)), allowMissingColumns=True)
    level = (F.when(F.col("gid") == 0, F.lit("product")).when(F.col("gid") == 1, F.lit("company"))
             .otherwise(F.lit("total")))
    return cube.select(level.alias("level"), "Company", "Prod_Name",
                       F.col("policy_count").cast("long").alias("policy_count"),
                       F.col("rows").cast("long").alias("rows"), "reserve_idr", "premium_idr")


DEFAULT_RATE_SHIFTS = (-0.01, 0.0, 0.01)
DEFAULT_FX_FACTORS = (0.9, 1.0, 1.1)


def sensitivity_grid_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                         rate_shifts=DEFAULT_RATE_SHIFTS, fx_factors=DEFAULT_FX_FACTORS) -> DataFrame:
    """Lenient reserve of one month under each (rate shift, FX factor) pair.

    The grid is a set of scenario rows, so all points are valued in one plan.
    """
    ex = read_extracts(spark, folder)
    m = _as_date(month)
    scen = shifted_scenarios(ex, m, rate_shifts, fx_factors)
    keys = ["valuation_month", "rate_shift", "fx_factor"]
    val = value_scenarios(ex, scen, keys, LENIENT, months=[m])
    raise_if_any(val.problems, f"sensitivity of {m}")
    totals = val.rows.groupBy("rate_shift", "fx_factor").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("reserve_amount_idr").alias("reserve_idr"))
    grid = F.broadcast(scen.select("rate_shift", "fx_factor"))
    return grid.join(totals, ["rate_shift", "fx_factor"], "left").select(
        "rate_shift", "fx_factor", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("reserve_idr"), F.lit(0.0)).alias("reserve_idr"))


DEFAULT_Q_FACTORS = (0.8, 0.9, 1.0, 1.1, 1.2)


def mortality_sensitivity_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                              q_factors=DEFAULT_Q_FACTORS) -> DataFrame:
    """Lenient reserve of one month with every death probability scaled by f.

    The mortality counterpart of the rate and FX grid: each factor is a
    scenario row, so the whole grid is valued in one plan. A scaled q above 1
    is capped at 1 (certain death in that year).
    """
    ex = read_extracts(spark, folder)
    m = _as_date(month)
    scen = mortality_scaled_scenarios(ex, m, q_factors)
    val = value_scenarios(ex, scen, ["valuation_month", "q_factor"], LENIENT, months=[m])
    raise_if_any(val.problems, f"mortality sensitivity of {m}")
    totals = val.rows.groupBy("q_factor").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("reserve_amount_idr").alias("reserve_idr"),
        F.sum("annual_premium_waived_idr").alias("premium_idr"))
    grid = F.broadcast(scen.select("q_factor"))
    return grid.join(totals, "q_factor", "left").select(
        "q_factor", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("reserve_idr"), F.lit(0.0)).alias("reserve_idr"),
        F.coalesce(F.col("premium_idr"), F.lit(0.0)).alias("premium_idr"))


# Upper ends (in whole years) of the remaining-term bands; longer terms fall
# in one open band above the last.
DEFAULT_TERM_BANDS = (5, 10, 15, 20)


def term_band_sql(term: str, edges=DEFAULT_TERM_BANDS) -> tuple[str, str]:
    """(label, lower bound) of the band holding an integer term of at least 1."""
    lows = [1, *[e + 1 for e in edges]]
    label = " ".join(f"WHEN {term} <= {hi} THEN '{lo}-{hi}'" for lo, hi in zip(lows, edges))
    low = " ".join(f"WHEN {term} <= {hi} THEN {lo}" for lo, hi in zip(lows, edges))
    return (f"CASE {label} ELSE '{lows[-1]}+' END", f"CASE {low} ELSE {lows[-1]} END")


def reserve_by_currency_and_term_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                                     term_bands=DEFAULT_TERM_BANDS) -> DataFrame:
    """IDR reserve, premium and policies per normalized currency and remaining-term band.

    For asset-liability matching: how much of the waiver liability falls due
    in each currency over each horizon. One aggregate with few groups, so it
    combines map side.
    """
    rows = _gated_rows(read_extracts(spark, folder), month)
    label, low = term_band_sql("remaining_waiver_years", term_bands)
    banded = rows.selectExpr(
        "normalized_currency AS Currency", f"{label} AS term_band", f"{low} AS term_from",
        "policy_number", "annual_premium_waived_ccy", "annual_premium_waived_idr", "reserve_amount_ccy",
        "reserve_amount_idr")
    return banded.groupBy("Currency", "term_band", "term_from").agg(
        F.count_distinct("policy_number").cast("long").alias("policies"),
        F.sum("annual_premium_waived_ccy").alias("premium_ccy"),
        F.sum("annual_premium_waived_idr").alias("premium_idr"),
        F.sum("reserve_amount_ccy").alias("reserve_ccy"),
        F.sum("reserve_amount_idr").alias("reserve_idr"),
    ).select("Currency", "term_band", F.col("term_from").cast("int").alias("term_from"), "policies",
             "premium_ccy", "premium_idr", "reserve_ccy", "reserve_idr")


def reserve_by_issue_year_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """IDR reserve, premium and policies per company and policy issue year.

    Shows which issue cohorts carry the waiver liability. Rows without an
    issue date form their own group (issue_year null) rather than being dropped.
    """
    rows = _gated_rows(read_extracts(spark, folder), month)
    return rows.groupBy(
        clean_dimension("Company").alias("Company"), F.year("issue_date").alias("issue_year"),
    ).agg(
        F.count_distinct("policy_number").cast("long").alias("policies"),
        F.sum("annual_premium_waived_idr").alias("premium_idr"),
        F.sum("reserve_amount_idr").alias("reserve_idr"),
    )


def expiring_waivers_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                         horizon_months: int = 12) -> DataFrame:
    """Valued policies whose waiver ends within the horizon, with the reserve released."""
    rows = _gated_rows(read_extracts(spark, folder), month)
    V = F.col("valuation_date")
    end = F.col("Waived_End_Date")
    soon = rows.filter((end >= V) & (end < F.add_months(V, horizon_months)))
    return soon.groupBy("policy_number", clean_dimension("Company").alias("Company"),
                        "Waived_End_Date", "valuation_date").agg(
        F.sum("reserve_amount_idr").alias("reserve_idr")).select(
        "policy_number", "Company", "Waived_End_Date",
        F.datediff(end, V).cast("int").alias("days_left"), "reserve_idr")


def reserve_runoff_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Expected and discounted waived premium per company and future policy year."""
    ex = read_extracts(spark, folder)
    rows = with_qmap(_gated_rows(ex, month), ex, [_as_date(month)]).withColumn(
        "Company", clean_dimension("Company"))
    years = annuity_projection(rows, carry=["Company", "annual_premium_waived_idr"])
    prem = F.col("annual_premium_waived_idr")
    return years.groupBy("Company", "year_index").agg(
        F.count_distinct("policy_number").cast("long").alias("policies"),
        F.sum(prem * F.col("survival")).alias("expected_premium_idr"),
        F.sum(prem * F.col("term_value")).alias("pv_premium_idr"))


PERCENTILE_ACCURACY = 10000


def reserve_percentiles_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Approximate p50, p90 and p99 of per-policy reserve by company.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially on the map side; its rank error is at most n / accuracy.
    """
    per_policy = _policy_reserve(_gated_rows(read_extracts(spark, folder), month))
    pct = F.percentile_approx("reserve_idr", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return per_policy.groupBy("Company").agg(
        F.count(F.lit(1)).cast("long").alias("policies"), pct.alias("p")).select(
        "Company", "policies", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"))


MODE_DIFF_THRESHOLD = 0.005


def mode_comparison_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Policies whose strict and lenient reserves differ; none if strict mode rejects the month."""
    ex = read_extracts(spark, folder)
    lenient = _gated_rows(ex, month, LENIENT).groupBy("policy_number").agg(
        F.sum("reserve_amount_idr").alias("lenient_reserve_idr"))
    try:
        strict_rows = _gated_rows(ex, month, STRICT)
    except DataQualityError:
        return spark.createDataFrame([], "policy_number string, lenient_reserve_idr double, "
                                         "strict_reserve_idr double, diff double")
    strict = strict_rows.groupBy("policy_number").agg(
        F.sum("reserve_amount_idr").alias("strict_reserve_idr"))
    both = lenient.join(strict, "policy_number", "full").select(
        "policy_number",
        F.coalesce(F.col("lenient_reserve_idr"), F.lit(0.0)).alias("lenient_reserve_idr"),
        F.coalesce(F.col("strict_reserve_idr"), F.lit(0.0)).alias("strict_reserve_idr"))
    diff = F.col("strict_reserve_idr") - F.col("lenient_reserve_idr")
    return both.withColumn("diff", diff).filter(F.abs(F.col("diff")) > MODE_DIFF_THRESHOLD)


def _kept_points(ex: Extracts, month, mode: str) -> DataFrame:
    m = _as_date(month)
    return valued_points(ex, monthly_scenarios(ex, require_configured(ex, m)), mode, months=[m]).filter(F.col("kept"))


def check_currency_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Kept waived policies whose currency is neither IDR nor USD after cleaning."""
    kept = _kept_points(read_extracts(spark, folder), month, LENIENT)
    return kept.filter(~F.col("normalized_currency").isin("IDR", "USD")).select(
        "policy_number", "Currency", "normalized_currency").distinct()


def check_model_points_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    """Kept waived policies that strict valuation rejects, with the reason."""
    kept = _kept_points(read_extracts(spark, folder), month, STRICT)
    return kept.select("policy_number", F.explode("row_problems").alias("reason")).distinct()


__all__ = [
    "MODEL_POINT_COLUMNS", "MONTH_KEYS", "normalize_currency", "value_month",
]
