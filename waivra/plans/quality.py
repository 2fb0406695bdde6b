"""Data-quality jobs: violation tables, fallback and population counts, and
profiles of the raw extract values.

Each check is a DataFrame of violations or counts; the valuation gates read
the same operators, so a report and the gate it explains never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import actuarial as A
from ..functions.parse import ISO_DATE, bad_plain_decimal, parse_iso_date
from ..functions.text import lenient_sex_table, normalize_currency, strict_sex_table, strip_ws
from ..operators.model_points import duplicate_lookup_keys, model_points, rider_codes
from ..operators.mortality import mortality_changes, mortality_clean
from ..operators.valuation import LENIENT, assumption_problem_list, valued_points
from ..sources.extracts import EXTRACT_TABLES, POLICY_MONTH, Extracts, conform_waiver_dates, read_extracts
from .scenarios import month_index, monthly_scenarios

LOOKUP_EXTRACTS = ("waiver_dates", "product_mapping", "basic_premiums", "rider_premiums")


def check_unique_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers held twice or more in a month's lookup extract."""
    return duplicate_lookup_keys(read_extracts(spark, folder))


def check_assumptions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Configuration problems per month (lenient and strict)."""
    a = read_extracts(spark, folder).assumptions
    return a.select("valuation_month", F.explode(
        assumption_problem_list("basis", "interest_rate", "strict")).alias("problem")
    ).distinct()


def _months_with_unique_keys(ex: Extracts, tables=("waiver_dates", "product_mapping", "basic_premiums")
                             ) -> DataFrame:
    """Assumption months whose given lookup extracts hold each key once."""
    dups = duplicate_lookup_keys(ex).filter(F.col("table_name").isin(*tables))
    bad = dups.select(F.col("extract_month").alias("valuation_month")).distinct()
    return ex.assumptions.select("valuation_month").join(bad, "valuation_month", "left_anti")


def _all_kept_points(ex: Extracts, mode: str = LENIENT) -> DataFrame:
    return valued_points(ex, monthly_scenarios(ex), mode).filter(F.col("kept"))


def fallback_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often lenient valuation falls back to defaults, per month.

    Only waiver dates are joined: repeated mapping or premium rows would count policies twice.
    """
    ex = read_extracts(spark, folder).without_rows_of("product_mapping", "basic_premiums", "rider_premiums")
    kept = _all_kept_points(ex)
    years = F.expr("CASE WHEN current_age_at_val IS NOT NULL THEN "
                   f"{A.q_fallback_years_sql('current_age_at_val', 'remaining_waiver_years', 'qmap')} ELSE 0 END")
    counts = kept.groupBy("valuation_month").agg(
        F.coalesce(F.sum(years), F.lit(0)).cast("long").alias("q_fallback_years"),
        F.count_if(~F.coalesce(F.col("Sex").isin("M", "F"), F.lit(False))).cast("long").alias("sex_fallback_rows"),
        F.count_if(~F.col("rate_key_found")).cast("long").alias("rate_fallback_rows"))
    modes = model_points(ex).filter(
        F.col("Payment_Mode").isNotNull() & ~F.col("Payment_Mode").isin("A", "S", "Q", "M")
    ).groupBy(F.col("extract_month").alias("valuation_month")).agg(
        F.count_distinct("Payment_Mode").cast("long").alias("unknown_payment_modes"))
    months = ex.assumptions.select("valuation_month")
    out = months.join(counts, "valuation_month", "left").join(modes, "valuation_month", "left")
    return out.select("valuation_month", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
        ("q_fallback_years", "sex_fallback_rows", "rate_fallback_rows", "unknown_payment_modes")])


def population_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waived rows selected, and how many are undated, expired or kept, per month.

    Only waiver dates are joined: repeated mapping or premium rows would count policies twice.
    """
    ex = read_extracts(spark, folder).without_rows_of("product_mapping", "basic_premiums", "rider_premiums")
    pts = valued_points(ex, monthly_scenarios(ex), LENIENT)
    end = F.col("Waived_End_Date")
    expired = end.isNotNull() & (end < F.col("valuation_date"))
    counts = pts.groupBy("valuation_month").agg(
        F.count(F.lit(1)).cast("long").alias("selected_rows"),
        F.count_if(end.isNull()).cast("long").alias("missing_end_rows"),
        F.count_if(expired).cast("long").alias("expired_rows"),
        F.count_if(F.col("kept")).cast("long").alias("kept_rows"),
        F.count_distinct(F.when(F.col("kept"), F.col("policy_number"))).cast("long").alias("distinct_kept_policies"))
    good = _months_with_unique_keys(ex, ("waiver_dates",))
    out = good.join(counts, "valuation_month", "left")
    return out.select("valuation_month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "selected_rows", "missing_end_rows", "expired_rows", "kept_rows", "distinct_kept_policies")])


def currency_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valued rows per normalized currency and month (months with unique keys)."""
    ex = read_extracts(spark, folder)
    kept = _all_kept_points(ex).join(F.broadcast(_months_with_unique_keys(ex)), "valuation_month", "left_semi")
    return kept.groupBy("valuation_month", F.col("normalized_currency").alias("currency")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def currency_rate_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and raw currency text: normalized code and each mode's rate."""
    ex = read_extracts(spark, folder)
    kept = _all_kept_points(ex).join(F.broadcast(_months_with_unique_keys(ex)), "valuation_month", "left_semi")
    grouped = kept.groupBy("valuation_month", "Currency").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    cfg = ex.small(ex.assumptions.select("valuation_month", "interest_rate"))
    from ..functions.text import normalize_currency_sql

    norm = normalize_currency_sql("Currency")
    return grouped.join(cfg, "valuation_month").selectExpr(
        "valuation_month", "Currency", f"{norm} AS normalized_currency",
        f"{A.lenient_rate_sql('interest_rate', 'Currency')} AS lenient_rate",
        f"NOT {A.raw_key_present_sql('interest_rate', 'Currency')} AS lenient_fallback",
        f"{A.normalized_key_rate_sql('interest_rate', norm)} AS strict_rate", "rows")


def sex_mapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw sex value's mortality table in lenient and strict mode."""
    p = read_extracts(spark, folder).policies
    g = p.groupBy("Sex").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                             F.count_if(F.col("Status_Policy") == "B").cast("long").alias("waived_rows"))
    return g.select("Sex", lenient_sex_table("Sex").alias("lenient_table"),
                    strict_sex_table("Sex").alias("strict_table"), "rows", "waived_rows")


def rider_code_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rider lines per month and raw code, marking the codes the month waives."""
    ex = read_extracts(spark, folder)
    r = ex.rider_premiums
    prem = F.col("BASIC_PREM_EXTRACT")
    g = r.groupBy("extract_month", "Code").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("policy_number").cast("long").alias("policies"),
        F.coalesce(F.sum(F.when(~F.isnan(prem), prem)), F.lit(0.0)).alias("premium_total"))
    codes = ex.small(rider_codes(ex).withColumn("waived", F.lit(True)))
    return g.join(codes, ["extract_month", "Code"], "left").select(
        "extract_month", "Code", "lines", "policies", "premium_total",
        F.coalesce(F.col("waived"), F.lit(False)).alias("waived"))


def rider_premium_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rider lines with unusable or suspicious premiums or codes."""
    ex = read_extracts(spark, folder)
    r = ex.rider_premiums
    prem = F.col("BASIC_PREM_EXTRACT")
    codes = ex.small(ex.assumptions.select(F.col("valuation_month").alias("extract_month"),
                                           F.col("waiver_rider_plan_codes").alias("codes")))
    cleaned = F.upper(strip_ws("Code"))
    near = (F.col("Code").isNotNull() & ~F.coalesce(F.array_contains("codes", F.col("Code")), F.lit(False))
            & F.coalesce(F.exists("codes", lambda c: c == cleaned), F.lit(False)))
    copies = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = copies.join(codes, "extract_month", "left")
    w = F.col("_copies")
    return flagged.groupBy("extract_month").agg(
        F.sum(w).cast("long").alias("lines"),
        F.sum(F.when(prem.isNull(), w).otherwise(0)).cast("long").alias("null_premium"),
        F.sum(F.when(F.isnan(prem), w).otherwise(0)).cast("long").alias("nan_premium"),
        F.sum(F.when(prem < 0, w).otherwise(0)).cast("long").alias("negative_premium"),
        F.sum(F.when(F.col("Code").isNull(), w).otherwise(0)).cast("long").alias("null_code"),
        F.sum(F.when(near, w).otherwise(0)).cast("long").alias("near_miss_code"),
        F.sum(w - 1).cast("long").alias("repeated_lines"))


def orphan_extract_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup extract and month: rows naming no policy of that month's master."""
    ex = read_extracts(spark, folder)
    masters = ex.policies.select(*POLICY_MONTH).distinct().withColumn("_m", F.lit(True))
    out = None
    for name in LOOKUP_EXTRACTS:
        # Counted before the join, a group policy's many lines are one row.
        t = ex.table(name).groupBy(*POLICY_MONTH).agg(F.count(F.lit(1)).alias("n")).join(masters, POLICY_MONTH, "left")
        orphan = F.col("_m").isNull()
        g = t.groupBy("extract_month").agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_policies"),
        ).select(F.lit(name).alias("table_name"), "extract_month", "orphan_rows", "orphan_policies")
        out = g if out is None else out.unionByName(g)
    return out


def waiver_date_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waived policies whose waiver dates are missing, unreadable, repeated or implausible."""
    ex = read_extracts(spark, folder)
    waived = ex.policies.filter(F.col("Status_Policy") == "B").select(*POLICY_MONTH).distinct()
    V = ex.small(ex.assumptions.select(F.col("valuation_month").alias("extract_month"), "valuation_date"))
    raw = ex.waiver_dates.select(*POLICY_MONTH, "Waived_Start_Date", "Waived_End_Date")
    n_rows = raw.groupBy(*POLICY_MONTH).agg(F.count(F.lit(1)).alias("n"))
    per_policy = waived.join(n_rows, POLICY_MONTH, "left").select(
        *POLICY_MONTH, F.when(F.col("n").isNull(), F.lit("no_waiver_row"))
        .when(F.col("n") >= 2, F.lit("two_waiver_rows")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    s_txt, e_txt = F.col("Waived_Start_Date"), F.col("Waived_End_Date")
    s, e = parse_iso_date("Waived_Start_Date"), parse_iso_date("Waived_End_Date")
    empty_s = s_txt.isNull() | (s_txt == "")
    empty_e = e_txt.isNull() | (e_txt == "")
    rows = raw.join(waived, POLICY_MONTH, "left_semi").join(V, "extract_month", "left")
    reasons = F.array_compact(F.array(
        F.when(empty_s, F.lit("null_start")),
        F.when(empty_e, F.lit("null_end")),
        F.when(~empty_s & ~s_txt.rlike(ISO_DATE) | (~empty_s & s_txt.rlike(ISO_DATE) & s.isNull()), F.lit("bad_start")),
        F.when(~empty_e & ~e_txt.rlike(ISO_DATE) | (~empty_e & e_txt.rlike(ISO_DATE) & e.isNull()), F.lit("bad_end")),
        F.when(s > F.col("valuation_date"), F.lit("start_after_valuation")),
        F.when(e < s, F.lit("end_before_start")),
    ))
    per_row = rows.select(*POLICY_MONTH, F.explode(reasons).alias("reason"))
    return per_policy.unionByName(per_row).distinct().select("extract_month", "policy_number", "reason")


def stale_waiver_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies still marked waived although their waiver ended before the valuation date."""
    ex = read_extracts(spark, folder)
    good = _months_with_unique_keys(ex, ("waiver_dates",)).select(
        F.col("valuation_month").alias("extract_month"))
    waived = ex.policies.filter(F.col("Status_Policy") == "B").select(*POLICY_MONTH).distinct()
    dates = conform_waiver_dates(ex.waiver_dates).select(*POLICY_MONTH, "Waived_End_Date")
    V = ex.small(ex.assumptions.select(F.col("valuation_month").alias("extract_month"), "valuation_date"))
    j = (waived.join(F.broadcast(good), "extract_month", "left_semi").join(dates, POLICY_MONTH)
         .join(V, "extract_month").filter(F.col("Waived_End_Date") < F.col("valuation_date")))
    return j.select("extract_month", "policy_number", "Waived_End_Date",
                    F.datediff("valuation_date", "Waived_End_Date").cast("int").alias("days_past_end"))


def mortality_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    return mortality_clean(read_extracts(spark, folder).mortality)


def mortality_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = mortality_clean(read_extracts(spark, folder).mortality)
    return mortality_changes(clean, month_index(clean))


DISTINCT_RSD = 0.01


def distinct_policy_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct policies (HyperLogLog++, 1% standard error) per extract and month."""
    ex = read_extracts(spark, folder)
    out = None
    for name in EXTRACT_TABLES:
        g = ex.table(name).groupBy("extract_month").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.approx_count_distinct("policy_number", DISTINCT_RSD).cast("double").alias("approx_policies"),
        ).select(F.lit(name).alias("table_name"), "extract_month", "rows", "approx_policies")
        out = g if out is None else out.unionByName(g)
    return out


__all__ = ["bad_plain_decimal"]
