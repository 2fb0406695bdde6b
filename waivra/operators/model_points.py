"""Model points: the waived policies of a month with everything needed to value them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import UNMAPPED
from ..sources.extracts import (
    POLICY_MONTH, Extracts, conform_basic_premiums, conform_rider_premiums,
    conform_waiver_dates, month_filter,
)

# Master columns that carry product dimensions of their own; the mapping
# extract is the only source of product dimensions, so these are dropped.
# Names are compared after stripping, lower-casing and turning blanks into '_'.
PRODUCT_COLUMN_NAMES = (
    "plan_code", "plancode", "plan", "prod_name", "product_name", "prodname",
    "productname", "company",
)

WAIVED_STATUS = "B"

MODEL_POINT_COLUMNS = [
    "policy_number", "Payment_Mode", "Insured_Age_at_entry", "Sex", "Currency",
    "Waived_Start_Date", "Waived_End_Date", "Plan_Code", "Prod_Name", "Company",
    "ANN_REG_PREM_CCY", "rider_premium",
]


def normalize_column_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def drop_product_columns(df: DataFrame) -> DataFrame:
    """Drop legacy product-dimension columns from the policy master."""
    legacy = [c for c in df.columns if normalize_column_name(c) in PRODUCT_COLUMN_NAMES]
    return df.drop(*legacy)


def select_waived(policies: DataFrame) -> DataFrame:
    """Master rows whose status is exactly 'B' (case and blanks matter)."""
    return policies.filter(F.col("Status_Policy") == F.lit(WAIVED_STATUS))


def rider_codes(ex: Extracts) -> DataFrame:
    """(extract_month, Code) for every rider code a month's configuration waives."""
    return ex.assumptions.select(
        F.col("valuation_month").alias("extract_month"),
        F.explode("waiver_rider_plan_codes").alias("Code"),
    ).distinct()


def waived_rider_totals(ex: Extracts, months=None) -> DataFrame:
    """Sum of qualifying rider premium per policy-month.

    Only lines whose code is exactly one of the month's waived codes count;
    null and NaN premiums are ignored and repeated lines all count. The sum is
    pre-aggregated on the map side, so a group policy with millions of lines
    shuffles one partial row per task.
    """
    riders = month_filter(conform_rider_premiums(ex.rider_premiums), months)
    qualifying = riders.join(ex.small(month_filter(rider_codes(ex), months)),
                             ["extract_month", "Code"], "left_semi")
    return qualifying.groupBy(*POLICY_MONTH).agg(
        F.coalesce(F.sum("BASIC_PREM_EXTRACT"), F.lit(0.0)).alias("rider_premium"))


def model_points(ex: Extracts, months=None) -> DataFrame:
    """Waived master rows enriched with dates, dimensions and premiums.

    Every lookup is a left join on (extract_month, policy_number), so all of
    them share one hash partitioning of the key and shuffle each input once.
    Repeated master rows each give a model point. The lookups must hold each
    key once per month; ``duplicate_lookup_keys`` is the gate for that.
    """
    pol = drop_product_columns(select_waived(month_filter(ex.policies, months)))
    dates = month_filter(conform_waiver_dates(ex.waiver_dates), months).select(
        *POLICY_MONTH, "Waived_Start_Date", "Waived_End_Date")
    mapping = month_filter(ex.product_mapping, months).select(
        *POLICY_MONTH, "Plan_Code", "Prod_Name", "Company")
    basic = month_filter(conform_basic_premiums(ex.basic_premiums), months).select(
        *POLICY_MONTH, "ANN_REG_PREM_CCY")
    riders = waived_rider_totals(ex, months)
    joined = (
        pol.join(dates, POLICY_MONTH, "left")
        .join(mapping, POLICY_MONTH, "left")
        .join(basic, POLICY_MONTH, "left")
        .join(riders, POLICY_MONTH, "left")
    )
    # The issue date rides along for cohort reports; it is not a valuation input.
    issue = F.col("issue_date").cast("date") if "issue_date" in pol.columns else F.lit(None).cast("date")
    return joined.select(
        "extract_month", "policy_number", issue.alias("issue_date"), "Payment_Mode",
        F.col("Insured_Age_at_entry").cast("double").alias("Insured_Age_at_entry"),
        "Sex", "Currency", "Waived_Start_Date", "Waived_End_Date",
        *[F.coalesce(F.col(c), F.lit(UNMAPPED)).alias(c) for c in ("Plan_Code", "Prod_Name", "Company")],
        "ANN_REG_PREM_CCY",
        F.coalesce(F.col("rider_premium"), F.lit(0.0)).alias("rider_premium"),
    )


LOOKUP_TABLES = ("waiver_dates", "product_mapping", "basic_premiums")


def duplicate_lookup_keys(ex: Extracts, months=None) -> DataFrame:
    """Policy numbers held twice or more by a month's lookup extract.

    One row per (table_name, extract_month, policy_number) with the number of
    rows, waived or not, repeats and late rows included. The three extracts'
    keys are counted in one aggregate (one shuffle of the keys only).
    """
    keys = None
    for name in LOOKUP_TABLES:
        t = month_filter(ex.table(name), months).select(F.lit(name).alias("table_name"), *POLICY_MONTH)
        keys = t if keys is None else keys.unionByName(t)
    return (keys.groupBy("table_name", *POLICY_MONTH).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))
