"""Valuation of model points under scenario rows, with its diagnostics.

``value_scenarios`` is the one valuation plan: points of each month join the
(broadcast) scenario rows of that month and the (broadcast) life-table maps of
that month, then every remaining column is a narrow JVM projection. Lenient
and strict mode share the annuity expression and differ only in how currency,
sex and rates are read and in which problems reject a run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions import actuarial as A
from ..functions.sql import in_list
from ..functions.text import (
    VALID_CURRENCIES, lenient_sex_table_sql, normalize_currency_sql, strict_sex_table_sql, strip_ws_sql,
)
from ..session import materialize
from ..sources.extracts import Extracts, month_filter
from .model_points import duplicate_lookup_keys, model_points
from .mortality import mortality_clean, mortality_maps

LENIENT = "lenient"
STRICT = "strict"

# Problems of a single model point, as named in violation tables.
ROW_PROBLEMS_LENIENT = ("null_age", "null_start", "bad_currency")
ROW_PROBLEMS_STRICT = ROW_PROBLEMS_LENIENT + ("no_rate", "unknown_sex", "bad_q")

PROBLEM_SCHEMA_COLUMNS = ["scenario_name", "check", "policy_number"]


@dataclass(frozen=True)
class RunStamp:
    """Identity and clock of one run, stamped on every output row."""

    run_id: str | Column
    calculation_timestamp: datetime

    @staticmethod
    def new(process: str, month, clock: datetime | None = None) -> "RunStamp":
        now = (clock or datetime.now()).replace(microsecond=0)
        tag = str(month).replace("-", "")[:6]
        return RunStamp(f"{process}_{tag}_{now:%Y%m%d_%H%M%S}", now)

    @staticmethod
    def of_each(process: str, month_column: str, clock: datetime | None = None) -> "RunStamp":
        """One clock for many runs, each row named after the month in ``month_column``."""
        now = (clock or datetime.now()).replace(microsecond=0)
        return RunStamp(F.concat(F.lit(f"{process}_"), F.date_format(month_column, "yyyyMM"),
                                 F.lit(f"_{now:%Y%m%d_%H%M%S}")), now)


@dataclass
class Valuation:
    """Valued rows of every scenario and the problems that reject a run.

    ``rows`` holds one row per kept model point and scenario. ``problems``
    holds (keys..., scenario_name, check, policy_number) with a null policy for
    scenario- or month-level problems. A run (one value of ``keys``) passes
    when it has no problem row.
    """

    rows: DataFrame
    problems: DataFrame
    keys: list[str]

    def passing(self, scenarios: DataFrame) -> DataFrame:
        """Run keys of ``scenarios`` without any problem."""
        runs = scenarios.select(*self.keys).distinct()
        return runs.join(self.problems.select(*self.keys).distinct(), self.keys, "left_anti")

    def outcome(self, scenarios: DataFrame) -> DataFrame:
        """Run keys with ``ok`` true when the run passes."""
        runs = scenarios.select(*self.keys).distinct()
        bad = self.problems.select(*self.keys).distinct().withColumn("_bad", F.lit(True))
        return runs.join(bad, self.keys, "left").select(
            *self.keys, F.col("_bad").isNull().alias("ok"))

    def passing_rows(self, scenarios: DataFrame) -> DataFrame:
        return self.rows.join(self.passing(scenarios), self.keys, "left_semi")


def assumption_problem_list_sql(basis: str, rates: str, mode: str) -> str:
    """Configuration problems of a scenario, as SQL for an array of names.

    basis_lenient: basis lower-cased is not 'local' (fails both modes).
    Strict only: basis_strict (trimmed basis is not exactly 'Local'),
    rate_missing_idr / rate_missing_usd (no key normalizing to it, null keys
    skipped) and rate_invalid (a keyed entry with a null rate or one of -1 or less).
    """
    b = f"coalesce({basis}, 'Local')"
    checks = [f"CASE WHEN lower({b}) <> 'local' THEN 'basis_lenient' END"]
    if mode == STRICT:
        keys = f"transform(filter({rates}, e_ -> e_.currency IS NOT NULL), e_ -> {normalize_currency_sql('e_.currency')})"
        checks += [
            f"CASE WHEN {strip_ws_sql(b)} <> 'Local' THEN 'basis_strict' END",
            f"CASE WHEN NOT array_contains({keys}, 'IDR') THEN 'rate_missing_idr' END",
            f"CASE WHEN NOT array_contains({keys}, 'USD') THEN 'rate_missing_usd' END",
            f"CASE WHEN exists({rates}, e_ -> e_.currency IS NOT NULL AND (e_.rate IS NULL OR e_.rate <= -1)) "
            f"THEN 'rate_invalid' END",
        ]
    return f"array_compact(array({', '.join(checks)}))"


def assumption_problem_list(basis: str, rates: str, mode: str) -> Column:
    return F.expr(assumption_problem_list_sql(basis, rates, mode))


def valued_points(ex: Extracts, scenarios: DataFrame, mode: str = LENIENT, months=None) -> DataFrame:
    """Every model point of a scenario's data month under that scenario.

    Holds all points, kept or not, with the valuation columns and, per row, the
    array ``row_problems`` (empty when the point is valued cleanly).
    """
    points = model_points(ex, months).withColumnRenamed("extract_month", "data_month")
    maps = mortality_maps(mortality_clean(month_filter(ex.mortality, months)))
    maps = maps.withColumnRenamed("extract_month", "data_month")
    j = points.join(ex.small(scenarios), "data_month").join(ex.small(maps), "data_month", "left")

    raw_term = A.years_between_sql("valuation_date", "Waived_End_Date")
    since = A.years_between_sql("Waived_Start_Date", "valuation_date")
    if mode == STRICT:
        sex_table = strict_sex_table_sql("Sex")
        rate = A.normalized_key_rate_sql("interest_rate", "normalized_currency")
        has_rate = A.normalized_key_present_sql("interest_rate", "normalized_currency")
    else:
        sex_table = lenient_sex_table_sql("Sex")
        rate = A.lenient_rate_sql("interest_rate", "Currency", "default_rate")
        has_rate = A.raw_key_present_sql("interest_rate", "Currency")
    stage1 = j.selectExpr(
        "*",
        f"{since} AS years_since_start",
        f"Insured_Age_at_entry + {since} AS current_age_at_val",
        f"{raw_term} AS years_remaining_raw",
        f"{A.remaining_term_sql(raw_term)} AS remaining_waiver_years",
        f"coalesce({raw_term} >= 0, false) AS kept",
        f"{A.payment_factor_sql('Payment_Mode')} AS payment_factor",
        f"{normalize_currency_sql('Currency')} AS normalized_currency",
        f"{sex_table} AS mortality_table_used",
    )
    valid = f"normalized_currency IN {in_list(VALID_CURRENCIES)}"
    problems = [
        "CASE WHEN Insured_Age_at_entry IS NULL THEN 'null_age' END",
        "CASE WHEN Waived_Start_Date IS NULL THEN 'null_start' END",
        f"CASE WHEN NOT {valid} THEN 'bad_currency' END",
    ]
    if mode == STRICT:
        problems += [
            f"CASE WHEN {valid} AND NOT rate_key_found THEN 'no_rate' END",
            "CASE WHEN mortality_table_used IS NULL THEN 'unknown_sex' END",
            "CASE WHEN current_age_at_val IS NOT NULL AND qmap IS NOT NULL AND "
            f"{A.visits_bad_q_sql('current_age_at_val', 'remaining_waiver_years', 'qmap')} THEN 'bad_q' END",
        ]
    stage2 = stage1.selectExpr(
        "*",
        f"{rate} AS interest_rate_used",
        f"{has_rate} AS rate_key_found",
        "CASE mortality_table_used WHEN 'male' THEN male_q WHEN 'female' THEN female_q END AS qmap",
        "CASE WHEN normalized_currency = 'USD' THEN usd_to_idr_rate ELSE 1.0D END AS fx_rate_used",
        "coalesce(ANN_REG_PREM_CCY, 0.0D) * payment_factor AS annual_basic_premium_ccy",
        "coalesce(rider_premium, 0.0D) * payment_factor AS annual_rider_premium_ccy",
        f"{A.raw_key_rate_sql('interest_rate', "'IDR'")} AS interest_rate_idr_used",
        f"{A.raw_key_rate_sql('interest_rate', "'USD'")} AS interest_rate_usd_used",
    )
    # A scenario carrying ``q_factor`` scales every death probability it uses.
    q_scale = "q_factor" if "q_factor" in scenarios.columns else None
    annuity = A.annuity_factor_sql("current_age_at_val", "remaining_waiver_years", "interest_rate_used",
                                   "qmap", strict=(mode == STRICT), q_scale=q_scale)
    stage3 = stage2.selectExpr(
        "*",
        f"{annuity} AS annuity_factor",
        "annual_basic_premium_ccy + annual_rider_premium_ccy AS annual_premium_waived_ccy",
        f"array_compact(array({', '.join(problems)})) AS row_problems",
    )
    return stage3.selectExpr(
        "*",
        "annual_basic_premium_ccy * fx_rate_used AS annual_basic_premium_idr",
        "annual_rider_premium_ccy * fx_rate_used AS annual_rider_premium_idr",
        "annual_premium_waived_ccy * fx_rate_used AS annual_premium_waived_idr",
        "annuity_factor * annual_premium_waived_ccy AS reserve_amount_ccy",
        "annuity_factor * annual_premium_waived_ccy * fx_rate_used AS reserve_amount_idr",
    )


# Columns only needed while valuing: the per-month life-table maps and the
# scenario's lists. They are dropped before the valued rows are stored, since
# a map per row would multiply the stored size; ``with_qmap`` restores q.
BULKY_COLUMNS = ("male_q", "female_q", "qmap", "interest_rate", "rider_codes")


def value_scenarios(ex: Extracts, scenarios: DataFrame, keys: list[str], mode: str = LENIENT,
                    months=None, store: bool = True) -> Valuation:
    """Value ``scenarios`` and collect every problem that rejects a run.

    ``months`` limits the extracts read (``None`` reads all months); it must
    cover the data months of ``scenarios``. With ``store`` the kept rows are
    computed once and stored (see ``materialize``), so the gates and every
    table built on the valuation read the same rows instead of revaluing.
    """
    v = valued_points(ex, scenarios, mode, months)
    kept = v.filter(F.col("kept")).drop(*BULKY_COLUMNS)
    if store:
        kept = materialize(kept)
    row_problems = kept.filter(F.size("row_problems") > 0).select(
        *keys, "scenario_name", F.explode("row_problems").alias("check"), "policy_number")
    scen_problems = scenarios.select(
        *keys, "scenario_name",
        F.explode(assumption_problem_list("basis", "interest_rate", mode)).alias("check"),
        F.lit(None).cast("string").alias("policy_number"))
    dups = duplicate_lookup_keys(ex, months).select(
        F.col("extract_month").alias("data_month"),
        F.concat(F.lit("duplicate_key:"), F.col("table_name")).alias("check"),
        "policy_number")
    month_problems = dups.join(ex.small(scenarios.select(*keys, "scenario_name", "data_month")),
                               "data_month").select(*keys, "scenario_name", "check", "policy_number")
    problems = row_problems.unionByName(scen_problems).unionByName(month_problems)
    return Valuation(rows=kept, problems=problems, keys=keys)


def with_qmap(rows: DataFrame, ex: Extracts, months=None) -> DataFrame:
    """Re-attach each valued row's life-table map (``qmap``) from its month."""
    maps = mortality_maps(mortality_clean(month_filter(ex.mortality, months)))
    maps = maps.withColumnRenamed("extract_month", "data_month")
    return rows.join(ex.small(maps), "data_month", "left").withColumn(
        "qmap", F.expr("CASE mortality_table_used WHEN 'male' THEN male_q WHEN 'female' THEN female_q END")
    ).drop("male_q", "female_q")


SAMPLE_SIZE = 20


def problem_summary(problems: DataFrame, keys: list[str], size: int = SAMPLE_SIZE) -> DataFrame:
    """Per value of ``keys``: the number of distinct policies, and the first ``size`` of them.

    A policy counts once, however many rows or scenarios have it. Spark keeps the first
    ``size`` of each task before the shuffle, so one very frequent problem is no burden.
    """
    each = problems.select(*keys, "policy_number").distinct()
    first = Window.partitionBy(*keys).orderBy("policy_number")
    samples = (each.where("policy_number is not null").withColumn("place", F.row_number().over(first))
               .where(F.col("place") <= size).groupBy(*keys)
               .agg(F.array_sort(F.collect_list("policy_number")).alias("sample")))
    counts = each.groupBy(*keys).agg(F.count("policy_number").alias("policies"))
    return counts.join(samples, keys, "left").withColumn("sample", F.coalesce("sample", F.array().cast("array<string>")))


def raise_if_any(problems: DataFrame, what: str) -> None:
    """Gate: fails if there is any problem, with the count and a sample of policies of each check.

    A problem of a whole month or scenario counts as one violation without a sample.
    """
    if problems.isEmpty():
        return
    found = problem_summary(problems, ["check"]).orderBy("check").collect()
    failed = [(r["check"], max(r["policies"], 1), r["sample"]) for r in found]
    raise DataQualityError(*failed[0], detail=f"{what} rejected", failed=failed)


RESERVE_AUDIT = [
    "valuation_date_used", "basis_used", "usd_to_idr_rate_used",
    "interest_rate_idr_used", "interest_rate_usd_used",
]


def stamp_reserve(rows: DataFrame, stamp: RunStamp) -> DataFrame:
    """Run id, clock and the assumptions each reserve row was valued with."""
    return rows.withColumns({
        "run_id": F.lit(stamp.run_id),
        "calculation_timestamp": F.lit(stamp.calculation_timestamp).cast("timestamp"),
        "valuation_date_used": F.col("valuation_date"),
        "basis_used": F.col("basis"),
        "usd_to_idr_rate_used": F.col("usd_to_idr_rate"),
    })


RESERVE_COLUMNS = [
    "policy_number", "scenario_name", "Currency", "Company", "Prod_Name", "Plan_Code",
    "current_age_at_val", "remaining_waiver_years", "annuity_factor", "fx_rate_used",
    "annual_premium_waived_ccy", "annual_premium_waived_idr", "reserve_amount_ccy",
    "reserve_amount_idr", "run_id", "calculation_timestamp",
]


def reserve_table(rows: DataFrame, stamp: RunStamp, keys: list[str]) -> DataFrame:
    """Reserve rows in their published shape; Currency is the normalized code."""
    s = stamp_reserve(rows, stamp).withColumn("Currency", F.col("normalized_currency"))
    extra = [
        "Insured_Age_at_entry", "Sex", "Payment_Mode", "Waived_Start_Date", "Waived_End_Date",
        "years_since_start", "payment_factor",
        "annual_basic_premium_ccy", "annual_rider_premium_ccy",
        "annual_basic_premium_idr", "annual_rider_premium_idr", "interest_rate_used",
        "data_month",
    ] + RESERVE_AUDIT
    return s.select(*keys, *RESERVE_COLUMNS, *extra)
