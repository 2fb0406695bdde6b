"""Deaths among waived lives, compared with those that the mortality tables predict.

A life is exposed for a month if it is waived at the month end and still known at the
next. It counts as a death if it is marked so by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import actuarial as A
from ..functions.text import strict_sex_table_sql, strip_ws_sql
from ..operators.dedup import SKIP_AMBIGUOUS, current_rows
from ..operators.model_points import select_waived
from ..operators.mortality import mortality_clean
from ..sources.extracts import POLICY_MONTH, Extracts, conform_waiver_dates, read_extracts
from .scenarios import month_index

DEATH = "D"


def exposed_months(ex: Extracts) -> DataFrame:
    """One row per policy and month of exposure: sex, whole age and whether it died by the next month end.

    Only current rows count; a policy-month with several of them is left out, as are
    lives without an entry age, a known sex or a readable waiver start.
    """
    master = current_rows(ex.policies, SKIP_AMBIGUOUS)
    months = F.broadcast(month_index(ex.policies).select("extract_month", "next_month"))
    after = master.select(F.col("extract_month").alias("next_month"), "policy_number",
                          F.expr(f"coalesce(upper({strip_ws_sql('Status_Policy')}) = '{DEATH}', false)").alias("died"))
    starts = conform_waiver_dates(current_rows(ex.waiver_dates, SKIP_AMBIGUOUS)).select(*POLICY_MONTH, "Waived_Start_Date")
    lives = select_waived(master).selectExpr(
        *POLICY_MONTH, "cast(Insured_Age_at_entry as double) as entry_age", f"{strict_sex_table_sql('Sex')} as sex_table"
    ).where("entry_age is not null and not isnan(entry_age) and sex_table is not null")
    exposed = (lives.join(starts, POLICY_MONTH).where("Waived_Start_Date <= extract_month")
               .join(months, "extract_month").join(after, ["next_month", "policy_number"]))
    since = A.years_between_sql("Waived_Start_Date", "extract_month")
    return exposed.selectExpr(
        *POLICY_MONTH, "if(sex_table = 'male', 'M', 'F') as sex", f"{A.age_at_year_sql('entry_age', since)} as age", "died")


def experience_by_age(ex: Extracts) -> DataFrame:
    """Life-years, actual and expected deaths per sex and ten years of age, over all months."""
    # Policies are added up per month, sex and age before they meet the life tables.
    counts = exposed_months(ex).groupBy("extract_month", "sex", "age").agg(
        F.count(F.lit(1)).alias("months"), F.count_if("died").alias("deaths"))
    tables = mortality_clean(ex.mortality).selectExpr(
        "extract_month", "Age as age", "inline(array(struct('M' as sex, q_male as q), struct('F' as sex, q_female as q)))")
    expected = F.col("months") * F.coalesce("q", F.lit(A.DEFAULT_Q)) / 12
    by_age = counts.join(ex.small(tables), ["extract_month", "sex", "age"], "left").withColumn("expected", expected)
    return by_age.groupBy("sex", F.expr("cast(floor(age / 10) * 10 as int)").alias("age_from")).agg(
        (F.sum("months") / 12).alias("life_years"), F.sum("deaths").alias("actual_deaths"),
        F.sum("expected").alias("expected_deaths")).withColumn(
        "actual_to_expected", F.expr("actual_deaths / nullif(expected_deaths, 0)"))


def mortality_experience_job(spark: SparkSession, folder: str) -> DataFrame:
    return experience_by_age(read_extracts(spark, folder))
