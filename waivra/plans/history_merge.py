"""Reserve history: each month's per-policy reserve merged by key.

The history is a versioned table keyed by (valuation_month, scenario_name,
policy_number). Merging a month makes that month's BASE rows exactly the
month's current valuation: new keys are inserted, changed keys updated and
keys no longer valued deleted; other months are untouched. A rejected month
writes nothing, and a rerun leaves the current view unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.valuation import LENIENT
from ..session import new_work_path
from ..sources.extracts import Extracts, read_extracts
from ..sources.versioned import current_view, read_log, replace_scope
from .all_months import passing_reserve_rows
from .scenarios import BASE_SCENARIO

HISTORY_KEYS = ["valuation_month", "scenario_name", "policy_number"]


def merge_months(spark: SparkSession, ex: Extracts, history_path: str, months=None) -> None:
    """Merge the given months (default all) into the history in one run."""
    rows, outcome = passing_reserve_rows(ex, LENIENT, months=months)
    per_policy = rows.groupBy(*HISTORY_KEYS).agg(
        F.sum("reserve_amount_idr").alias("reserve_amount_idr"),
        F.max("annuity_factor").alias("annuity_factor"))
    scope = outcome.filter(F.col("ok")).select(
        "valuation_month", F.lit(BASE_SCENARIO).alias("scenario_name"))
    replace_scope(spark, history_path, per_policy, HISTORY_KEYS, scope, partition_by=["valuation_month"])


def reserve_history(spark: SparkSession, history_path: str) -> DataFrame:
    log = read_log(spark, history_path)
    if log is None:
        return spark.createDataFrame([], "valuation_month date, scenario_name string, policy_number string, "
                                         "reserve_amount_idr double, annuity_factor double")
    return current_view(log, HISTORY_KEYS).select(*HISTORY_KEYS, "reserve_amount_idr", "annuity_factor")


def reserve_history_merge_job(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Merge every month of the book into the history and return its current rows."""
    path = history_path or new_work_path(spark, "reserve_history")
    merge_months(spark, read_extracts(spark, folder), path)
    return reserve_history(spark, path)
