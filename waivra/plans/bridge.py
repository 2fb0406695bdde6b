"""Bridge jobs: five cumulative valuations between two month ends and the
movement analysis built on them.

The two months' model points are read in one pass (a month filter with two
values), joined to the five scenario rows of their month, and valued once.
The movement table is one aggregate over the valued rows; it is written once
to the shared checkpoint folder so that the reconciliation gate and the
returned table read the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import actuarial as A
from ..operators import summaries as S
from ..operators.movement import (
    DEFAULT_TOLERANCE, MOVEMENT_COLUMNS, aligned_policies, movement_table, policy_dimensions,
    policy_scenario_reserve, reconciliation_breaks,
)
from ..operators.valuation import LENIENT, RunStamp, Valuation, raise_if_any, value_scenarios
from ..session import materialize
from ..sources.extracts import Extracts, _as_date, read_extracts
from .scenarios import BRIDGE_STEPS, bridge_scenarios, pair_frame

DEFAULT_LAST = "2024-11-30"
DEFAULT_THIS = "2024-12-31"
PAIR_KEYS = ["last_month", "this_month"]


def bridge_valuation(ex: Extracts, pairs: DataFrame, months=None) -> tuple[Valuation, DataFrame]:
    """Lenient valuation of the five bridge scenarios of every pair in ``pairs``."""
    scen = bridge_scenarios(ex, pairs)
    return value_scenarios(ex, scen, PAIR_KEYS, LENIENT, months), scen


class Bridge:
    """The bridge between two month ends, gated and valued lazily."""

    def __init__(self, ex: Extracts, last_month=DEFAULT_LAST, this_month=DEFAULT_THIS,
                 stamp: RunStamp | None = None, tolerance: float = DEFAULT_TOLERANCE):
        self.ex = ex
        self.last_month = _as_date(last_month)
        self.this_month = _as_date(this_month)
        self.stamp = stamp or RunStamp.new("aom", self.this_month)
        self.tolerance = tolerance
        pairs = pair_frame(ex, self.last_month, self.this_month)
        self.valuation, self.scenarios = bridge_valuation(
            ex, pairs, months=[self.last_month, self.this_month])
        self._checked = False
        self._movement = None

    def check(self) -> "Bridge":
        """Gate: every one of the five valuations passes its checks."""
        if not self._checked:
            raise_if_any(self.valuation.problems,
                         f"bridge {self.last_month} -> {self.this_month}")
            self._checked = True
        return self

    @property
    def rows(self) -> DataFrame:
        """Valued rows of the five scenarios (after the gate)."""
        self.check()
        return self.valuation.rows

    def movement_before_gate(self) -> DataFrame:
        """The movement table, stored once, before the reconciliation gate."""
        if self._movement is None:
            mv = movement_table(self.rows, self.scenarios, PAIR_KEYS, self.stamp.run_id,
                                self.stamp.calculation_timestamp)
            self._movement = materialize(mv)
        return self._movement

    def movement(self) -> DataFrame:
        """The movement table after the reconciliation gate."""
        mv = self.movement_before_gate()
        breaks = reconciliation_breaks(mv, self.tolerance).select(
            F.lit("reconciliation").alias("check"), "policy_number")
        raise_if_any(breaks, f"reconciliation of {self.last_month} -> {self.this_month}")
        return mv


def _bridge(spark: SparkSession, folder: str, last_month, this_month,
            clock: datetime | None = None, tolerance: float = DEFAULT_TOLERANCE) -> Bridge:
    ex = read_extracts(spark, folder)
    return Bridge(ex, last_month, this_month, RunStamp.new("aom", this_month, clock), tolerance)


# Jobs over a folder of extracts.

def bridge_scenarios_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                         this_month=DEFAULT_THIS) -> DataFrame:
    """The union of the five bridge valuations' rows."""
    b = _bridge(spark, folder, last_month, this_month)
    return b.rows.select(
        "scenario_name", "policy_number", F.col("normalized_currency").alias("Currency"),
        "Company", "Prod_Name", "Plan_Code", "remaining_waiver_years", "annuity_factor",
        "annual_premium_waived_idr", "reserve_amount_idr")


def scenario_assumptions_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                             this_month=DEFAULT_THIS) -> DataFrame:
    """The assumptions each bridge scenario applies, as audited on its rows."""
    ex = read_extracts(spark, folder)
    scen = bridge_scenarios(ex, pair_frame(ex, last_month, this_month))
    return scen.select(
        "scenario_name", F.col("data_month").alias("source_month"),
        F.col("valuation_date").alias("valuation_date_used"), F.col("basis").alias("basis_used"),
        F.col("usd_to_idr_rate").alias("usd_to_idr_rate_used"),
        A.raw_key_rate("interest_rate", "'IDR'").alias("interest_rate_idr_used"),
        A.raw_key_rate("interest_rate", "'USD'").alias("interest_rate_usd_used"),
        "rider_codes",
    )


def policy_scenario_reserve_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                                this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return policy_scenario_reserve(b.rows, []).select(
        "scenario_name", "policy_number", "reserve_idr", "present")


def policy_dimensions_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                          this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return policy_dimensions(aligned_policies(b.rows, []), []).select(
        "policy_number", "Company", "Prod_Name", "Plan_Code", "source_scenario")


def align_scenarios_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                        this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return aligned_policies(b.rows, []).select(
        "policy_number", *BRIDGE_STEPS, *[f"has_{s}" for s in BRIDGE_STEPS])


def scenario_totals_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                        this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return S.scenario_totals(b.rows, b.scenarios, []).orderBy("scenario_order").select(
        "scenario", "policy_count", "reserve_total_idr", "annual_premium_waived_idr_total",
        "annual_premium_waived_ccy_total")


def movement_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                 this_month=DEFAULT_THIS, clock: datetime | None = None,
                 tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per-policy analysis of movement between two month ends."""
    b = _bridge(spark, folder, last_month, this_month, clock, tolerance)
    return b.movement().select(*MOVEMENT_COLUMNS)


def check_reconciliation_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                             this_month=DEFAULT_THIS, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Policies whose movement does not reconcile within ``tolerance``."""
    b = _bridge(spark, folder, last_month, this_month, tolerance=tolerance)
    return reconciliation_breaks(b.movement_before_gate(), tolerance).select(
        "policy_number", "status", "reserve_after_aging", "reconciliation_diff")


def summary_total_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                      this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return S.summary_total(b.movement(), [], b.stamp.run_id)


def summary_by_product_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                           this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return S.summary_by(b.movement(), [], ["Company", "Prod_Name", "Plan_Code"])


def summary_by_company_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                           this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return S.summary_by(b.movement(), [], ["Company"])


def summary_by_status_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST,
                          this_month=DEFAULT_THIS) -> DataFrame:
    b = _bridge(spark, folder, last_month, this_month)
    return S.summary_by_status(b.movement(), [])
