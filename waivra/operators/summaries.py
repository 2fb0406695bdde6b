"""Report summaries of the movement table and of the bridge valuations.

Each is one aggregate whose grouping keys are few compared with the policy
rows; partial aggregation runs map side, so the shuffle carries one row per
group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scenarios import BRIDGE_STEPS
from .movement import MEASURES


def _sums(measures: list[str]):
    return [F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures]


def summary_total(movement: DataFrame, keys: list[str], run_id: str | None = None) -> DataFrame:
    """One row per run: run_id then the sum of each of the twelve measures."""
    out = movement.groupBy(*keys).agg(*_sums(MEASURES)) if keys else movement.agg(*_sums(MEASURES))
    return out.select(*keys, F.lit(run_id).cast("string").alias("run_id"), *MEASURES)


def summary_by(movement: DataFrame, keys: list[str], dims: list[str], distinct_policies: bool = True,
               measures: list[str] | None = None) -> DataFrame:
    """Measures summed per group; ``policy_count`` counts distinct policies or rows."""
    measures = measures or MEASURES
    count = (F.count_distinct("policy_number") if distinct_policies else F.count(F.lit(1)))
    return movement.groupBy(*keys, *dims).agg(count.cast("long").alias("policy_count"), *_sums(measures))


# The status summary has no explained_impact, and the closing reserve before the change.
STATUS_MEASURES = [*MEASURES[:8], "reserve_this_month", "total_impact", "reconciliation_diff"]


def summary_by_status(movement: DataFrame, keys: list[str]) -> DataFrame:
    """Row count and eleven measures (no explained impact) per status."""
    return summary_by(movement, keys, ["status"], distinct_policies=False, measures=STATUS_MEASURES)


def scenario_totals(rows: DataFrame, scenarios: DataFrame, keys: list[str]) -> DataFrame:
    """Audit totals per bridge step; a step without rows keeps a zero row."""
    totals = rows.groupBy(*keys, "scenario_name").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("reserve_amount_idr").alias("reserve_total_idr"),
        F.sum("annual_premium_waived_idr").alias("annual_premium_waived_idr_total"),
        F.sum("annual_premium_waived_ccy").alias("annual_premium_waived_ccy_total"),
    )
    steps = F.broadcast(scenarios.select(*keys, "scenario_name", "scenario_order").distinct())
    return steps.join(totals, [*keys, "scenario_name"], "left").select(
        *keys, F.col("scenario_name").alias("scenario"),
        F.coalesce(F.col("policy_count"), F.lit(0)).cast("long").alias("policy_count"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in (
            "reserve_total_idr", "annual_premium_waived_idr_total", "annual_premium_waived_ccy_total")],
        "scenario_order",
    )


__all__ = ["summary_total", "summary_by", "summary_by_status", "scenario_totals", "BRIDGE_STEPS"]
