"""Analysis of movement: from five bridge valuations to per-policy impacts.

All of alignment, presence flags and the choice of dimensions happen in ONE
aggregate keyed by (run keys, policy_number): conditional sums replace the
chain of outer joins, and ``min_by`` over the scenario priority picks the
whole dimension row. Everything after it is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_dimension
from ..plans.scenarios import BRIDGE_STEPS

DIMENSIONS = ["Company", "Prod_Name", "Plan_Code"]

CONTINUING = "Continuing Policies"
NEW = "New Policies"
TERMINATED = "Terminated Policies"
BRIDGE_ONLY = "Bridge Only"

# The twelve movement measures, in report order.
MEASURES = [
    "reserve_last_month", "interest_rate_impact", "fx_rate_impact", "aging_impact",
    "natural_impact_new", "natural_impact_terminated", "natural_impact_continuing",
    "natural_impact_total", "total_impact", "reserve_this_month", "explained_impact",
    "reconciliation_diff",
]

MOVEMENT_COLUMNS = [
    "policy_number", "Company", "Prod_Name", "Plan_Code", "status",
    "reserve_last_month", "interest_rate_impact", "fx_rate_impact", "aging_impact",
    "natural_impact_new", "natural_impact_terminated", "natural_impact_continuing",
    "natural_impact_total", "total_impact", "reserve_this_month",
    "reserve_after_interest_rate", "reserve_after_fx_rate", "reserve_after_aging",
    "explained_impact", "reconciliation_diff", "run_id", "last_valuation_date",
    "this_valuation_date", "last_config_path", "this_config_path", "calculation_timestamp",
]

DEFAULT_TOLERANCE = 1.0


def policy_scenario_reserve(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One IDR reserve per (run, scenario, policy); a zero reserve is present."""
    return rows.groupBy(*keys, "scenario_name", "policy_number").agg(
        F.sum("reserve_amount_idr").alias("reserve_idr"),
        F.lit(True).alias("present"),
    )


def _priority() -> Column:
    """Closing first: reserve_this_month 0, ..., reserve_last_month 4."""
    expr = F.lit(None).cast("int")
    for i, name in enumerate(reversed(BRIDGE_STEPS)):
        expr = F.when(F.col("scenario_name") == name, F.lit(i)).otherwise(expr)
    return expr


def aligned_policies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per policy: each step's summed reserve (0.0 when absent), its presence
    flag and the whole dimension row of the first step holding it, closing first.

    ``rows`` are the bridge valuation rows with scenario_name, policy_number,
    reserve_amount_idr and the three dimensions.
    """
    aggs = []
    for name in BRIDGE_STEPS:
        hit = F.col("scenario_name") == name
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("reserve_amount_idr"))), F.lit(0.0)).alias(name))
        aggs.append(F.bool_or(hit).alias(f"has_{name}"))
    aggs.append(F.min_by(F.struct(*DIMENSIONS, F.col("scenario_name").alias("source_scenario")),
                         _priority()).alias("dims"))
    return rows.groupBy(*keys, "policy_number").agg(*aggs)


def policy_dimensions(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """Cleaned dimensions per policy: trimmed, blank or null as UNMAPPED."""
    return aligned.select(
        *keys, "policy_number",
        *[clean_dimension(f"dims.{d}").alias(d) for d in DIMENSIONS],
        F.col("dims.source_scenario").alias("source_scenario"),
    )


def policy_status(has_opening: Column, has_closing: Column) -> Column:
    return (
        F.when(has_opening & has_closing, F.lit(CONTINUING))
        .when(has_closing, F.lit(NEW))
        .when(has_opening, F.lit(TERMINATED))
        .otherwise(F.lit(BRIDGE_ONLY))
    )


def attribute_movement(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """Status and the impact columns from the aligned reserves."""
    r0, r1, r2, r3, r4 = (F.col(n) for n in BRIDGE_STEPS)
    status = F.col("status")
    natural_new = F.when(status == NEW, r4).otherwise(F.lit(0.0))
    # 0.0 - R3 rather than -R3, so that a zero release is +0.0.
    natural_terminated = F.when(status == TERMINATED, F.lit(0.0) - r3).otherwise(F.lit(0.0))
    natural_continuing = F.when(status == CONTINUING, r4 - r3).otherwise(F.lit(0.0))
    with_status = aligned.withColumn(
        "status", policy_status(F.col(f"has_{BRIDGE_STEPS[0]}"), F.col(f"has_{BRIDGE_STEPS[4]}")))
    impacts = with_status.select(
        *keys, "policy_number",
        *[clean_dimension(f"dims.{d}").alias(d) for d in DIMENSIONS],
        "status", *BRIDGE_STEPS,
        (r1 - r0).alias("interest_rate_impact"),
        (r2 - r1).alias("fx_rate_impact"),
        (r3 - r2).alias("aging_impact"),
        natural_new.alias("natural_impact_new"),
        natural_terminated.alias("natural_impact_terminated"),
        natural_continuing.alias("natural_impact_continuing"),
        (r4 - r0).alias("total_impact"),
    )
    natural_total = (F.col("natural_impact_new") + F.col("natural_impact_terminated")
                     + F.col("natural_impact_continuing"))
    explained = (F.col("interest_rate_impact") + F.col("fx_rate_impact") + F.col("aging_impact")
                 + F.col("natural_impact_total"))
    return (
        impacts.withColumn("natural_impact_total", natural_total)
        .withColumn("explained_impact", explained)
        .withColumn("reconciliation_diff", F.col("total_impact") - F.col("explained_impact"))
    )


def movement_table(rows: DataFrame, run_info: DataFrame, keys: list[str], run_id: str,
                   calculation_timestamp) -> DataFrame:
    """The per-policy movement table of every run in ``rows``.

    ``run_info`` holds one row per run with its keys and last/this valuation
    dates and config paths (taken from the scenario table; broadcast, tiny).
    """
    moved = attribute_movement(aligned_policies(rows, keys), keys)
    info = F.broadcast(run_info.select(
        *keys, "last_valuation_date", "this_valuation_date", "last_config_path", "this_config_path"
    ).distinct())
    stamped = moved.join(info, keys, "left").withColumns({
        "run_id": F.lit(run_id),
        "calculation_timestamp": F.lit(calculation_timestamp).cast("timestamp"),
    })
    return stamped.select(*keys, *MOVEMENT_COLUMNS)


def reconciliation_breaks(movement: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows whose total change differs from the explained change by more than
    ``tolerance``; a difference equal to the tolerance passes."""
    return movement.filter(F.abs(F.col("reconciliation_diff")) > F.lit(float(tolerance)))
