"""Why the reserve of continuing policies changed beyond rates, FX and aging.

The last step of the bridge puts all of the new month's tables in place of the old
month's at once. Here they are put in one by one: mortality, then the waived rider
codes, then the premium extracts, and the rest last. A table of the next month takes
part by being labelled with the month before, so that every pair of months is valued
in one plan per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.movement import CONTINUING
from ..operators.valuation import valued_points
from ..session import new_work_path, read_written
from ..sources.extracts import Extracts, read_extracts
from .all_months import pair_movement
from .bridge import PAIR_KEYS
from .scenarios import BRIDGE_STEPS

IMPACTS = ["mortality_impact", "rider_code_impact", "premium_impact", "other_data_impact"]


def next_months_rows(table: DataFrame, pairs: DataFrame, month: str = "extract_month") -> DataFrame:
    """The rows of each pair's closing month, labelled with its opening month."""
    closing = F.broadcast(pairs.select(F.col("this_month").alias(month), "last_month"))
    return table.join(closing, month).withColumn(month, F.col("last_month")).select(*table.columns)


def _with_next_rider_codes(ex: Extracts, pairs: DataFrame) -> DataFrame:
    codes = next_months_rows(ex.assumptions.select("valuation_month", "waiver_rider_plan_codes"), pairs, "valuation_month")
    return ex.assumptions.drop("waiver_rider_plan_codes").join(F.broadcast(codes), "valuation_month")


def natural_impacts(ex: Extracts) -> tuple[DataFrame, DataFrame]:
    """The four impacts per continuing policy of each pair that passes its checks, and those pairs."""
    pm = pair_movement(ex)
    pairs, aged = pm.passing, pm.scenarios.where(F.col("scenario_name") == BRIDGE_STEPS[3])
    aged = aged.join(F.broadcast(pairs), PAIR_KEYS, "left_semi")
    steps = [ex.replace(mortality=next_months_rows(ex.mortality, pairs))]
    steps.append(steps[-1].replace(assumptions=_with_next_rider_codes(ex, pairs)))
    steps.append(steps[-1].replace(basic_premiums=next_months_rows(ex.basic_premiums, pairs),
                                   rider_premiums=next_months_rows(ex.rider_premiums, pairs)))
    valued = None
    for number, tables in enumerate(steps, 1):
        rows = valued_points(tables, aged).where("kept").select(
            *PAIR_KEYS, "policy_number", F.lit(number).alias("step"), "reserve_amount_idr")
        valued = rows if valued is None else valued.unionByName(rows)
    sums = valued.groupBy(*PAIR_KEYS, "policy_number").agg(*(
        F.sum(F.when(F.col("step") == n, F.col("reserve_amount_idr"))).alias(f"s{n}") for n in (1, 2, 3)))
    continuing = pm.movement.where(F.col("status") == CONTINUING).select(
        *PAIR_KEYS, "policy_number", F.col("reserve_after_aging").alias("s0"), F.col("reserve_this_month").alias("s4"),
        "natural_impact_continuing")
    each = continuing.join(sums, [*PAIR_KEYS, "policy_number"], "left").fillna(0.0, ["s1", "s2", "s3"])
    return each.select(
        *PAIR_KEYS, "policy_number",
        *((F.col(f"s{n + 1}") - F.col(f"s{n}")).alias(name) for n, name in enumerate(IMPACTS)),
        "natural_impact_continuing"), pairs


def natural_impact_drivers_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The four impacts per pair of consecutive months; those per policy are written to ``output_path``.

    A pair that fails its checks has no row.
    """
    each, pairs = natural_impacts(read_extracts(spark, folder))
    path = output_path or new_work_path(spark, "natural_impacts")
    each.write.partitionBy("last_month").parquet(path)
    measures = [*IMPACTS, "natural_impact_continuing"]
    sums = read_written(spark, path, each.schema).groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("policies"), *(F.sum(m).alias(m) for m in measures))
    return pairs.join(sums, PAIR_KEYS, "left").select(
        *PAIR_KEYS, F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
        *(F.coalesce(m, F.lit(0.0)).alias(m) for m in measures))
