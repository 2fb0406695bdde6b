"""What blocks each month's valuation, all of it at once.

A valuation stops at a month that fails a check. Here every month of the policy master
is tested for every problem, whatever else is wrong with it, so that a month end can be
put right in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.model_points import LOOKUP_TABLES, duplicate_lookup_keys
from ..operators.valuation import problem_summary, valued_points
from ..sources.extracts import Extracts, read_extracts
from .scenarios import monthly_scenarios

KEY_SAMPLE_SIZE = 10


def blocking_problems(ex: Extracts) -> DataFrame:
    """(extract_month, problem, policy_number) for all that a lenient valuation rejects.

    Problems of a whole month have a null policy number.
    """
    months = ex.policies.select("extract_month").distinct()
    configured = ex.small(ex.assumptions.select(F.col("valuation_month").alias("extract_month"), "basis"))
    unconfigured = months.join(configured, "extract_month", "left_anti").withColumn("problem", F.lit("no_configuration"))
    basis = (months.join(configured, "extract_month").where("lower(coalesce(basis, 'Local')) <> 'local'")
             .select("extract_month", F.lit("bad_basis").alias("problem")))
    whole = unconfigured.unionByName(basis).withColumn("policy_number", F.lit(None).cast("string"))
    repeated = duplicate_lookup_keys(ex).join(F.broadcast(months), "extract_month", "left_semi").select(
        "extract_month", F.concat(F.lit("repeated_"), "table_name").alias("problem"), "policy_number")
    # Premiums and product dimensions make no row a bad one.
    rows = valued_points(ex.without_rows_of("product_mapping", "basic_premiums", "rider_premiums"), monthly_scenarios(ex))
    rejected = rows.where("kept").select(
        F.col("valuation_month").alias("extract_month"), F.explode("row_problems").alias("problem"), "policy_number")
    return whole.unionByName(repeated).unionByName(rejected)


def valuation_readiness_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per month and problem, with the number of policies concerned and a sample of them.

    A month without a row passes the checks of the lenient valuation.
    """
    found = problem_summary(blocking_problems(read_extracts(spark, folder)), ["extract_month", "problem"])
    keys = F.col("problem").isin(*(f"repeated_{t}" for t in LOOKUP_TABLES))
    known = F.col("policies") > 0
    return found.select(
        "extract_month", "problem", F.when(known, F.col("policies")).alias("policies"),
        F.when(known, F.when(keys, F.slice("sample", 1, KEY_SAMPLE_SIZE)).otherwise(F.col("sample"))).alias("sample"))

