"""Reserves kept current while extract rows keep arriving.

All five extracts stream into one landing table, a folder for each micro-batch,
in which every row keeps its typed columns below its table's name. A replayed
micro-batch finds its folder there and is counted once. Every micro-batch then
revalues the policy-months it touched: the month checks are recomputed over
the month's landed rows, and the touched policies' reserves are upserted
(or deleted when no longer valued). The current table joins each policy's
latest reserve to its month's latest outcome, so it never depends on the
order in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.valuation import LENIENT
from ..plans.all_months import month_outcomes
from ..session import list_names, read_written
from ..sources.extracts import EXTRACT_TABLES, POLICY_MONTH, Extracts, read_extracts
from ..sources.versioned import VERSION, append_versioned, current_view, read_log
from .common import batch_version, land_once, run_to_completion, table_stream, work_paths

RESERVE_KEYS = ["valuation_month", "policy_number"]


def _landing_rows(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    rows = None
    for name in EXTRACT_TABLES:
        s = table_stream(spark, folder, name, max_files_per_trigger)
        part = s.select(*POLICY_MONTH, F.struct(*s.columns).alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows


def landed_extracts(landed: DataFrame, static: Extracts, months) -> Extracts:
    """Extracts of the given months as far as they have landed."""
    rows = landed.filter(F.col("extract_month").isin(*months))
    return static.replace(**{name: rows.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in EXTRACT_TABLES})


def reserve_stream_refresh(spark: SparkSession, folder: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    ck, base = work_paths(spark, work_dir, "reserve_stream_refresh")
    landing, reserves, outcomes = f"{base}/landing", f"{base}/reserves", f"{base}/outcomes"
    static = read_extracts(spark, folder)
    stream = _landing_rows(spark, folder, max_files_per_trigger)

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        version = batch_version(epoch_id)
        name = f"batch={version}"
        land_once(batch, f"{landing}/{name}", partition_by=["extract_month"])
        arrived = read_written(spark, f"{landing}/{name}", batch.schema)
        months = [r[0] for r in arrived.select("extract_month").distinct().collect()]
        if not months:
            return
        batches = [f"{landing}/{other}" for other in list_names(spark, landing) if other <= name]
        landed = spark.read.schema(batch.schema).option("basePath", landing).parquet(*batches)
        val, outcome = month_outcomes(landed_extracts(landed, static, months), LENIENT, months)
        append_versioned(outcome.select("valuation_month", "ok"), outcomes, version)
        valued = val.rows
        log = read_log(spark, reserves) if len(batches) > 1 else None
        if len(batches) > 1:  # in the first one, every policy-month has just arrived
            keys = arrived.select(F.col("extract_month").alias("valuation_month"), "policy_number").distinct()
            valued = valued.join(keys, RESERVE_KEYS, "left_semi")
        valued = valued.groupBy(*RESERVE_KEYS).agg(F.sum("reserve_amount_idr").alias("reserve_amount_idr"))
        if log is not None:
            earlier = current_view(log.filter(F.col(VERSION) < version), RESERVE_KEYS)
            gone = earlier.join(keys, RESERVE_KEYS, "left_semi").join(valued.select(*RESERVE_KEYS), RESERVE_KEYS, "left_anti")
            append_versioned(gone, reserves, version, deleted=True)
        append_versioned(valued, reserves, version)

    run_to_completion(stream, refresh, ck, output_mode="append")
    return current_reserves(spark, reserves, outcomes)


def current_reserves(spark: SparkSession, reserves: str, outcomes: str) -> DataFrame:
    r, o = read_log(spark, reserves), read_log(spark, outcomes)
    if r is None or o is None:
        return spark.createDataFrame([], "valuation_month date, policy_number string, reserve_amount_idr double")
    ok = current_view(o, ["valuation_month"]).filter(F.col("ok")).select("valuation_month")
    return current_view(r, RESERVE_KEYS).join(F.broadcast(ok), "valuation_month", "left_semi").select(
        "valuation_month", "policy_number", "reserve_amount_idr")
