"""Movement reports for every consecutive month pair, resumable.

A pair's six tables are staged and published by renaming one folder, which
is the durable record that the pair is finished; a rejected pair publishes a
small marker table instead. A restart lists the published pairs and values
only the missing ones, all of them in one plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.movement import DEFAULT_TOLERANCE
from ..operators.valuation import RunStamp
from ..session import list_names, new_work_path, path_exists, publish_path
from ..sources.extracts import Extracts, read_extracts
from .all_months import pair_movement
from .bridge import PAIR_KEYS
from .report import REPORT_TABLES, report_tables, write_sorted
from .scenarios import consecutive_pairs

WRITTEN = "written"
REJECTED = "rejected"


def _pair_name(last: date, this: date) -> str:
    return f"{last:%Y%m%d}_{this:%Y%m%d}"


def _finished(spark: SparkSession, root: str) -> set[str]:
    return set(list_names(spark, f"{root}/{WRITTEN}")) | set(list_names(spark, f"{root}/{REJECTED}"))


def resume_movement_reports(spark: SparkSession, ex: Extracts, root: str, max_pairs: int | None = None,
                            tolerance: float = DEFAULT_TOLERANCE) -> int:
    """Publish the reports of pairs not yet finished below ``root``.

    ``max_pairs`` stops after that many publications, as a stop at any point
    would; a later call completes the rest. Returns the number published.
    """
    pairs_df = consecutive_pairs(ex.assumptions)
    pairs = [(r["last_month"], r["this_month"]) for r in pairs_df.orderBy("last_month").collect()]
    done = _finished(spark, root)
    todo = [p for p in pairs if _pair_name(*p) not in done]
    if not todo:
        return 0
    todo_df = spark.createDataFrame(todo, "last_month date, this_month date")
    stamp = RunStamp.of_each("aom", "this_month")
    pm = pair_movement(ex, stamp, tolerance, pairs=todo_df, months=sorted({month for pair in todo for month in pair}))
    ok_pairs = {(r["last_month"], r["this_month"]) for r in pm.passing.collect()}
    tables = report_tables(pm.movement, pm.passing_rows(), pm.passing_scenarios(), PAIR_KEYS, stamp.run_id)
    staging = new_work_path(spark, "staging-reports")
    if ok_pairs:
        for name, (df, sort) in tables.items():
            write_sorted(df, sort, f"{staging}/{name}", partition_by=PAIR_KEYS)
    published = 0
    for last, this in todo:
        if max_pairs is not None and published >= max_pairs:
            break
        name = _pair_name(last, this)
        unit = new_work_path(spark, f"staging-{name}")
        if (last, this) in ok_pairs:
            for table in REPORT_TABLES:
                part = f"{staging}/{table}/last_month={last:%Y-%m-%d}/this_month={this:%Y-%m-%d}"
                if path_exists(spark, part):
                    publish_path(spark, part, f"{unit}/{table}")
                else:
                    empty = tables[table][0].drop(*PAIR_KEYS, "scenario_order").limit(0)
                    empty.write.parquet(f"{unit}/{table}")
            target = f"{root}/{WRITTEN}/{name}"
        else:
            spark.createDataFrame([(last, this, REJECTED)], "last_month date, this_month date, outcome string") \
                .write.parquet(f"{unit}/marker")
            target = f"{root}/{REJECTED}/{name}"
        if not path_exists(spark, target):
            publish_path(spark, unit, target)
        published += 1
    return published


def resume_status(spark: SparkSession, ex: Extracts, root: str) -> DataFrame:
    """One row per pair: written or rejected, and the movement row count."""
    pairs = consecutive_pairs(ex.assumptions)
    done = _finished(spark, root)
    written = set(list_names(spark, f"{root}/{WRITTEN}"))
    counts = None
    for name in sorted(written):
        c = spark.read.parquet(f"{root}/{WRITTEN}/{name}/Movement_Per_Policy").agg(
            F.count(F.lit(1)).cast("long").alias("movement_rows")).select(
            F.lit(name).alias("pair"), "movement_rows")
        counts = c if counts is None else counts.unionByName(c)
    named = pairs.select(*PAIR_KEYS, F.concat(F.date_format("last_month", "yyyyMMdd"), F.lit("_"),
                                              F.date_format("this_month", "yyyyMMdd")).alias("pair"))
    named = named.filter(F.col("pair").isin(*done)) if done else named.limit(0)
    if counts is None:
        counts = spark.createDataFrame([], "pair string, movement_rows long")
    out = named.join(counts, "pair", "left")
    return out.select(*PAIR_KEYS, F.when(F.col("pair").isin(*written) if written else F.lit(False),
                                         F.lit(WRITTEN)).otherwise(F.lit(REJECTED)).alias("outcome"),
                      "movement_rows")


def movement_report_resume_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every consecutive pair's report below ``root`` (resuming a
    stopped run when ``root`` already holds finished pairs)."""
    ex = read_extracts(spark, folder)
    root = root or new_work_path(spark, "movement_reports")
    resume_movement_reports(spark, ex, root)
    return resume_status(spark, ex, root)
