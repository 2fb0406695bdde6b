"""The monthly movement report: six reconciled tables published atomically.

All gates run before the first write. The six tables are written to a fresh
staging folder and published with one rename, so a reader sees either the
whole report or nothing. Nothing is ever deleted: a failed run leaves only
an unpublished staging folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries as S
from ..operators.movement import DEFAULT_TOLERANCE, MOVEMENT_COLUMNS
from ..operators.valuation import RunStamp
from ..session import list_names, new_work_path, output_root, path_exists, publish_path
from ..sources.extracts import _as_date, read_extracts
from .bridge import DEFAULT_LAST, DEFAULT_THIS, PAIR_KEYS, Bridge

REPORT_TABLES = (
    "Movement_Per_Policy", "Summary", "Summary_By_Product", "Summary_By_Company",
    "Scenario_Totals", "Status_Summary",
)


def report_tables(movement: DataFrame, rows: DataFrame, scenarios: DataFrame, keys: list[str],
                  run_id: str | Column) -> dict[str, tuple[DataFrame, list[str]]]:
    """The six report tables of every run in ``movement``, with their sort keys."""
    return {
        "Movement_Per_Policy": (movement.select(*keys, *MOVEMENT_COLUMNS), ["Company", "Prod_Name", "policy_number"]),
        "Summary": (S.summary_total(movement, keys, run_id), []),
        "Summary_By_Product": (S.summary_by(movement, keys, ["Company", "Prod_Name", "Plan_Code"]),
                               ["Company", "Prod_Name", "Plan_Code"]),
        "Summary_By_Company": (S.summary_by(movement, keys, ["Company"]), ["Company"]),
        "Scenario_Totals": (S.scenario_totals(rows, scenarios, keys), ["scenario_order"]),
        "Status_Summary": (S.summary_by_status(movement, keys), ["status"]),
    }


def write_sorted(df: DataFrame, sort: list[str], path: str, partition_by: list[str] | None = None) -> None:
    """Write a table sorted by its keys (a range exchange, then sorted files).

    The bridge's step number only gives the order and is not written.
    """
    out = df.orderBy(*(partition_by or []), *sort) if (sort or partition_by) else df
    w = out.drop("scenario_order").write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str]]], folder: str) -> str:
    """Write the tables below a staging folder, then rename it to ``folder``."""
    if path_exists(spark, folder):
        raise FileExistsError(f"report folder already exists: {folder}")
    staging = new_work_path(spark, "staging-report")
    for name, (df, sort) in tables.items():
        write_sorted(df, sort, f"{staging}/{name}")
    publish_path(spark, staging, folder)
    return folder


def report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(report_table, row_count) read back from a published report."""
    out = None
    for name in REPORT_TABLES:
        c = spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        c = c.select(F.lit(name).alias("report_table"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def run_movement_report(spark: SparkSession, folder: str, last_month=DEFAULT_LAST, this_month=DEFAULT_THIS,
                        root: str | None = None, clock: datetime | None = None,
                        tolerance: float = DEFAULT_TOLERANCE) -> str:
    """Value the bridge, gate it, and publish the six tables; returns the folder.

    The folder is ``{root}/{YYYYMM of this_month}_{run_id}``.
    """
    ex = read_extracts(spark, folder)
    t = _as_date(this_month)
    b = Bridge(ex, last_month, t, RunStamp.new("aom", t, clock), tolerance)
    movement = b.movement()
    tables = report_tables(movement.drop(*PAIR_KEYS), b.rows.drop(*PAIR_KEYS),
                           b.scenarios.drop(*PAIR_KEYS), [], b.stamp.run_id)
    target = f"{root or output_root(spark) + '/reports'}/{t:%Y%m}_{b.stamp.run_id}"
    return publish_report(spark, tables, target)


def movement_report_job(spark: SparkSession, folder: str, last_month=DEFAULT_LAST, this_month=DEFAULT_THIS,
                        root: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Publish the movement report of two month ends; one row per table written."""
    published = run_movement_report(spark, folder, last_month, this_month, root, clock)
    return report_counts(spark, published)


__all__ = ["REPORT_TABLES", "list_names", "movement_report_job", "publish_report", "report_tables",
           "run_movement_report"]
