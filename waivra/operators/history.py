"""Versioned histories across monthly extracts (gaps and islands).

Months are ranked once (``month_index``); a row starts a new stretch when the
policy had no row in the previous month or its tracked values changed. The
windows are partitioned by policy_number, which has as many distinct values
as there are policies, so no task holds more than one policy's few months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _same(cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return cond


def stretches(rows: DataFrame, months: DataFrame, key: str, tracked: list[str],
              month_col: str = "extract_month") -> DataFrame:
    """Maximal runs of consecutive months with unchanged ``tracked`` values.

    ``rows`` has one row per (key, month); ``months`` is a month index with
    month_index and latest_month. Returns key, valid_from, valid_to, the
    tracked values and is_current.
    """
    indexed = rows.join(F.broadcast(months.select(month_col, "month_index", "latest_month")), month_col)
    w = Window.partitionBy(key).orderBy("month_index")
    prev = indexed.select(
        "*", F.lag("month_index").over(w).alias("_prev_idx"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked])
    starts = ~(F.coalesce(F.col("_prev_idx") == F.col("month_index") - 1, F.lit(False)) & _same(tracked))
    flagged = prev.withColumn("_start", starts.cast("int"))
    run = flagged.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return run.groupBy(key, "_run", *tracked).agg(
        F.min(month_col).alias("valid_from"), F.max(month_col).alias("valid_to"),
        F.max("latest_month").alias("latest_month"),
    ).select(key, "valid_from", "valid_to", *tracked,
             (F.col("valid_to") == F.col("latest_month")).alias("is_current"))


def merged_month(history: DataFrame, month_rows: DataFrame, month, prev_month, key: str,
                 tracked: list[str]) -> DataFrame:
    """The stretches of ``history`` that one new month extends, and those it opens.

    ``month_rows`` has one row per key. A stretch that reaches ``prev_month`` and has the
    same values goes on; every other row opens one. Stretches that end need no change.
    """
    was = history.filter(F.col("valid_to") == F.lit(prev_month)).select(
        key, "valid_from", F.struct(*tracked).alias("was"))
    goes_on = F.col("was").eqNullSafe(F.struct(*tracked))
    return month_rows.select(key, *tracked).join(was, key, "left").select(
        key, F.when(goes_on, F.col("valid_from")).otherwise(F.lit(month)).alias("valid_from"),
        F.lit(month).alias("valid_to"), *tracked)


def episodes(flags: DataFrame, months: DataFrame, key: str = "policy_number",
             month_col: str = "extract_month") -> DataFrame:
    """Maximal runs of consecutive months present in ``flags`` (key, month)."""
    indexed = flags.join(F.broadcast(months.select(month_col, "month_index", "latest_month")), month_col)
    # Consecutive months share month_index - row_number within the key.
    w = Window.partitionBy(key).orderBy("month_index")
    grp = indexed.withColumn("_grp", F.col("month_index") - F.row_number().over(w))
    return grp.groupBy(key, "_grp").agg(
        F.min(month_col).alias("first_month"), F.max(month_col).alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"), F.max("latest_month").alias("latest_month"),
    ).select(key, "first_month", "last_month", "months",
             (F.col("last_month") == F.col("latest_month")).alias("open"))
