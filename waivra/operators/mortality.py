"""Life tables: one death probability per sex and whole age and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.extracts import conform_mortality


def mortality_clean(mortality: DataFrame) -> DataFrame:
    """One row per (extract_month, Age): the lowest sheet row wins.

    Later rows for the same age are ignored and counted in ``duplicate_rows``;
    null probabilities stay null; ``out_of_range`` flags a q outside [0, 1].
    """
    m = conform_mortality(mortality).withColumn("Age", F.col("Age").cast("int"))
    picked = m.groupBy("extract_month", "Age").agg(
        F.min_by(F.struct("MNSQ_x", "FNSQ_x"), "sheet_row").alias("q"),
        (F.count_distinct("sheet_row") - F.lit(1)).cast("long").alias("duplicate_rows"),
    )
    q_male = F.col("q.MNSQ_x")
    q_female = F.col("q.FNSQ_x")

    def outside(q):
        return F.coalesce((q < 0) | (q > 1), F.lit(False))

    return picked.select(
        "extract_month", "Age",
        q_male.alias("q_male"), q_female.alias("q_female"), "duplicate_rows",
        (outside(q_male) | outside(q_female)).alias("out_of_range"),
    )


def mortality_maps(clean: DataFrame) -> DataFrame:
    """Per month, a map from whole age to q for each sex.

    The table has one entry per age, so each map holds at most as many entries
    as the life table has ages; the caller proves the size before broadcasting.
    """
    return clean.groupBy("extract_month").agg(
        F.map_from_entries(F.collect_list(F.struct("Age", "q_male"))).alias("male_q"),
        F.map_from_entries(F.collect_list(F.struct("Age", "q_female"))).alias("female_q"),
    )


def mortality_changes(clean: DataFrame, months: DataFrame) -> DataFrame:
    """Ages whose probabilities differ between consecutive months, null-safely.

    ``months`` holds (extract_month, prev_month) for consecutive table months.
    """
    cur = clean.select("extract_month", "Age", "q_male", "q_female")
    pairs = months.filter(F.col("prev_month").isNotNull()).select("prev_month", "extract_month")
    new = pairs.join(cur, "extract_month").select(
        "prev_month", "extract_month", "Age",
        F.col("q_male").alias("new_q_male"), F.col("q_female").alias("new_q_female"),
        F.lit(True).alias("in_new"))
    old = pairs.join(cur.withColumnRenamed("extract_month", "prev_month"), "prev_month").select(
        "prev_month", "extract_month", "Age",
        F.col("q_male").alias("old_q_male"), F.col("q_female").alias("old_q_female"),
        F.lit(True).alias("in_old"))
    both = old.join(new, ["prev_month", "extract_month", "Age"], "full")
    differs = (
        F.col("in_old").isNull() | F.col("in_new").isNull()
        | ~F.col("old_q_male").eqNullSafe(F.col("new_q_male"))
        | ~F.col("old_q_female").eqNullSafe(F.col("new_q_female"))
    )
    return both.filter(differs).select(
        "prev_month", "extract_month", "Age",
        "old_q_male", "new_q_male", "old_q_female", "new_q_female")


__all__ = ["mortality_clean", "mortality_maps", "mortality_changes"]
