"""How far a reserve may turn out above its mean, from simulated lifetimes.

In each trial every waived life dies in some year or outlives its waiver, and the
premiums it would have had waived until then are added up. Lives are spread over tasks,
each of which simulates its own and hands on one sum per trial and company.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import actuarial as A
from ..functions.text import clean_dimension
from ..operators.valuation import raise_if_any, with_qmap
from ..sources.extracts import Extracts, _as_date, read_extracts
from .monthly import DEFAULT_MONTH, month_valuation

_SUMS = "Company string, lives long, reserve_idr double, outcomes array<double>"


def lives(ex: Extracts, month: str | date) -> DataFrame:
    """One row per reserve row of ``month``: its premium, chances to be alive per year and discount per year.

    Fails where the valuation does, and if a death probability lies outside 0 to 1.
    """
    month = _as_date(month)
    valued, _ = month_valuation(ex, month)
    raise_if_any(valued.problems, f"valuation of {month}")
    rows = with_qmap(valued.rows, ex, [month])
    q = F.expr(f"transform(sequence(0, remaining_waiver_years - 1), "
               f"k_ -> {A.lenient_q_sql('qmap', A.age_at_year_sql('current_age_at_val', 'k_'))})")
    rows = rows.withColumn("q", q)
    # The last year's probability decides nothing: its premium is paid at the start.
    bad = rows.where("exists(slice(q, 1, size(q) - 1), x -> not (x >= 0 and x <= 1))")
    raise_if_any(bad.select(F.lit("bad_q").alias("check"), "policy_number"), f"death probabilities of {month}")
    # Rows of one policy are lives of their own; equal ones can change places.
    number = F.row_number().over(Window.partitionBy("policy_number").orderBy("annual_premium_waived_idr", "q", "Company"))
    return rows.select(
        F.xxhash64("policy_number", number).alias("life"),
        clean_dimension("Company").alias("Company"), "annual_premium_waived_idr", "reserve_amount_idr", "q",
        F.col("interest_rate_used").alias("rate"))


def simulate(rows: DataFrame, trials: int, seed: int = 0) -> DataFrame:
    """Per task and company of ``rows`` (see :func:`lives`): the sum of outcomes in each trial.

    Random numbers depend on ``seed`` and the life alone, so a rerun gives the same
    outcomes, however the lives are spread.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list] = {}
        for batch in batches:
            for life, company, premium, reserve, q, rate in batch.itertuples(index=False):
                own = sums.setdefault(company, [0, 0.0, np.zeros(trials)])
                draw = np.random.default_rng((seed, life % 2**64))
                alive = np.concatenate(([1.0], np.cumprod(1.0 - np.asarray(q[:-1], float))))
                value = np.cumsum((1.0 + rate) ** -np.arange(len(q), dtype=float))
                # A uniform number u is a life that is alive in year k while u < alive[k].
                years = len(alive) - np.searchsorted(alive[::-1], draw.random(trials), side="right")
                own[0] += 1
                own[1] += reserve
                own[2] += premium * value[years - 1]
        yield pd.DataFrame([(c, n, r, o.tolist()) for c, (n, r, o) in sums.items()],
                           columns=["Company", "lives", "reserve_idr", "outcomes"])

    return rows.select("life", "Company", "annual_premium_waived_idr", "reserve_amount_idr", "q", "rate").mapInPandas(run, _SUMS)


def reserve_distribution_job(spark: SparkSession, folder: str, month: str | date = DEFAULT_MONTH,
                             trials: int = 1000, seed: int = 0) -> DataFrame:
    """Reserve, mean outcome and its 75th and 95th percentile per company; a null company is the whole book."""
    parts = simulate(lives(read_extracts(spark, folder), month), trials, seed)
    each = parts.select("Company", "reserve_idr", F.posexplode("outcomes").alias("trial", "outcome"))
    # The reserve of a part stands beside each of its trials, so that any one trial adds it up.
    sums = each.groupBy("trial", "Company").agg(F.sum("outcome").alias("outcome"), F.sum("reserve_idr").alias("reserve_idr"))
    book = sums.groupBy("trial").agg(F.sum("outcome").alias("outcome"), F.sum("reserve_idr").alias("reserve_idr"))
    both = sums.unionByName(book.withColumn("Company", F.lit(None).cast("string")))
    return both.groupBy("Company").agg(
        F.max("reserve_idr").alias("reserve_idr"), F.avg("outcome").alias("mean_idr"),
        F.percentile("outcome", F.lit(0.75)).alias("p75_idr"), F.percentile("outcome", F.lit(0.95)).alias("p95_idr"))
