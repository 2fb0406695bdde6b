"""The yearly projection behind each reserve: one row per policy-year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import actuarial as A


def annuity_projection(valued: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Explode each valued row into its years k = 0..n-1.

    Per year: the whole age used, q (lenient: default when absent or null) and
    whether it fell back, survival p_k, discount (1+i)^-k and p_k (1+i)^-k.
    The per-row arrays are built by one fold, so no window is needed.
    """
    carry = carry or []
    years = ("CASE WHEN remaining_waiver_years >= 1 THEN sequence(0, remaining_waiver_years - 1) "
             "ELSE CAST(array() AS array<int>) END")
    age = A.age_at_year_sql("current_age_at_val", "k_")
    qs = f"transform({years}, k_ -> {A.lenient_q_sql('qmap', age)})"
    survival = (f"aggregate({qs}, named_struct('p', 1.0D, 'ps', CAST(array() AS array<double>)), "
                "(acc_, q_) -> named_struct('p', acc_.p * (1.0D - q_), 'ps', concat(acc_.ps, array(acc_.p))), "
                "acc_ -> acc_.ps)")
    arrays = valued.selectExpr(
        "policy_number", *carry, "interest_rate_used", "qmap", "current_age_at_val",
        f"{qs} AS qs", f"{survival} AS ps")
    exploded = arrays.select(
        "policy_number", *carry, "interest_rate_used", "qmap", "current_age_at_val",
        F.posexplode(F.arrays_zip(F.col("qs").alias("q"), F.col("ps").alias("survival"))).alias("year_index", "y"))
    age_k = A.age_at_year_sql("current_age_at_val", "year_index")
    discount = "1.0D / power(1.0D + interest_rate_used, year_index)"
    return exploded.selectExpr(
        "policy_number", *carry, "CAST(year_index AS INT) AS year_index",
        f"{age_k} AS age_used", "y.q AS q", f"try_element_at(qmap, {age_k}) IS NULL AS q_fallback",
        "y.survival AS survival", f"{discount} AS discount", f"y.survival * {discount} AS term_value",
    )
