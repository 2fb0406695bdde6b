"""Column expressions of the waiver valuation: premium, age, term, annuity.

All are built-in Spark expressions written as SQL text (see ``sql``), so they
run inside the JVM and, except for the higher-order folds, inside whole-stage
code generation. Arguments are SQL text of columns or expressions.
"""

from __future__ import annotations

from pyspark.sql import Column

from .sql import expr
from .text import normalize_currency_sql

DAYS_PER_YEAR = 365.25
# Death probability used when the mortality table has no usable entry.
DEFAULT_Q = 0.01
# Interest rate used in lenient mode when the currency has no configured rate.
DEFAULT_RATE = 0.05


def payment_factor_sql(mode: str) -> str:
    """Payments per year by payment mode, matched exactly; anything else is 1."""
    return f"CASE {mode} WHEN 'A' THEN 1 WHEN 'S' THEN 2 WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 1 END"


def years_between_sql(start: str, end: str) -> str:
    """Whole days from ``start`` to ``end`` divided by 365.25."""
    return f"(datediff({end}, {start}) / {DAYS_PER_YEAR}D)"


def remaining_term_sql(raw: str) -> str:
    """max(1, round half to even(raw)) as an integer; null stays null."""
    return f"CASE WHEN {raw} IS NOT NULL THEN CAST(greatest(1.0D, rint({raw})) AS INT) END"


def age_at_year_sql(age: str, k: str) -> str:
    """Whole age looked up in year ``k``: round half to even of age + k."""
    return f"CAST(rint({age} + {k}) AS INT)"


def lenient_q_sql(qmap: str, age: str) -> str:
    """q at a whole age; an absent age or a null q gives the default."""
    return f"coalesce(try_element_at({qmap}, {age}), {DEFAULT_Q}D)"


def strict_q_sql(qmap: str, age: str) -> str:
    """q at a whole age; only an absent age gives the default (null stays null)."""
    return f"CASE WHEN map_contains_key({qmap}, {age}) THEN try_element_at({qmap}, {age}) ELSE {DEFAULT_Q}D END"


def _years(term: str) -> str:
    return f"sequence(0, {term} - 1)"


def scaled_q_sql(q: str, scale: str) -> str:
    """q multiplied by ``scale`` and capped at 1; a null q stays null."""
    return f"IF(({q}) * {scale} > 1.0D, 1.0D, ({q}) * {scale})"


def annuity_factor_sql(age: str, term: str, rate: str, qmap: str, strict: bool = False,
                       q_scale: str | None = None) -> str:
    """Temporary life annuity-due: sum over k < n of p_k / (1 + i)^k.

    p_0 = 1 and p_{k+1} = p_k * (1 - q(round half to even(x + k))). The fold
    runs over ``sequence(0, n - 1)`` with a (survival, total) accumulator and
    is 0 when the term is not positive. With ``q_scale`` every q looked up,
    the default included, is multiplied by it (capped at 1).
    """
    q = (strict_q_sql if strict else lenient_q_sql)(qmap, age_at_year_sql(age, "k_"))
    if q_scale is not None:
        q = scaled_q_sql(q, q_scale)
    step = (f"(acc_, k_) -> named_struct('p', acc_.p * (1.0D - {q}), "
            f"'a', acc_.a + acc_.p / power(1.0D + {rate}, k_))")
    fold = f"aggregate({_years(term)}, named_struct('p', 1.0D, 'a', 0.0D), {step}, acc_ -> acc_.a)"
    return f"CASE WHEN {term} <= 0 THEN 0.0D ELSE {fold} END"


def survival_sql(age: str, term: str, qmap: str) -> str:
    """The chances p_0, ..., p_{n-1} to be alive at the start of each year of the term."""
    q = lenient_q_sql(qmap, age_at_year_sql(age, "k_"))
    return (f"CASE WHEN {term} <= 1 THEN array(1.0D) ELSE aggregate(sequence(0, {term} - 2), array(1.0D), "
            f"(p_, k_) -> concat(p_, array(element_at(p_, -1) * (1.0D - {q})))) END")


def visits_bad_q_sql(age: str, term: str, qmap: str) -> str:
    """True when a visited age holds a null q or a q outside [0, 1]."""
    a = age_at_year_sql(age, "k_")
    q = f"try_element_at({qmap}, {a})"
    return (f"CASE WHEN {term} >= 1 THEN exists({_years(term)}, k_ -> map_contains_key({qmap}, {a}) "
            f"AND ({q} IS NULL OR {q} < 0 OR {q} > 1)) ELSE false END")


def q_fallback_years_sql(age: str, term: str, qmap: str) -> str:
    """Visited policy-years whose age is absent from the table or has a null q."""
    a = age_at_year_sql(age, "k_")
    return (f"CASE WHEN {term} >= 1 THEN size(filter({_years(term)}, "
            f"k_ -> try_element_at({qmap}, {a}) IS NULL)) ELSE 0 END")


def raw_key_rate_sql(rates: str, currency: str) -> str:
    """Rate of the last entry whose key equals ``currency`` exactly, else null."""
    return f"try_element_at(filter({rates}, e_ -> e_.currency = {currency}), -1).rate"


def raw_key_present_sql(rates: str, currency: str) -> str:
    return f"exists({rates}, e_ -> coalesce(e_.currency = {currency}, false))"


def _normalized_match(normalized: str) -> str:
    return f"e_.currency IS NOT NULL AND {normalize_currency_sql('e_.currency')} = {normalized}"


def normalized_key_rate_sql(rates: str, normalized: str) -> str:
    """Rate under a normalized currency, keys normalized alike, last entry wins."""
    return f"try_element_at(filter({rates}, e_ -> {_normalized_match(normalized)}), -1).rate"


def normalized_key_present_sql(rates: str, normalized: str) -> str:
    return f"exists({rates}, e_ -> coalesce({_normalized_match(normalized)}, false))"


def lenient_rate_sql(rates: str, currency: str, default: str = f"{DEFAULT_RATE}D") -> str:
    """Lenient rate: raw key lookup, falling back to the default rate."""
    return (f"CASE WHEN {raw_key_present_sql(rates, currency)} THEN {raw_key_rate_sql(rates, currency)} "
            f"ELSE {default} END")


def payment_factor(mode: str) -> Column:
    return expr(payment_factor_sql(mode))


def annuity_factor(age: str, term: str, rate: str, qmap: str, strict: bool = False) -> Column:
    return expr(annuity_factor_sql(age, term, rate, qmap, strict))


def visits_bad_q(age: str, term: str, qmap: str) -> Column:
    return expr(visits_bad_q_sql(age, term, qmap))


def remaining_term(raw: str) -> Column:
    return expr(remaining_term_sql(raw))


def raw_key_rate(rates: str, currency: str) -> Column:
    return expr(raw_key_rate_sql(rates, currency))
