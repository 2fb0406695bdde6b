"""Reserves on a yield curve against flat rates and a plain sum."""

from __future__ import annotations

import pytest

from builders import THIS, worked_example
from waivra import DataQualityError
from waivra.plans import monthly, yield_curve


def with_curve(spark, rates, overrides=None):
    folder = worked_example(spark, overrides)
    rows = [(THIS, currency, float(k), rate) for currency, terms in rates.items() for k, rate in terms.items()]
    spark.createDataFrame(rows, "valuation_month date, currency string, term_years double, spot_rate double").write.parquet(
        f"{folder}/yield_curve.parquet")
    return folder


def flat(rate):
    return {k: rate for k in range(1, 61)}


def test_a_flat_curve_gives_the_reserve_at_that_rate(spark):
    folder = with_curve(spark, {"IDR": flat(0.06), "USD": flat(0.04)})
    curve = {r.policy_number: r for r in yield_curve.reserve_ifrs17_job(spark, folder).collect()}
    # P9 names its currency by an alias, for which the lenient valuation falls back to another rate.
    reserve = {r.policy_number: r for r in monthly.reserve_job(spark, folder).collect()}
    assert curve.keys() == reserve.keys()
    for policy in reserve.keys() - {"P9"}:
        assert curve[policy].reserve_amount_idr == pytest.approx(reserve[policy].reserve_amount_idr, rel=1e-12)
    rates = {r.Currency: r for r in yield_curve.equivalent_flat_rates_job(spark, folder).collect()}
    assert rates["IDR"].equivalent_rate == pytest.approx(0.06, abs=1e-10)
    assert rates["USD"].equivalent_rate == pytest.approx(0.04, abs=1e-10)
    assert rates["USD"].configured_reserve_ccy == pytest.approx(rates["USD"].curve_reserve_ccy, rel=1e-12)


def test_each_term_has_its_rate(spark):
    rates = {k: 0.02 + 0.01 * k for k in range(1, 61)}
    folder = with_curve(spark, {"IDR": rates, "USD": rates})
    row = next(r for r in yield_curve.reserve_ifrs17_job(spark, folder).collect() if r.policy_number == "P1")
    # A man who is 40 years old at the valuation date, with three years to go.
    assert row.remaining_waiver_years == 3
    alive = [1, 1 - 0.002, (1 - 0.002) * (1 - 0.003)]
    assert row.annuity_factor == pytest.approx(sum(p / (1 + (0.02 + 0.01 * k)) ** k for k, p in enumerate(alive)), rel=1e-12)


def test_missing_terms_are_named(spark):
    terms = flat(0.05)
    del terms[2]
    folder = with_curve(spark, {"IDR": terms, "USD": {1: 0.04, 2: -1.0}})
    with pytest.raises(DataQualityError) as error:
        yield_curve.reserve_ifrs17_job(spark, folder)
    assert error.value.check == "yield_curve_terms_missing" and error.value.sample == ["IDR 2"]
    assert yield_curve.equivalent_flat_rates_job(spark, folder).count() == 0


def test_the_basis_plays_no_part(spark):
    def other_basis(rows):
        return [(*r[:2], "IFRS17", *r[3:]) for r in rows]

    folder = with_curve(spark, {"IDR": flat(0.06), "USD": flat(0.04)}, {"assumptions": other_basis})
    assert yield_curve.reserve_ifrs17_job(spark, folder).count() == 5
    with pytest.raises(DataQualityError):
        monthly.reserve_job(spark, folder)
