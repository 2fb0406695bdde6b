"""Given assumptions stand in for the month's own; those not given stay."""

from __future__ import annotations

import pytest

from builders import THIS, worked_example
from waivra.errors import DataQualityError
from waivra.plans import monthly
from waivra.plans.what_if import reserve_with


@pytest.fixture(scope="module")
def book(spark):
    return worked_example(spark)


def amounts(rows):
    return {r.policy_number: r.reserve_amount_idr for r in rows.collect()}


def test_nothing_given_is_the_plain_reserve(spark, book):
    assert amounts(reserve_with(spark, book, THIS)) == pytest.approx(amounts(monthly.reserve_job(spark, book, THIS)))


def test_given_values_are_used(spark, book):
    def configured(rows):
        return [(*r[:3], [("IDR", 0.1)], 20000.0, *r[5:]) for r in rows]

    rows = reserve_with(spark, book, THIS, {"IDR": 0.1}, 20000.0, scenario_name="HIGH")
    expected = monthly.reserve_job(spark, worked_example(spark, {"assumptions": configured}), THIS)
    assert amounts(rows) == pytest.approx(amounts(expected))
    first = rows.first()
    assert (first.scenario_name, first.usd_to_idr_rate_used, first.interest_rate_idr_used, first.basis_used) == (
        "HIGH", 20000.0, 0.1, "Local")
    assert reserve_with(spark, book, THIS, valuation_date="2100-01-01").count() == 0


def test_other_bases_and_unknown_months_are_rejected(spark, book):
    with pytest.raises(DataQualityError):
        reserve_with(spark, book, THIS, basis="IFRS17")
    with pytest.raises(DataQualityError) as err:
        reserve_with(spark, book, "2031-01-31", {"IDR": 0.1}, 1.0, THIS, "Local")
    assert err.value.sample == ["2031-01-31"]
