"""Monthly reports and checks against values worked out by hand from the worked example."""

from __future__ import annotations

import pytest
from builders import LAST, THIS, worked_example

from waivra.plans import month_reports, quality


@pytest.fixture(scope="module")
def book(spark):
    return worked_example(spark)


@pytest.fixture(scope="module")
def faulty_book(spark):
    """The closing month with a foreign currency, an unknown sex and a missing age."""
    faults = {"P1": {6: "EUR"}, "P2": {5: "?"}, "P4": {4: None}}
    return worked_example(spark, {
        "policies": lambda rows: [tuple(faults.get(r[0], {}).get(i, v) if r[1] == THIS else v for i, v in enumerate(r))
                                  for r in rows],
        "assumptions": lambda rows: [(*r[:2], "IFRS17" if r[0] == LAST else r[2], *r[3:]) for r in rows]})


def test_premiums_are_annualized_by_payment_mode(spark, book):
    rows = {r.policy_number: tuple(r)[2:] for r in month_reports.annual_premium_job(spark, book).collect()}
    assert rows == {
        "P1": (12, 1_200_000.0, 180_000.0, 1_380_000.0), "P2": (1, 1200.0, 0.0, 1200.0),
        "P4": (2, 1_000_000.0, 0.0, 1_000_000.0), "P5": (1, 800_000.0, 0.0, 800_000.0),
        "P7": (1, 700_000.0, 0.0, 700_000.0), "P8": (1, 0.0, 50_000.0, 50_000.0),
        "P9": (1, 1_000_000.0, 0.0, 1_000_000.0)}


def test_age_and_term_at_the_valuation_date(spark, book):
    rows = {r.policy_number: r for r in month_reports.age_and_term_job(spark, book).collect()}
    assert {p for p, r in rows.items() if not r.kept} == {"P5", "P7"}  # ended, and without dates
    assert {p: r.remaining_waiver_years for p, r in rows.items() if r.kept} == {"P1": 3, "P2": 2, "P4": 2, "P8": 1, "P9": 3}
    assert rows["P1"].current_age_at_val == pytest.approx(38 + 762 / 365.25)
    assert rows["P5"].years_remaining_raw == pytest.approx(-16 / 365.25)


def test_rows_per_currency(spark, book):
    rows = {(r.valuation_month, r.currency): r.rows for r in quality.currency_distribution_job(spark, book).collect()}
    assert rows == {(LAST, "IDR"): 5, (LAST, "USD"): 1, (THIS, "IDR"): 4, (THIS, "USD"): 1}


def test_checks_name_the_faulty_policies(spark, book, faulty_book):
    assert month_reports.check_currency_job(spark, book).count() == quality.check_assumptions_job(spark, book).count() == 0
    assert [tuple(r) for r in month_reports.check_currency_job(spark, faulty_book).collect()] == [("P1", "EUR", "EUR")]
    found = {tuple(r) for r in month_reports.check_model_points_job(spark, faulty_book).collect()}
    assert {("P1", "bad_currency"), ("P2", "unknown_sex"), ("P4", "null_age")} <= found
    assert {tuple(r) for r in quality.check_assumptions_job(spark, faulty_book).collect()} == {
        (LAST, "basis_lenient"), (LAST, "basis_strict")}  # the basis suits neither mode
