"""The nine-policy worked example: expected values from the formulas by hand."""

from __future__ import annotations

import math

import pytest

from builders import LAST, THIS, worked_example
from waivra.errors import DataQualityError
from waivra.plans import bridge, monthly

# (status, opening, interest, fx, aging, natural, closing) in IDR, lenient mode.
EXPECTED = {
    "P1": ("Continuing Policies", 3937106.83, -35762.33, 0.0, 0.0, 0.0, 3901344.50),
    "P2": ("Continuing Policies", 43602309.36, -408993.90, 2879554.36, -14734408.28, 6267692.31, 37606153.85),
    "P3": ("Terminated Policies", 1949523.81, -8957.77, 0.0, 0.0, -1940566.04, 0.0),
    "P4": ("New Policies", 0.0, 0.0, 0.0, 0.0, 1941509.43, 1941509.43),
    "P5": ("Terminated Policies", 800000.00, 0.0, 0.0, -800000.00, 0.0, 0.0),
    "P8": ("Continuing Policies", 50000.00, 0.0, 0.0, 0.0, 0.0, 50000.00),
    "P9": ("Continuing Policies", 2841088.44, 0.0, 0.0, 0.0, 0.0, 2841088.44),
}


@pytest.fixture(scope="module")
def book(spark):
    return worked_example(spark)


@pytest.fixture(scope="module")
def movement(spark, book):
    rows = bridge.movement_job(spark, book, LAST, THIS).collect()
    return {r["policy_number"]: r for r in rows}


def test_movement_per_policy(movement):
    assert set(movement) == set(EXPECTED)
    for p, (status, r0, ir, fx, ag, nat, r4) in EXPECTED.items():
        r = movement[p]
        assert r["status"] == status, p
        got = (r["reserve_last_month"], r["interest_rate_impact"], r["fx_rate_impact"],
               r["aging_impact"], r["natural_impact_total"], r["reserve_this_month"])
        for g, e in zip(got, (r0, ir, fx, ag, nat, r4)):
            assert abs(g - e) < 0.01, (p, got)
        assert abs(r["reconciliation_diff"]) < 1e-6


def test_movement_dimensions_and_dates(movement):
    assert movement["P4"]["Company"] == "UNMAPPED"
    assert movement["P2"]["Plan_Code"] == "U2"  # the closing plan wins
    assert movement["P1"]["last_valuation_date"] == LAST
    assert movement["P1"]["this_valuation_date"] == THIS


def test_terminated_release_and_aging_step(movement):
    # An expired waiver releases its whole reserve as aging; R3 is zero.
    assert movement["P5"]["reserve_after_aging"] == 0.0
    assert movement["P5"]["natural_impact_terminated"] == 0.0
    assert math.copysign(1.0, movement["P5"]["natural_impact_terminated"]) == 1.0


def test_first_policy_factor(spark, book):
    rows = {r["policy_number"]: r for r in monthly.reserve_job(spark, book, LAST).collect()}
    assert abs(rows["P1"]["annuity_factor"] - 2.8529759637) < 1e-9
    assert rows["P1"]["annual_premium_waived_ccy"] == 1380000.0
    assert rows["P9"]["Currency"] == "IDR"
    assert "P7" not in rows and "P6" not in rows
    # A waiver ending on the valuation date still reserves a full year.
    assert rows.get("P8") is not None and rows["P8"]["remaining_waiver_years"] == 1


def test_strict_mode_differs_only_for_aliases(spark, book):
    last = {r["policy_number"]: r for r in monthly.reserve_strict_job(spark, book, LAST).collect()}
    this = {r["policy_number"]: r for r in monthly.reserve_strict_job(spark, book, THIS).collect()}
    assert abs(last["P9"]["reserve_amount_idr"] - 2839238.10) < 0.01
    assert abs(this["P9"]["reserve_amount_idr"] - 2813545.75) < 0.01
    assert abs(last["P1"]["reserve_amount_idr"] - 3937106.83) < 0.01


def test_summaries_share_one_total(spark, book):
    total = bridge.summary_total_job(spark, book, LAST, THIS).first()
    assert abs(total["reserve_last_month"] - 53180028.43) < 0.05
    assert abs(total["reserve_this_month"] - 46340096.22) < 0.05
    assert abs(total["reserve_last_month"] + total["total_impact"] - total["reserve_this_month"]) < 1e-6
    by_company = bridge.summary_by_company_job(spark, book, LAST, THIS).collect()
    assert abs(sum(r["total_impact"] for r in by_company) - total["total_impact"]) < 1e-6
    status = {r["status"]: r for r in bridge.summary_by_status_job(spark, book, LAST, THIS).collect()}
    assert status["New Policies"]["policy_count"] == 1
    assert status["Continuing Policies"]["natural_impact_new"] == 0.0


def test_scenario_totals_keep_all_steps(spark, book):
    rows = bridge.scenario_totals_job(spark, book, LAST, THIS).collect()
    assert [r["scenario"] for r in rows] == [
        "reserve_last_month", "reserve_after_interest_rate", "reserve_after_fx_rate",
        "reserve_after_aging", "reserve_this_month"]
    # Opening: P1, P2, P3, P5, P8, P9. Closing: P1, P2, P4, P8, P9 (P3 lapsed, P5 expired).
    assert rows[0]["policy_count"] == 6 and rows[4]["policy_count"] == 5


def test_bad_basis_rejects_the_month(spark):
    def bad_basis(rows):
        return [(r[0], r[1], "IFRS17", *r[3:]) if r[0] == THIS else r for r in rows]

    book = worked_example(spark, {"assumptions": bad_basis})
    with pytest.raises(DataQualityError) as err:
        monthly.reserve_job(spark, book, THIS)
    assert err.value.check == "basis_lenient"
    with pytest.raises(DataQualityError):
        bridge.movement_job(spark, book, LAST, THIS)


def test_duplicate_lookup_key_rejects_model_points(spark):
    def repeat_p1(rows):
        return rows + [r for r in rows if r[0] == "P1" and r[1] == THIS]

    book = worked_example(spark, {"basic_premiums": repeat_p1})
    with pytest.raises(DataQualityError) as err:
        monthly.model_points_job(spark, book, THIS)
    assert err.value.sample == ["P1"]
    monthly.model_points_job(spark, book, LAST).collect()
