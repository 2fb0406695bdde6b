"""Mortality sensitivity, currency-and-term bands and the movement trend by
company, each checked against a brute-force computation of the same figure."""

from __future__ import annotations

from collections import defaultdict

import pytest

from builders import LAST, THIS, worked_example
from waivra.plans import month_reports, monthly


@pytest.fixture(scope="module")
def book(spark):
    return worked_example(spark)


def _brute_scaled_reserve(spark, folder, month, factor):
    """Rebuild the annuity of each policy year by year from its projection, with q scaled."""
    years = defaultdict(list)
    for r in month_reports.annuity_projection_job(spark, folder, month).collect():
        years[r["policy_number"]].append((r["year_index"], r["q"], r["discount"]))
    total = 0.0
    rows = monthly.reserve_job(spark, folder, month).collect()
    for r in rows:
        p, a = 1.0, 0.0
        for _, q, discount in sorted(years[r["policy_number"]]):
            a += p * discount
            p *= 1.0 - min(q * factor, 1.0)
        total += a * r["annual_premium_waived_ccy"] * r["fx_rate_used"]
    return total, len(rows)


@pytest.mark.parametrize("month", [LAST, THIS])
def test_mortality_sensitivity_matches_year_by_year(spark, book, month):
    # 200 pushes every q of the made-up table above 1, so the cap is exercised.
    factors = (0.5, 1.0, 1.3, 200.0)
    got = {r["q_factor"]: r for r in month_reports.mortality_sensitivity_job(
        spark, book, month, q_factors=factors).collect()}
    assert sorted(got) == list(factors)
    for f in factors:
        expected, n = _brute_scaled_reserve(spark, book, month, f)
        assert got[f]["rows"] == n
        assert abs(got[f]["reserve_idr"] - expected) < 1e-4 * max(1.0, abs(expected)), f
    # More deaths, less premium left to waive.
    assert got[0.5]["reserve_idr"] > got[1.0]["reserve_idr"] > got[1.3]["reserve_idr"]


def test_mortality_sensitivity_unit_factor_is_the_reserve(spark, sf001):
    base = sum(r["reserve_amount_idr"] for r in monthly.reserve_job(spark, sf001).collect())
    got = {r["q_factor"]: r["reserve_idr"] for r in month_reports.mortality_sensitivity_job(spark, sf001).collect()}
    assert abs(got[1.0] - base) < 1e-6 * max(1.0, abs(base))
    ordered = [got[f] for f in sorted(got)]
    assert all(a >= b for a, b in zip(ordered, ordered[1:]))


def _band(term: int) -> str:
    for lo, hi in ((1, 5), (6, 10), (11, 15), (16, 20)):
        if term <= hi:
            return f"{lo}-{hi}"
    return "21+"


@pytest.mark.parametrize("which", ["book", "sf0.001"])
def test_currency_and_term_bands_match_reserve_rows(spark, book, sf001, which):
    folder, month = (book, THIS) if which == "book" else (sf001, monthly.DEFAULT_MONTH)
    expected = defaultdict(lambda: [set(), 0.0, 0.0])
    for r in monthly.reserve_job(spark, folder, month).collect():
        e = expected[(r["Currency"], _band(r["remaining_waiver_years"]))]
        e[0].add(r["policy_number"])
        e[1] += r["annual_premium_waived_idr"]
        e[2] += r["reserve_amount_idr"]
    got = {(r["Currency"], r["term_band"]): r
           for r in month_reports.reserve_by_currency_and_term_job(spark, folder, month).collect()}
    assert set(got) == set(expected)
    for k, (pols, prem, res) in expected.items():
        assert got[k]["policies"] == len(pols)
        assert abs(got[k]["premium_idr"] - prem) < 1e-6 * max(1.0, prem)
        assert abs(got[k]["reserve_idr"] - res) < 1e-6 * max(1.0, res)


def test_term_band_edges(spark):
    label, low = month_reports.term_band_sql("t")
    rows = spark.range(1, 26).selectExpr("CAST(id AS INT) AS t").selectExpr(
        "t", f"{label} AS band", f"{low} AS lo").collect()
    for r in rows:
        assert r["band"] == _band(r["t"])
        assert r["lo"] == int(r["band"].split("-")[0].rstrip("+"))


def test_reserve_by_issue_year_groups_cohorts(spark):
    from datetime import date

    # Made-up issue dates; P9 has none and must still be counted.
    issued = {"P1": date(2010, 3, 1), "P2": date(2012, 7, 9), "P9": None}

    def set_issue(rows):
        return [(*r[:9], issued.get(r[0], date(2015, 1, 1)), *r[10:]) for r in rows]

    folder = worked_example(spark, {"policies": set_issue})
    expected = defaultdict(lambda: [set(), 0.0, 0.0])
    for r in monthly.reserve_job(spark, folder, THIS).collect():
        d = issued.get(r["policy_number"], date(2015, 1, 1))
        e = expected[(r["Company"], d.year if d else None)]
        e[0].add(r["policy_number"])
        e[1] += r["annual_premium_waived_idr"]
        e[2] += r["reserve_amount_idr"]
    got = {(r["Company"], r["issue_year"]): r
           for r in month_reports.reserve_by_issue_year_job(spark, folder, THIS).collect()}
    assert set(got) == set(expected)
    assert any(k[1] is None for k in got)
    for k, (pols, prem, res) in expected.items():
        assert got[k]["policies"] == len(pols)
        assert abs(got[k]["premium_idr"] - prem) < 1e-6 * max(1.0, prem)
        assert abs(got[k]["reserve_idr"] - res) < 1e-6 * max(1.0, res)
