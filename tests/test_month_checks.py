"""Months without configuration, and counts of months with repeated lookup rows."""

from __future__ import annotations

import pytest

from builders import LAST, THIS, worked_example
from waivra.errors import DataQualityError
from waivra.plans import bridge, month_reports, monthly, quality, report

UNKNOWN = "2031-01-31"


@pytest.fixture(scope="module")
def book(spark):
    return worked_example(spark)


@pytest.mark.parametrize("job", [
    lambda spark, book: monthly.reserve_job(spark, book, UNKNOWN),
    lambda spark, book: month_reports.annual_premium_job(spark, book, UNKNOWN),
    lambda spark, book: month_reports.sensitivity_grid_job(spark, book, UNKNOWN),
    lambda spark, book: bridge.scenario_assumptions_job(spark, book, LAST, UNKNOWN),
    lambda spark, book: bridge.scenario_totals_job(spark, book, LAST, UNKNOWN),
    lambda spark, book: bridge.movement_job(spark, book, LAST, UNKNOWN),
    lambda spark, book: report.movement_report_job(spark, book, LAST, UNKNOWN),
])
def test_month_without_assumptions_is_named(spark, book, job):
    with pytest.raises(DataQualityError) as err:
        job(spark, book)
    assert err.value.check == "assumptions_missing" and err.value.sample == [UNKNOWN]


def test_repeated_mapping_and_premium_rows_change_no_count(spark, book):
    def twice(rows):
        return rows + [r for r in rows if r[1] == THIS]

    repeated = worked_example(spark, {name: twice for name in ("product_mapping", "basic_premiums")})
    for job in (quality.population_counts_job, quality.fallback_counts_job):
        rows = {tuple(r) for r in job(spark, book).collect()}
        assert len(rows) == 2 and {tuple(r) for r in job(spark, repeated).collect()} == rows


def test_no_comparison_where_strict_mode_rejects(spark):
    def no_dollar_rate(rows):
        return [(*r[:3], [("IDR", 0.05)], *r[4:]) for r in rows]

    book = worked_example(spark, {"assumptions": no_dollar_rate})
    with pytest.raises(DataQualityError):
        monthly.reserve_strict_job(spark, book, THIS)
    assert month_reports.mode_comparison_job(spark, book, THIS).count() == 0


def test_cube_has_a_total_without_reserves(spark, book):
    def expired(rows):
        return [(*r[:3], "2001-01-31", r[4]) for r in rows]

    empty = month_reports.reserve_cube_job(spark, worked_example(spark, {"waiver_dates": expired}), THIS).collect()
    assert [(r.level, r.policy_count, r.rows, r.reserve_idr) for r in empty] == [("total", 0, 0, 0.0)]
    cube = month_reports.reserve_cube_job(spark, book, THIS).collect()
    total = [r for r in cube if r.level == "total"]
    for level in ("product", "company"):
        own = [r for r in cube if r.level == level]
        assert own and sum(r.policy_count for r in own) == total[0].policy_count
        assert sum(r.reserve_idr for r in own) == pytest.approx(total[0].reserve_idr)


def test_rows_of_unknown_policies_are_counted(spark, sf001, duck):
    """Against a plain anti join of every lookup row."""
    statement = " union all ".join(f"""
        select '{name}' table_name, extract_month, count(*) filter (where orphan) orphan_rows,
               count(distinct policy_number) filter (where orphan) orphan_policies
        from (select t.*, not exists (select 1 from policies p where p.policy_number = t.policy_number
                                      and p.extract_month = t.extract_month) orphan from {name} t)
        group by extract_month""" for name in quality.LOOKUP_EXTRACTS)
    expected = duck(sf001).execute(statement).fetchall()
    assert any(row[2] for row in expected)
    assert {tuple(r) for r in quality.orphan_extract_rows_job(spark, sf001).collect()} == set(expected)
