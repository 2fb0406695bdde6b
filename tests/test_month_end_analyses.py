"""Readiness, impact drivers, simulated outcomes, mortality experience and master layouts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import LAST, MORTALITY_SCHEMA, POLICY_SCHEMA, THIS, WAIVER_SCHEMA, loaded, worked_example, write_book
from waivra import DataQualityError
from waivra.operators.movement import MOVEMENT_COLUMNS
from waivra.plans import bridge, distribution, experience, impact_drivers, monthly, readiness
from waivra.sources import layouts


def faulty(spark):
    """The worked example with a repeated key, two currencies nobody knows and a missing start."""
    def policies(rows):
        return [(*r[:6], "EUR", *r[7:]) if r[0] in ("P1", "P2") and r[1] == THIS else r for r in rows] + [
            ("P3", date(2025, 1, 31), *rows[0][2:])]

    def dates(rows):
        return [(*r[:2], None, *r[3:]) if r[0] == "P9" and r[1] == THIS else r for r in rows]

    return worked_example(spark, {"policies": policies, "waiver_dates": dates,
                                  "basic_premiums": lambda rows: rows + [r for r in rows if r[0] == "P6" and r[1] == THIS]})


def test_all_problems_of_all_months_are_listed(spark):
    rows = readiness.valuation_readiness_job(spark, faulty(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (THIS, "bad_currency", 2, ["P1", "P2"]), (THIS, "null_start", 1, ["P9"]),
        (THIS, "repeated_basic_premiums", 1, ["P6"]), (date(2025, 1, 31), "no_configuration", None, None)]
    assert readiness.valuation_readiness_job(spark, worked_example(spark)).count() == 0


def test_a_rejection_has_a_sample_of_each_check(spark):
    with pytest.raises(DataQualityError) as error:
        monthly.reserve_job(spark, faulty(spark))
    assert error.value.failed == [("bad_currency", 2, ["P1", "P2"]), ("duplicate_key:basic_premiums", 1, ["P6"]),
                                  ("null_start", 1, ["P9"])]
    assert all(name in str(error.value) for name in ("bad_currency", "P6", "null_start"))


def test_columns_of_the_published_tables(spark):
    folder = worked_example(spark)
    assert monthly.reserve_job(spark, folder).columns[-5:] == [
        "valuation_date_used", "basis_used", "usd_to_idr_rate_used", "interest_rate_idr_used", "interest_rate_usd_used"]
    movement = bridge.movement_job(spark, folder)
    assert movement.columns == MOVEMENT_COLUMNS
    assert movement.select("last_config_path", "this_config_path").distinct().collect() == [("config/last.yaml", "config/this.yaml")]
    assert bridge.summary_by_status_job(spark, folder).columns[-3:] == ["reserve_this_month", "total_impact", "reconciliation_diff"]


def test_natural_impact_by_table(spark):
    def by_policy(folder):
        each, _ = impact_drivers.natural_impacts(impact_drivers.read_extracts(spark, folder))
        return {r.policy_number: r for r in each.collect()}

    rows = by_policy(worked_example(spark))
    assert rows.keys() == {"P1", "P2", "P8", "P9"}
    for r in rows.values():
        assert r.mortality_impact == r.rider_code_impact == 0
        assert r.premium_impact + r.other_data_impact == pytest.approx(r.natural_impact_continuing, abs=1e-6)
    # Only P2 has another premium in the second month: 1200 and not 1000, in dollars.
    assert rows["P1"].premium_impact == 0 and rows["P2"].premium_impact > 0

    def revised(mortality):
        return [(a, m * 2, f * 2, month, i) if month == THIS else (a, m, f, month, i) for a, m, f, month, i in mortality]

    def more_codes(rows):
        return [(*r[:5], ["A", "R", "N"], r[6]) if r[0] == THIS else r for r in rows]

    folder = worked_example(spark, {"mortality": revised, "assumptions": more_codes})
    changed = by_policy(folder)
    assert changed["P1"].mortality_impact < 0 < changed["P1"].rider_code_impact
    assert changed["P2"].rider_code_impact == 0 and changed["P1"].premium_impact == pytest.approx(0, abs=1e-6)
    total = impact_drivers.natural_impact_drivers_job(spark, folder).first()
    assert (total.last_month, total.this_month, total.policies) == (LAST, THIS, 4)
    assert sum(total[i] for i in impact_drivers.IMPACTS) == pytest.approx(total.natural_impact_continuing, abs=1e-3)


def test_simulated_outcomes(spark):
    def deadly(rows):
        return [(a, 0.3, 0.2, month, i) for a, _, _, month, i in rows]

    folder = worked_example(spark, {"mortality": deadly})
    rows = {r.Company: r for r in distribution.reserve_distribution_job(spark, folder, trials=4000).collect()}
    again = {r.Company: r for r in distribution.reserve_distribution_job(spark, folder, trials=4000).collect()}
    reserve = monthly.reserve_job(spark, folder).collect()
    assert rows == again and rows.keys() == {"ALPHA", "BETA", "UNMAPPED", None}
    assert rows[None].reserve_idr == pytest.approx(sum(r.reserve_amount_idr for r in reserve))
    draw, outcomes = np.random.default_rng(1), np.zeros(4000)
    lives = distribution.lives(distribution.read_extracts(spark, folder), THIS).collect()
    for life in lives:
        for trial in range(4000):
            for k, q in enumerate(life.q):
                outcomes[trial] += life.annual_premium_waived_idr / (1 + life.rate) ** k
                if draw.random() < q:
                    break
    assert rows[None].mean_idr == pytest.approx(outcomes.mean(), abs=outcomes.std() / 10)
    assert rows[None].p75_idr == pytest.approx(np.percentile(outcomes, 75), abs=outcomes.std() / 5)
    assert rows[None].p95_idr == pytest.approx(np.percentile(outcomes, 95), abs=outcomes.std() / 5)


def test_deaths_against_the_life_tables(spark):
    later, t = date(2025, 1, 31), loaded(LAST)
    def policy(number, month, status, age=40.0, sex="M", at=t):
        return (number, month, status, "A", age, sex, "IDR", None, None, None, None, None, at)
    policies = [policy("A", LAST, "B"), policy("A", THIS, "B"), policy("A", later, " d "),
                policy("B", LAST, "B", sex="wanita"), policy("B", THIS, "L"),
                policy("C", LAST, "B", sex="?"), policy("C", THIS, "D"), policy("D", LAST, "B", age=None), policy("D", THIS, "D"),
                # Left without a next month, and a policy-month with two different current rows.
                policy("E", LAST, "B"), policy("F", LAST, "B"), policy("F", LAST, "A"), policy("F", THIS, "D")]
    dates = [(p, m, s, None, t) for p in "ABCDEF" for m, s in ((LAST, "2024-01-01"), (THIS, "2024-01-01 00:00:00"))]
    mortality = [(41.0, 0.12, 0.24, LAST, 0), (41.0, 0.9, 0.9, LAST, 1)]
    folder = write_book(spark, {"policies": (policies, POLICY_SCHEMA), "waiver_dates": (dates, WAIVER_SCHEMA),
                                "mortality": (mortality, MORTALITY_SCHEMA)})
    assumptions = worked_example(spark)
    ex = experience.read_extracts(spark, folder).replace(assumptions=spark.read.parquet(f"{assumptions}/assumptions.parquet"))
    exposed = {(r.policy_number, r.extract_month): (r.sex, r.age, r.died) for r in experience.exposed_months(ex).collect()}
    assert exposed == {("A", LAST): ("M", 41, False), ("A", THIS): ("M", 41, True), ("B", LAST): ("F", 41, False)}
    rows = {r.sex: r for r in experience.experience_by_age(ex).collect()}
    assert rows["M"].life_years == pytest.approx(2 / 12) and rows["M"].actual_deaths == 1
    # The second month has no table, which leaves the default.
    assert rows["M"].expected_deaths == pytest.approx((0.12 + 0.01) / 12)
    assert rows["F"].expected_deaths == pytest.approx(0.24 / 12) and rows["F"].actual_to_expected == 0


def test_master_files_of_several_layouts(spark, tmp_path):
    master = spark.read.parquet(f"{worked_example(spark)}/policies.parquet")
    first = master.where(F.col("extract_month") == F.lit(LAST)).withColumn("Gender", F.lit("?"))
    second = master.where(F.col("extract_month") == F.lit(THIS)).withColumnsRenamed(
        {"Sex": "INSURED_SEX", "Plan": "Plan Code", "company": "Product Name"})
    found = layouts.load_masters({THIS: second, LAST: first}, f"{tmp_path}/master")
    expected = master.drop("Plan", "company")
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    with pytest.raises(DataQualityError) as error:
        layouts.conform_masters({LAST: first, THIS: second.drop("INSURED_SEX")})
    assert error.value.sample == [str(THIS)]
