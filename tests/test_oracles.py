"""Jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import math

import pytest

from waivra.plans import bridge, monthly, oracles, quality


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 2)
    return v


def _rows(values, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in values), key=repr)


def _close(a, b, cols):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 0.02 + 1e-9 * abs(v), (c, x, y)
            else:
                assert u == v, (c, x, y)


CASES = [
    ("reserve", monthly.reserve_job, oracles.LENIENT_RESERVE_SQL,
     ["policy_number", "Currency", "Company", "remaining_waiver_years", "annuity_factor", "reserve_amount_idr"]),
    ("bridge_scenarios", bridge.bridge_scenarios_job, oracles.BRIDGE_SCENARIOS_SQL,
     ["scenario_name", "policy_number", "Currency", "Plan_Code", "remaining_waiver_years", "reserve_amount_idr"]),
    ("scenario_totals", bridge.scenario_totals_job, oracles.SCENARIO_TOTALS_SQL,
     ["scenario", "policy_count", "reserve_total_idr", "annual_premium_waived_ccy_total"]),
    ("policy_scenario_reserve", bridge.policy_scenario_reserve_job, oracles.POLICY_SCENARIO_RESERVE_SQL,
     ["scenario_name", "policy_number", "reserve_idr", "present"]),
    ("summary_by_product", bridge.summary_by_product_job, oracles.SUMMARY_BY_PRODUCT_SQL,
     ["Company", "Prod_Name", "Plan_Code", "policy_count", "reserve_last_month", "aging_impact", "total_impact"]),
    ("summary_by_status", bridge.summary_by_status_job, oracles.SUMMARY_BY_STATUS_SQL,
     ["status", "policy_count", "reserve_last_month", "natural_impact_total", "reserve_this_month"]),
    ("check_unique_keys", quality.check_unique_keys_job, oracles.CHECK_UNIQUE_KEYS_SQL,
     ["table_name", "extract_month", "policy_number", "row_count"]),
    ("sex_mapping", quality.sex_mapping_job, oracles.SEX_MAPPING_SQL,
     ["Sex", "lenient_table", "strict_table", "rows", "waived_rows"]),
    ("mortality_clean", quality.mortality_clean_job, oracles.MORTALITY_CLEAN_SQL,
     ["extract_month", "Age", "q_male", "q_female", "duplicate_rows", "out_of_range"]),
    ("rider_code_summary", quality.rider_code_summary_job, oracles.RIDER_CODE_SUMMARY_SQL,
     ["extract_month", "Code", "lines", "policies", "premium_total", "waived"]),
]


@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, sf001, name, job, sql, cols):
    got = _rows(job(spark, sf001).collect(), cols)
    con = duck(sf001)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = _rows([dict(zip(names, r)) for r in cur.fetchall()], cols)
    _close(got, want, cols)
