"""Independent SQL statements of what some jobs return, for DuckDB.

They read the seven tables as views under their own names and fix the
default months (2024-11-30 and 2024-12-31). Tests compare the Spark jobs with
them; they state the same semantics by a different route (one row per
policy-year and a windowed product instead of a fold).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

LENIENT_RESERVE_SQL = (SQL_DIR / "lenient_reserve.sql").read_text()
BRIDGE_VALUATION_SQL = (SQL_DIR / "bridge_valuation.sql").read_text()
MOVEMENT_FROM_BRIDGE_SQL = (SQL_DIR / "movement_from_bridge.sql").read_text()

_MEASURES = (
    "reserve_last_month, interest_rate_impact, fx_rate_impact, aging_impact, natural_impact_new, "
    "natural_impact_terminated, natural_impact_continuing, natural_impact_total, total_impact, "
    "reserve_this_month"
)


def _with_movement(tail: str) -> str:
    return (f"WITH bridge AS ({BRIDGE_VALUATION_SQL}), "
            f"movement AS (SELECT *, interest_rate_impact + fx_rate_impact + aging_impact + natural_impact_total "
            f"AS explained_impact FROM ({MOVEMENT_FROM_BRIDGE_SQL})), "
            f"mv AS (SELECT *, total_impact - explained_impact AS reconciliation_diff FROM movement) {tail}")


def _sums(cols: str) -> str:
    return ", ".join(f"sum({c.strip()}) AS {c.strip()}" for c in cols.split(","))


BRIDGE_SCENARIOS_SQL = (
    f"SELECT scenario_name, policy_number, Currency, Company, Prod_Name, Plan_Code, remaining_waiver_years, "
    f"annuity_factor, annual_premium_waived_idr, reserve_amount_idr FROM ({BRIDGE_VALUATION_SQL})"
)

SCENARIO_TOTALS_SQL = (
    f"SELECT scenario_name AS scenario, count(*)::BIGINT AS policy_count, sum(reserve_amount_idr) AS reserve_total_idr, "
    f"sum(annual_premium_waived_idr) AS annual_premium_waived_idr_total, "
    f"sum(annual_premium_waived_ccy) AS annual_premium_waived_ccy_total FROM ({BRIDGE_VALUATION_SQL}) GROUP BY 1"
)

POLICY_SCENARIO_RESERVE_SQL = (
    f"SELECT scenario_name, policy_number, sum(reserve_amount_idr) AS reserve_idr, true AS present "
    f"FROM ({BRIDGE_VALUATION_SQL}) GROUP BY 1, 2"
)

SUMMARY_BY_PRODUCT_SQL = _with_movement(
    f"SELECT Company, Prod_Name, Plan_Code, count(DISTINCT policy_number)::BIGINT AS policy_count, "
    f"{_sums(_MEASURES + ', explained_impact, reconciliation_diff')} FROM mv GROUP BY 1, 2, 3")

SUMMARY_BY_COMPANY_SQL = _with_movement(
    f"SELECT Company, count(DISTINCT policy_number)::BIGINT AS policy_count, "
    f"{_sums(_MEASURES + ', explained_impact, reconciliation_diff')} FROM mv GROUP BY 1")

SUMMARY_BY_STATUS_SQL = _with_movement(
    f"SELECT status, count(*)::BIGINT AS policy_count, {_sums(_MEASURES + ', reconciliation_diff')} "
    f"FROM mv GROUP BY 1")

CHECK_UNIQUE_KEYS_SQL = """
SELECT table_name, extract_month, policy_number, count(*)::BIGINT AS row_count FROM (
    SELECT 'waiver_dates' AS table_name, extract_month, policy_number FROM waiver_dates
    UNION ALL SELECT 'product_mapping', extract_month, policy_number FROM product_mapping
    UNION ALL SELECT 'basic_premiums', extract_month, policy_number FROM basic_premiums
) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SEX_MAPPING_SQL = """
SELECT Sex,
    CASE WHEN Sex = 'M' THEN 'male' ELSE 'female' END AS lenient_table,
    CASE WHEN upper(trim(Sex, E' \\t\\n\\r')) IN ('M', 'MALE', 'L', 'LAKI-LAKI', 'LAKILAKI') THEN 'male'
         WHEN upper(trim(Sex, E' \\t\\n\\r')) IN ('F', 'FEMALE', 'P', 'PEREMPUAN', 'WANITA') THEN 'female' END AS strict_table,
    count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE Status_Policy = 'B')::BIGINT AS waived_rows
FROM policies GROUP BY Sex
"""

MORTALITY_CLEAN_SQL = """
SELECT extract_month, CAST(Age AS INTEGER) AS Age,
    arg_min(MNSQ_x, sheet_row) AS q_male, arg_min(FNSQ_x, sheet_row) AS q_female,
    (count(DISTINCT sheet_row) - 1)::BIGINT AS duplicate_rows,
    coalesce(arg_min(MNSQ_x, sheet_row) NOT BETWEEN 0 AND 1, false)
      OR coalesce(arg_min(FNSQ_x, sheet_row) NOT BETWEEN 0 AND 1, false) AS out_of_range
FROM mortality GROUP BY 1, 2
"""

RIDER_CODE_SUMMARY_SQL = """
SELECT r.extract_month, r.Code, count(*)::BIGINT AS lines, count(DISTINCT r.policy_number)::BIGINT AS policies,
    coalesce(sum(CASE WHEN isnan(r.BASIC_PREM_EXTRACT) THEN NULL ELSE r.BASIC_PREM_EXTRACT END), 0.0) AS premium_total,
    coalesce(bool_or(list_contains(a.waiver_rider_plan_codes, r.Code)), false) AS waived
FROM rider_premiums r LEFT JOIN assumptions a ON a.valuation_month = r.extract_month
GROUP BY 1, 2
"""
