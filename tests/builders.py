"""Small extract books built by the tests, written as parquet tables.

All policies, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import SparkSession

POLICY_SCHEMA = (
    "policy_number string, extract_month date, Status_Policy string, Payment_Mode string, "
    "Insured_Age_at_entry double, Sex string, Currency string, Plan string, company string, "
    "issue_date date, agent_code string, remarks string, loaded_at timestamp"
)
WAIVER_SCHEMA = "policy_number string, extract_month date, Waived_Start_Date string, Waived_End_Date string, loaded_at timestamp"
MAPPING_SCHEMA = "policy_number string, extract_month date, Plan_Code string, Prod_Name string, Company string, loaded_at timestamp"
BASIC_SCHEMA = "policy_number string, extract_month date, ANN_REG_PREM_CCY string, loaded_at timestamp"
RIDER_SCHEMA = "policy_number string, extract_month date, Code string, BASIC_PREM_EXTRACT double, loaded_at timestamp"
MORTALITY_SCHEMA = "Age double, MNSQ_x double, FNSQ_x double, extract_month date, sheet_row bigint"
ASSUMPTION_SCHEMA = (
    "valuation_month date, valuation_date date, basis string, "
    "interest_rate array<struct<currency:string,rate:double>>, usd_to_idr_rate double, "
    "waiver_rider_plan_codes array<string>, config_path string"
)

LAST = date(2024, 11, 30)
THIS = date(2024, 12, 31)


def loaded(month: date, days: int = 1) -> datetime:
    return datetime(month.year + (month.month == 12), month.month % 12 + 1, days, 8, 0, 0)


def write_book(spark: SparkSession, tables: dict[str, tuple[list, str]]) -> str:
    folder = tempfile.mkdtemp(prefix="run-book-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def worked_example(spark: SparkSession, overrides: dict | None = None) -> str:
    """Nine policies over two month ends (2024-11-30 and 2024-12-31)."""
    pol, wd, pm, bp, rd = [], [], [], [], []
    spec = [
        # policy, status last/this, mode, age, sex, ccy, start, end, premium last/this, dims last/this
        ("P1", "B", "B", "M", 38.0, "M", "IDR", "2022-11-30", "2027-12-31", "100000", "100000",
         ("T1", "Term", "ALPHA"), ("T1", "Term", "ALPHA")),
        ("P2", "B", "B", "A", 40.0, "F", "USD", "2023-06-15", "2027-06-15", "1000", "1200",
         ("U1", "Link", "ALPHA"), ("U2", "Link", "ALPHA")),
        ("P3", "B", "A", "Q", 41.0, "F", "IDR", "2024-01-01", "2026-12-31", "250000", "250000",
         ("T1", "Term", "BETA"), ("T1", "Term", "BETA")),
        ("P4", None, "B", "S", 40.0, "M", "IDR", "2024-12-10", "2026-12-10", "500000", "500000", None, None),
        ("P5", "B", "B", "A", 40.0, "M", "IDR", "2020-12-15", "2024-12-15", "800000", "800000",
         ("T1", "Term", "BETA"), ("T1", "Term", "BETA")),
        ("P6", "A", "A", "A", 40.0, "M", "IDR", "2024-01-01", "2030-01-01", "900000", "900000",
         ("T1", "Term", "BETA"), ("T1", "Term", "BETA")),
        ("P7", "B", "B", "A", 40.0, "F", "IDR", None, None, "700000", "700000",
         ("T1", "Term", "BETA"), ("T1", "Term", "BETA")),
        ("P8", "B", "B", "X", 40.0, "F", "IDR", "2022-12-31", "2024-12-31", None, None,
         ("T1", "Term", "BETA"), ("T1", "Term", "BETA")),
        ("P9", "B", "B", "A", 43.0, "L", "Rp", "2023-11-30", "2027-11-30", "1000000", "1000000",
         ("T1", "Term", "ALPHA"), ("T1", "Term", "ALPHA")),
    ]
    for (p, s_last, s_this, mode, age, sex, ccy, start, end, prem_last, prem_this, dims_last, dims_this) in spec:
        for month, status, prem, dims in ((LAST, s_last, prem_last, dims_last), (THIS, s_this, prem_this, dims_this)):
            if status is None:
                continue
            t = loaded(month)
            pol.append((p, month, status, mode, age, sex, ccy, None, None, date(2015, 1, 1), "AG1", None, t))
            wd.append((p, month, start, end, t))
            bp.append((p, month, prem, t))
            if dims is not None:
                pm.append((p, month, dims[0], dims[1], dims[2], t))
    for month in (LAST, THIS):
        t = loaded(month)
        rd += [("P1", month, "A", 10000.0, t), ("P1", month, "R", 5000.0, t),
               ("P1", month, "N", 99000.0, t), ("P8", month, "A", 50000.0, t)]
    male = [0.002, 0.003, 0.004, 0.005, 0.006]
    female = [0.001, 0.002, 0.003, 0.004, 0.005]
    mort = []
    for month in (LAST, THIS):
        for i, a in enumerate(range(40, 45)):
            mort.append((float(a), male[i], female[i], month, i))
    cfg = [
        (LAST, LAST, "Local", [("IDR", 0.05), ("USD", 0.03)], 15000.0, ["A", "R"], "config/last.yaml"),
        (THIS, THIS, "Local", [("IDR", 0.06), ("USD", 0.04)], 16000.0, ["A", "R"], "config/this.yaml"),
    ]
    tables = {
        "policies": (pol, POLICY_SCHEMA), "waiver_dates": (wd, WAIVER_SCHEMA),
        "product_mapping": (pm, MAPPING_SCHEMA), "basic_premiums": (bp, BASIC_SCHEMA),
        "rider_premiums": (rd, RIDER_SCHEMA), "mortality": (mort, MORTALITY_SCHEMA),
        "assumptions": (cfg, ASSUMPTION_SCHEMA),
    }
    for name, fn in (overrides or {}).items():
        rows, schema = tables[name]
        tables[name] = (fn(rows), schema)
    return write_book(spark, tables)
