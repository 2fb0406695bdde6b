"""Loading one month's snapshot: declared columns, typed values, written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import bad_iso_date, bad_plain_decimal
from ..session import new_work_path
from ..sources.extracts import (
    ALL_TABLES, Extracts, _as_date, conform_basic_premiums, conform_mortality, conform_rider_premiums,
    conform_waiver_dates, month_filter, read_extracts,
)
from .monthly import DEFAULT_MONTH


# Types of the columns the valuation reads. Premiums and dates arrive as text and are parsed later.
DECLARED_TYPES = {
    "policy_number": "string", "extract_month": "date", "loaded_at": "timestamp",
    "Status_Policy": "string", "Payment_Mode": "string", "Insured_Age_at_entry": "double",
    "Sex": "string", "Currency": "string", "issue_date": "date",
    "Waived_Start_Date": "string", "Waived_End_Date": "string",
    "Plan_Code": "string", "Prod_Name": "string", "Company": "string",
    "ANN_REG_PREM_CCY": "string", "Code": "string", "BASIC_PREM_EXTRACT": "double",
    "Age": "double", "MNSQ_x": "double", "FNSQ_x": "double", "sheet_row": "bigint",
    "valuation_month": "date", "valuation_date": "date", "basis": "string",
    "interest_rate": "array<struct<currency:string,rate:double>>", "usd_to_idr_rate": "double",
    "waiver_rider_plan_codes": "array<string>", "config_path": "string",
}


def declared(df: DataFrame) -> DataFrame:
    """``df`` with its known columns in their declared types; a value that doesn't fit is null."""
    types = dict(df.dtypes)
    return df.select(*(F.col(c).try_cast(DECLARED_TYPES[c]).alias(c)
                       if DECLARED_TYPES.get(c, types[c]) != types[c] else F.col(c) for c in df.columns))


def _month_tables(ex: Extracts, month) -> dict[str, DataFrame]:
    m = [_as_date(month)]
    return {name: declared(month_filter(ex.table(name), m, "valuation_month" if name == "assumptions" else "extract_month"))
            for name in ALL_TABLES}


BAD_VALUE_RULES = {
    "waiver_dates": lambda: (bad_iso_date("Waived_Start_Date").cast("int")
                             + bad_iso_date("Waived_End_Date").cast("int")),
    "basic_premiums": lambda: bad_plain_decimal("ANN_REG_PREM_CCY").cast("int"),
    "rider_premiums": lambda: F.isnan("BASIC_PREM_EXTRACT").cast("int"),
}


def conformed_snapshot(ex: Extracts, month) -> dict[str, DataFrame]:
    """The month's seven tables with unparseable values and NaN as null."""
    t = _month_tables(ex, month)
    t["waiver_dates"] = conform_waiver_dates(t["waiver_dates"])
    t["basic_premiums"] = conform_basic_premiums(t["basic_premiums"])
    t["rider_premiums"] = conform_rider_premiums(t["rider_premiums"])
    t["mortality"] = conform_mortality(t["mortality"])
    return t


def snapshot_counts(ex: Extracts, month) -> DataFrame:
    """(table_name, rows_read, bad_values) for the month's seven tables."""
    out = None
    for name, df in _month_tables(ex, month).items():
        rule = BAD_VALUE_RULES.get(name)
        bad = F.coalesce(F.sum(rule()), F.lit(0)) if rule else F.lit(0)
        c = df.agg(F.count(F.lit(1)).cast("long").alias("rows_read"), bad.cast("long").alias("bad_values"))
        c = c.select(F.lit(name).alias("table_name"), "rows_read", "bad_values")
        out = c if out is None else out.unionByName(c)
    return out


def load_snapshot_job(spark: SparkSession, folder: str, month=DEFAULT_MONTH,
                      output_path: str | None = None) -> DataFrame:
    """Check, conform and write one month's snapshot; return its row accounting."""
    ex = read_extracts(spark, folder)
    out = output_path or new_work_path(spark, f"snapshot-{_as_date(month):%Y%m}")
    for name, df in conformed_snapshot(ex, month).items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return snapshot_counts(ex, month)
