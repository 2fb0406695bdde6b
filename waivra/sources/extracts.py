"""Monthly extracts of the premium-waiver book, read and conformed.

The five extract tables (policies, waiver dates, product mapping, basic and
rider premiums) grow with the portfolio; mortality and assumptions are small
configuration tables. Every table carries the month it belongs to, so one plan
can value one month, two months or all months: the month is just a key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions.parse import nan_to_null, parse_iso_date, parse_plain_decimal

EXTRACT_TABLES = ("policies", "waiver_dates", "product_mapping", "basic_premiums", "rider_premiums")
CONFIG_TABLES = ("mortality", "assumptions")
ALL_TABLES = EXTRACT_TABLES + CONFIG_TABLES

# Key of a policy-month in every extract.
POLICY_MONTH = ["extract_month", "policy_number"]

# Columns the valuation reads from each table; a table lacking one is rejected.
REQUIRED_COLUMNS = {
    "policies": ["policy_number", "extract_month", "Status_Policy", "Payment_Mode",
                 "Insured_Age_at_entry", "Sex", "Currency"],
    "waiver_dates": ["policy_number", "extract_month", "Waived_Start_Date", "Waived_End_Date"],
    "product_mapping": ["policy_number", "extract_month", "Plan_Code", "Prod_Name", "Company"],
    "basic_premiums": ["policy_number", "extract_month", "ANN_REG_PREM_CCY"],
    "rider_premiums": ["policy_number", "extract_month", "Code", "BASIC_PREM_EXTRACT"],
    "mortality": ["Age", "MNSQ_x", "FNSQ_x", "extract_month", "sheet_row"],
    "assumptions": ["valuation_month", "valuation_date", "basis", "interest_rate",
                    "usd_to_idr_rate", "waiver_rider_plan_codes"],
}

# Upper bounds that make the configuration tables safe to broadcast: one
# assumptions row per month, a life table of at most this many ages per month,
# and short rate and rider-code lists.
MAX_CONFIG_MONTHS = 2400
MAX_MORTALITY_ROWS = 2400 * 400
MAX_LIST_ENTRIES = 1000


def require_columns(df: DataFrame, table: str, required: list[str] | None = None) -> DataFrame:
    """Reject a table that lacks a column the valuation reads, naming them all."""
    need = required if required is not None else REQUIRED_COLUMNS[table]
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise DataQualityError(f"missing_columns:{table}", len(missing), missing,
                               detail=f"table {table} lacks {missing}")
    return df


def month_filter(df: DataFrame, months, column: str = "extract_month") -> DataFrame:
    """Keep the rows of the given months; ``None`` keeps every month.

    The predicate is a plain comparison, so it reaches the parquet scan as a
    pushed filter (and prunes partitions when the table is partitioned by month).
    """
    if months is None:
        return df
    months = [_as_date(m) for m in months]
    if len(months) == 1:
        return df.filter(F.col(column) == F.lit(months[0]))
    return df.filter(F.col(column).isin(*months))


def _as_date(m) -> date:
    if isinstance(m, date):
        return m
    return date.fromisoformat(str(m))


class Extracts:
    """The tables of a book of extracts, each read (and its columns checked)
    on first use, so that a job touching two tables never opens the others."""

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 _config_small: bool | None = None, **tables: DataFrame):
        self._spark = spark
        self._folder = folder.rstrip("/") if folder else None
        self._tables: dict[str, DataFrame] = dict(tables)
        self._config_small = _config_small

    def without_rows_of(self, *names: str) -> Extracts:
        """The same extracts with the named tables empty, for figures that don't depend on them."""
        tables = self._tables | {name: self.table(name).filter("false") for name in names}
        return Extracts(self.spark, self._folder, self._config_small, **tables)

    @property
    def spark(self) -> SparkSession:
        if self._spark is None:
            self._spark = next(iter(self._tables.values())).sparkSession
        return self._spark

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._folder is None:
                raise KeyError(f"no table {name}")
            df = self.spark.read.parquet(f"{self._folder}/{name}.parquet")
            self._tables[name] = require_columns(df, name)
        return self._tables[name]

    policies = property(lambda self: self.table("policies"))
    waiver_dates = property(lambda self: self.table("waiver_dates"))
    product_mapping = property(lambda self: self.table("product_mapping"))
    basic_premiums = property(lambda self: self.table("basic_premiums"))
    rider_premiums = property(lambda self: self.table("rider_premiums"))
    mortality = property(lambda self: self.table("mortality"))
    assumptions = property(lambda self: self.table("assumptions"))

    def replace(self, **tables: DataFrame) -> "Extracts":
        """A book with some tables replaced (the others still read on first use)."""
        out = Extracts(self._spark, self._folder, self._config_small, **self._tables)
        out._tables.update(tables)
        if "mortality" in tables or "assumptions" in tables:
            out._config_small = None
        return out

    def config_is_small(self) -> bool:
        """Prove once that mortality and assumptions fit a broadcast.

        One tiny aggregate over each configuration table; when a bound is
        exceeded the joins fall back to shuffles (with AQE skew handling).
        """
        if self._config_small is None:
            a = self.assumptions.agg(
                F.count(F.lit(1)).alias("n"),
                F.max(F.size("interest_rate")).alias("r"),
                F.max(F.size("waiver_rider_plan_codes")).alias("c"),
            )
            row = a.first()
            self._config_small = (
                row["n"] <= MAX_CONFIG_MONTHS
                and (row["r"] or 0) <= MAX_LIST_ENTRIES
                and (row["c"] or 0) <= MAX_LIST_ENTRIES
                and self.mortality.count() <= MAX_MORTALITY_ROWS
            )
        return self._config_small

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from the configuration once its size is proven."""
        return F.broadcast(df) if self.config_is_small() else df


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """The seven tables ``{folder}/{name}.parquet``, read on first use."""
    return Extracts(spark, folder)


def _keep(df: DataFrame, *cols: str) -> list[Column]:
    return [F.col(c) for c in cols if c in df.columns]


def conform_waiver_dates(df: DataFrame) -> DataFrame:
    """Waiver dates as dates: ISO text, time part dropped, anything else null."""
    return df.select(
        "policy_number", "extract_month",
        parse_iso_date("Waived_Start_Date").alias("Waived_Start_Date"),
        parse_iso_date("Waived_End_Date").alias("Waived_End_Date"),
        *_keep(df, "loaded_at"),
    )


def conform_basic_premiums(df: DataFrame) -> DataFrame:
    """Basic premium text to a number: a plain decimal after trimming, else null."""
    return df.select(
        "policy_number", "extract_month",
        parse_plain_decimal("ANN_REG_PREM_CCY").alias("ANN_REG_PREM_CCY"),
        *_keep(df, "loaded_at"),
    )


def conform_rider_premiums(df: DataFrame) -> DataFrame:
    """Rider premiums with NaN turned into null."""
    return df.select(
        "policy_number", "extract_month", "Code",
        nan_to_null("CAST(BASIC_PREM_EXTRACT AS DOUBLE)").alias("BASIC_PREM_EXTRACT"),
        *_keep(df, "loaded_at"),
    )


def conform_mortality(df: DataFrame) -> DataFrame:
    """Mortality with typed ages and NaN probabilities turned into null."""
    return df.select(
        F.col("Age").try_cast("double").alias("Age"),
        nan_to_null("CAST(MNSQ_x AS DOUBLE)").alias("MNSQ_x"),
        nan_to_null("CAST(FNSQ_x AS DOUBLE)").alias("FNSQ_x"),
        "extract_month", "sheet_row",
    )
