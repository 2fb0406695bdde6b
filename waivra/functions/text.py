"""Text cleaning expressions shared by valuation, checks and reports.

Each ``*_sql`` function takes the SQL text of a column (a name or any
expression) and returns SQL text; the plain-named functions return Columns.
"""

from __future__ import annotations

from pyspark.sql import Column

from .sql import expr, in_list, lit

# Leading or trailing white space of any kind (tabs, newlines, Unicode spaces),
# as Python's str.strip removes it; Spark's trim removes only blanks.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Currency aliases: each spelling, after cleaning, maps to its ISO code.
IDR_ALIASES = ("IDR", "RP", "RUPIAH", "R")
USD_ALIASES = ("USD", "US$", "US", "U", "DOLLAR")
VALID_CURRENCIES = ("IDR", "USD")

# Sex spellings accepted by strict valuation (English and Indonesian).
MALE_SPELLINGS = ("M", "MALE", "L", "LAKI-LAKI", "LAKILAKI")
FEMALE_SPELLINGS = ("F", "FEMALE", "P", "PEREMPUAN", "WANITA")

# Columns strict valuation may read the insured's sex from, in order of preference.
SEX_COLUMNS = ("Sex", "SEX", "Insured_Sex", "INSURED_SEX", "Gender", "GENDER")

# Dimension label used when a policy has no usable product mapping.
UNMAPPED = "UNMAPPED"


def strip_ws_sql(c: str) -> str:
    """Remove leading and trailing white space, tabs and newlines included."""
    return f"regexp_replace({c}, {lit(EDGE_SPACE)}, '')"


def clean_currency_text_sql(c: str) -> str:
    """Strip, upper-case and drop inner blanks; null stays null."""
    return f"replace(upper({strip_ws_sql(c)}), ' ', '')"


def normalize_currency_sql(c: str) -> str:
    """Map a raw currency text to IDR or USD through its aliases.

    Null becomes the empty string; an unknown currency passes through cleaned.
    """
    cleaned = clean_currency_text_sql(c)
    return (f"CASE WHEN {c} IS NULL THEN '' "
            f"WHEN {cleaned} IN {in_list(IDR_ALIASES)} THEN 'IDR' "
            f"WHEN {cleaned} IN {in_list(USD_ALIASES)} THEN 'USD' "
            f"ELSE {cleaned} END")


def strict_sex_table_sql(c: str) -> str:
    """'male', 'female' or null (rejected) for a raw sex value."""
    s = f"upper({strip_ws_sql(c)})"
    return (f"CASE WHEN {s} IN {in_list(MALE_SPELLINGS)} THEN 'male' "
            f"WHEN {s} IN {in_list(FEMALE_SPELLINGS)} THEN 'female' END")


def lenient_sex_table_sql(c: str) -> str:
    """Lenient valuation reads the male table only for exactly 'M'."""
    return f"CASE WHEN {c} = 'M' THEN 'male' ELSE 'female' END"


def clean_dimension_sql(c: str) -> str:
    """Trim a product dimension; null or blank becomes UNMAPPED."""
    t = strip_ws_sql(c)
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN {lit(UNMAPPED)} ELSE {t} END"


def strip_ws(c: str) -> Column:
    return expr(strip_ws_sql(c))


def normalize_currency(c: str) -> Column:
    return expr(normalize_currency_sql(c))


def strict_sex_table(c: str) -> Column:
    return expr(strict_sex_table_sql(c))


def lenient_sex_table(c: str) -> Column:
    return expr(lenient_sex_table_sql(c))


def clean_dimension(c: str) -> Column:
    return expr(clean_dimension_sql(c))


def sex_column(columns: list[str]) -> str | None:
    """The first column of SEX_COLUMNS present in ``columns``."""
    for name in SEX_COLUMNS:
        if name in columns:
            return name
    return None
