"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from waivra.functions import actuarial as A
from waivra.functions.parse import bad_iso_date, parse_iso_date, parse_plain_decimal
from waivra.functions.text import clean_dimension, normalize_currency, strict_sex_table


def test_plain_decimal(spark):
    vals = ["450000", "450000.0", " 450000 ", "1,250,000", "n/a", "", None, "\t12.5\n", "1e5", "-3"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal("t")).collect()]
    assert got == [450000.0, 450000.0, 450000.0, None, None, None, None, 12.5, None, -3.0]


def test_iso_date(spark):
    vals = ["2024-01-31", "2024-01-31 00:00:00", "n/a", "", None, "2024-02-30", "31/01/2024"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    rows = df.select(parse_iso_date("t").cast("string"), bad_iso_date("t")).collect()
    assert [r[0] for r in rows] == ["2024-01-31", "2024-01-31", None, None, None, None, None]
    assert [r[1] for r in rows] == [False, False, True, True, False, True, True]


def test_normalize_currency(spark):
    vals = ["IDR", " idr", "IDR\t", "Rp", "RUPIAH", "R", "US$", "usd ", "U S D", "DOLLAR", "EUR", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(normalize_currency("t")).collect()]
    assert got == ["IDR", "IDR", "IDR", "IDR", "IDR", "IDR", "USD", "USD", "USD", "USD", "EUR", ""]


def test_strict_sex_and_dimension(spark):
    df = spark.createDataFrame([(" m ",), ("LAKI-LAKI",), ("Wanita",), ("?",), (None,)], "t string")
    assert [r[0] for r in df.select(strict_sex_table("t")).collect()] == ["male", "male", "female", None, None]
    d = spark.createDataFrame([("  ",), (None,), (" Arunika Life\t",)], "t string")
    assert [r[0] for r in d.select(clean_dimension("t")).collect()] == ["UNMAPPED", "UNMAPPED", "Arunika Life"]


def test_term_rounding_half_even(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (3.5,), (0.2,), (None,), (-0.4,)], "r double")
    got = [r[0] for r in df.select(A.remaining_term("r")).collect()]
    assert got == [1, 2, 4, 1, None, 1]


def test_annuity_constant_q_closed_form(spark):
    """With constant q and r = (1-q)/(1+i): factor = (1 - r^n) / (1 - r)."""
    q, i = 0.02, 0.05
    df = spark.createDataFrame([(40.0, n) for n in (1, 5, 12, 30)], "x double, n int")
    df = df.withColumn("qmap", F.create_map(*[e for a in range(0, 120) for e in (F.lit(a), F.lit(q))]))
    got = [r[0] for r in df.select(A.annuity_factor("x", "n", str(i), "qmap")).collect()]
    r = (1 - q) / (1 + i)
    for n, g in zip((1, 5, 12, 30), got):
        assert math.isclose(g, (1 - r ** n) / (1 - r), rel_tol=1e-12)
        assert 1 <= g <= n


def test_annuity_half_age_rounds_to_even(spark):
    """Ages 40.5, 41.5, 42.5 look up 40, 42, 42."""
    df = spark.createDataFrame([(40.5, 4)], "x double, n int").withColumn(
        "qmap", F.create_map(F.lit(40), F.lit(0.1), F.lit(41), F.lit(0.5), F.lit(42), F.lit(0.2)))
    got = df.select(A.annuity_factor("x", "n", "0.0D", "qmap")).first()[0]
    assert math.isclose(got, 1 + 0.9 + 0.9 * 0.8 + 0.9 * 0.8 * 0.8, rel_tol=1e-12)


def test_annuity_zero_term_and_fallback_q(spark):
    df = spark.createDataFrame([(40.0, 0), (40.0, 2), (90.0, 2)], "x double, n int").withColumn(
        "qmap", F.create_map(F.lit(40), F.lit(None).cast("double")))
    got = [r[0] for r in df.select(A.annuity_factor("x", "n", "0.0D", "qmap")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], 1.99, rel_tol=1e-12)
    assert math.isclose(got[2], 1.99, rel_tol=1e-12)
    strict = df.select(A.annuity_factor("x", "n", "0.0D", "qmap", strict=True)).collect()
    assert strict[1][0] is None
    bad = df.select(A.visits_bad_q("x", "n", "qmap")).collect()
    assert [r[0] for r in bad] == [False, True, False]
