"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsbook.functions.numbers import parse_money, parse_published_amount, parse_whole
from claimsbook.functions.periods import archive_quarter, archive_year, date_text_period
from claimsbook.functions.report import money_text, tax_id_text
from claimsbook.functions.tax_id import is_valid_tax_id, pad_tax_id, strict_tax_id, truncate_tax_id
from claimsbook.functions.text import clean_reg_id, clean_text, strip_ws


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _check_digits(base12: str) -> str:
    """Reference check digits computed in plain Python for generated ids."""
    def digit(s, weights):
        total = sum(int(c) * w for c, w in zip(s, weights))
        r = total % 11
        return "0" if r < 2 else str(11 - r)

    d13 = digit(base12, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    d14 = digit(base12 + d13, (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    return base12 + d13 + d14


def test_tax_id_modes(spark):
    vals = ["1000136", "112223330001819", "", "n/a", None, "11.222.333/0001-81", " 00000001000136 "]
    assert _one(spark, vals, truncate_tax_id) == [
        "00000001000136", "11222333000181", None, None, None, "11222333000181", "00000001000136"
    ]
    assert _one(spark, vals, pad_tax_id) == [
        "00000001000136", "112223330001819", None, None, None, "11222333000181", "00000001000136"
    ]
    assert _one(spark, vals, strict_tax_id) == [None, "11222333000181", None, None, None, "11222333000181", "00000001000136"]


def test_check_digits_known_values(spark):
    valid = ["11222333000181", "00000001000136", "00000000000000"]
    invalid = ["11222333000182", "11111111111111", "1122233300018", "112223330001810", None, "1122233300018a"]
    assert _one(spark, valid + invalid, is_valid_tax_id) == [True] * 3 + [False] * 6


def test_check_digits_generated(spark):
    import random

    rnd = random.Random(7)
    ids = [_check_digits("".join(rnd.choice("0123456789") for _ in range(12))) for _ in range(300)]
    broken = [i[:13] + str((int(i[13]) + 1) % 10) for i in ids]
    out = _one(spark, ids + broken, is_valid_tax_id)
    assert out == [True] * 300 + [False] * 300


def test_parse_amounts(spark):
    vals = ["12,5", "12.5", "1.234,56", "abc", "", None, " -3,456 ", "NaN", "1e5", "0,005", "#VALOR!", "-", "7."]
    money = _one(spark, vals, parse_money)
    assert money == [
        Decimal("12.50"), Decimal("12.50"), None, None, None, None, Decimal("-3.46"), None, None,
        Decimal("0.01"), None, None, Decimal("7.00"),
    ]
    whole = _one(spark, ["3.9", "-3.9", "1.0", "abc"], parse_whole)
    assert whole == [3, -3, 1, None]
    assert _one(spark, ["abc", None], lambda c: parse_money(c, 0)) == [Decimal("0.00"), Decimal("0.00")]


def test_published_amount(spark):
    assert _one(spark, ["10.5", "10,5", "10.555", " 7 ", "x"], parse_published_amount) == [
        Decimal("10.50"), None, None, Decimal("7.00"), None
    ]


def test_date_text_period(spark):
    vals = ["2025-04-01", "2025-13-01", "1999-01-01", "01/04/2025", None, "", " 2024-07-15 ", "2024-0-1", "2024-02"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    y, q = date_text_period(F.col("v"))
    got = [tuple(r) for r in df.select(y, q).collect()]
    assert got == [(2025, 2), (2025, 4), (0, 0), (0, 0), (0, 0), (0, 0), (2024, 3), (2024, 4), (0, 0)]


def test_archive_names(spark):
    vals = ["2024/3t2024.ZIP", "5T2024.zip", "2024_3T.zip", "x/1T1999.zip", "2024/2024_3T_reenvio.zip", "a/b/4T2100.zip"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [tuple(r) for r in df.select(archive_year(F.col("v")), archive_quarter(F.col("v"))).collect()]
    assert got == [(2024, 3), (None, None), (None, None), (None, None), (None, None), (2100, 4)]


def test_text_cleaning(spark):
    # Whitespace of several kinds, made up for the test.
    vals = ["  a b ", "\tx ", "   ", None, " y\n"]
    assert _one(spark, vals, strip_ws) == ["a b", "x", "", None, "y"]
    # Cutting happens after trimming, so an inner space may end the cut value.
    assert _one(spark, vals, lambda c: clean_text(c, 2)) == ["a ", "x", None, None, "y"]
    assert _one(spark, [' "931422" ', "93 14", '""', None], clean_reg_id) == ["931422", "9314", None, None]


def test_report_text(spark):
    assert _one(spark, ["11222333000181", "1234", None], tax_id_text) == ["11.222.333/0001-81", "1234", ""]
    df = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("-5.00"),), (None,), (Decimal("0.00"),)], "v decimal(38,2)")
    got = [r[0] for r in df.select(money_text(F.col("v"))).collect()]
    assert got == ["R$ 1.234.567,50", "-R$ 5,00", "-", "R$ 0,00"]


@pytest.mark.parametrize("text", ["0,004999", "2,675", "-2,675"])
def test_half_up_rounding(spark, text):
    expected = Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert _one(spark, [text], parse_money) == [expected]
