"""Company tax id (CNPJ) expressions: normalisation modes and check digits.

A tax id is 14 digits; the last two are mod-11 check digits. Input arrives
bare, formatted (``NN.NNN.NNN/NNNN-NN``), padded with spaces, or with
leading zeros lost, so every mode starts from the digits alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_ID_LENGTH = 14

# Check-digit weights: the 13th digit weighs the first 12 digits, the 14th
# digit weighs the first 13.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits(c: Column) -> Column:
    """Only the ASCII digits of the value, blank as NULL."""
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit(""))


def truncate_tax_id(c: Column) -> Column:
    """First 14 digits, left-padded with zeros; NULL without digits."""
    d = digits(c)
    return F.lpad(F.substring(d, 1, TAX_ID_LENGTH), TAX_ID_LENGTH, "0")


def pad_tax_id(c: Column) -> Column:
    """Left-padded with zeros to 14 and never cut; NULL without digits.

    ``lpad`` also cuts longer input, so long ids are passed through untouched.
    """
    d = digits(c)
    return F.when(F.length(d) >= TAX_ID_LENGTH, d).otherwise(F.lpad(d, TAX_ID_LENGTH, "0"))


def strict_tax_id(c: Column) -> Column:
    """NULL with fewer than 14 digits, else the first 14."""
    d = digits(c)
    return F.when(F.length(d) >= TAX_ID_LENGTH, F.substring(d, 1, TAX_ID_LENGTH))


def _weighted_sum(digit_values: Column, weights: tuple[int, ...]) -> Column:
    padded = list(weights) + [0] * (TAX_ID_LENGTH - len(weights))
    products = F.zip_with(digit_values, F.array(*[F.lit(w) for w in padded]), lambda d, w: d * w)
    return F.aggregate(products, F.lit(0), lambda acc, x: acc + x)


def _check_digit(s: Column) -> Column:
    # 0 when s % 11 < 2, else 11 - s % 11; both cases equal s * 10 % 11 % 10.
    return (s * 10) % 11 % 10


def is_valid_tax_id(c: Column) -> Column:
    """True for exactly 14 digits whose two check digits hold; never NULL.

    Repeated digits are not rejected, so fourteen zeros are valid. The id is
    referenced only a few times: optimiser rewrites may inline the id's own
    expression into every reference, and a digit-by-digit sum would then
    repeat it per digit.
    """
    well_formed = F.coalesce(c.rlike(r"^[0-9]{14}$"), F.lit(False))
    values = F.transform(F.split(c, ""), lambda ch: F.ascii(ch) - F.lit(48))
    checks = (_check_digit(_weighted_sum(values, FIRST_CHECK_WEIGHTS)) == F.element_at(values, 13)) & (
        _check_digit(_weighted_sum(values, SECOND_CHECK_WEIGHTS)) == F.element_at(values, 14)
    )
    return F.when(well_formed, checks).otherwise(F.lit(False))
