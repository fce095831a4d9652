"""Numeric cleaners: currency amounts, whole numbers, digit runs, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsight.functions.text import WHITESPACE_CLASS, col_of, let, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Currency symbols and separators deleted from amounts (rupee, backtick,
# dollar, pound, euro, comma), then the rupee abbreviations.
CURRENCY_CHARACTERS = "₹`$£€,"
CURRENCY_WORDS = ["Rs.", "INR"]

_LONG_MAX = 9.223372036854775807e18


def round2(c: Column) -> Column:
    return F.round(c, 2)


def _finite(v: Column) -> Column:
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None)).otherwise(v)


def amount_text(c: Column | str) -> Column:
    """The amount text with currency symbols, separators and blanks removed."""
    t = F.regexp_replace(col_of(c), rf"(?U)[{CURRENCY_CHARACTERS}]|{WHITESPACE_CLASS}", "")
    return F.regexp_replace(t, "|".join(w.replace(".", r"\.") for w in CURRENCY_WORDS), "")


def clean_amount(c: Column | str) -> Column:
    """Currency text to a number in INR rounded to 2 decimals; null if unreadable."""
    value = let(amount_text(c), lambda t: F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double")))
    return let(value, lambda v: round2(_finite(v)))


def clean_int(c: Column | str) -> Column:
    """Whole number truncated toward zero; null for text that is not a number."""
    def parse(t: Column) -> Column:
        as_double = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
        from_double = let(as_double, lambda d: F.when(
            ~F.isnan(d) & (d >= -_LONG_MAX) & (d < _LONG_MAX), d.try_cast("long")
        ))
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long")).otherwise(from_double)

    return let(strip_ws(F.regexp_replace(col_of(c), ",", "")), parse)


def digits_to_int(c: Column | str) -> Column:
    """All decimal digits of the text joined into one number; 0 without any."""
    digits = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def mean_of_cents(cents_sum: Column, count: Column, places: int = 2) -> Column:
    """Mean of money values summed as integer cents, rounded; null on zero count.

    Summing exact cents keeps the mean independent of partition order.
    """
    return F.round(F.try_divide(cents_sum, count) / 100.0, places)


def cents(c: Column) -> Column:
    return F.round(c * 100).cast("long")
