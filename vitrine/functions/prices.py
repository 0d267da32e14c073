"""Printed prices and ratings turned into numbers, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(14,2)"


def amount(text: Column) -> Column:
    """First run of digits and commas with at most one dot, commas removed, as decimal(14,2).

    '₹ 12,499.00' gives 12499.00; a trailing '(20%)' is ignored because the
    first run wins.  NULL for NULL, '' or text without digits."""
    run = F.regexp_extract(text, r"([0-9][0-9,]*(?:\.[0-9,]*)?|\.[0-9][0-9,]*)", 1)
    digits = F.replace(run, F.lit(","), F.lit(""))
    return F.when(run != "", digits.try_cast(AMOUNT_TYPE))


def stars(text: Column) -> Column:
    """The number before ' out of 5 stars', as a double."""
    s = F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?) out of 5 stars", 1)
    return F.when(s != "", s.try_cast("double"))


def rating_count(text: Column) -> Column:
    """The integer (commas removed) before ' rating' or ' ratings'."""
    s = F.regexp_extract(text, r"([0-9][0-9,]*) ratings?", 1)
    return F.when(s != "", F.replace(s, F.lit(","), F.lit("")).try_cast("bigint"))
