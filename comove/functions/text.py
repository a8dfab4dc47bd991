"""Strict date and number parsing for raw downloads. Spark's casts alone trim whitespace and accept loose formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comove.functions.numeric import finite

# A decimal number with optional sign and exponent, and a calendar date as yyyy-MM-dd.
DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_strict_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``yyyy-MM-dd`` date."""
    return F.when(_full_match(text, ISO_DATE), text.try_cast("date"))


def strict_number(text: Column) -> Column:
    """Parse a number, returning null unless the entire string is a decimal number that fits in a double."""
    return F.when(_full_match(text, DECIMAL_NUMBER), finite(text.try_cast("double")))


def whole_part(number_text: Column) -> Column:
    """Parse the integer part of a decimal string as a 64-bit integer, returning null on overflow.

    The result is never converted through a double, which would lose precision beyond 2**53.
    """
    magnitude = F.abs(number_text.try_cast("double"))
    return (
        F.when(
            _full_match(number_text, r"[+-]?\d+\.?\d*"),
            F.substring_index(number_text, ".", 1).try_cast("long"),
        )
        .when(magnitude < 1, F.lit(0).cast("long"))
        .when(magnitude < 1e19, number_text.try_cast("decimal(38,18)").try_cast("long"))
    )
