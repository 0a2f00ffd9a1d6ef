"""Parsing and rendering of scalar values, kept JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional sign followed by ASCII digits only; no spaces, no decimal point.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written as exactly eight digits, yyyyMMdd.
DATE_DIGITS_PATTERN = r"^[0-9]{8}\z"


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or NULL when it is not an optional sign and ASCII digits
    or does not fit in 64 bits. ``try_cast`` alone would also accept surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def compact_date(text: Column) -> Column:
    """``text`` read as a yyyyMMdd calendar date, NULL when it is not a valid one."""
    return F.when(text.rlike(DATE_DIGITS_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def double_text(value: Column, missing: str = "NA") -> Column:
    """A double in Java's text form (``212.5``, ``8.5E-4``), or ``missing`` for NULL."""
    return F.coalesce(value.cast("string"), F.lit(missing))


def ratio(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count)
