"""Number parsing with an explicit grammar, so results never depend on the
engine's lenient casts (Spark accepts '1d' or '0x1p3' as doubles)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, ASCII digits with at most one '.', at least one
# digit, optional exponent; or inf / infinity in any case.  NaN is rejected.
DECIMAL_PATTERN = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"
)

# Integer text: optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_decimal_text(c: Column) -> Column:
    """True when the (already stripped) text is a number by the decimal grammar."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(c: Column) -> Column:
    """True when the (already stripped) text is an optional sign and ASCII digits."""
    return F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False))


def parse_decimal(c: Column, finite_only: bool = False) -> Column:
    """Double value of stripped text by the decimal grammar, else NULL."""
    value = F.when(is_decimal_text(c), c.try_cast("double"))
    if finite_only:
        value = F.when(F.abs(value) < F.lit(float("inf")), value)
    return value


def parse_integer(c: Column) -> Column:
    """64-bit value of stripped integer text; NULL if malformed or out of range."""
    return F.when(is_integer_text(c), c.try_cast("bigint"))
