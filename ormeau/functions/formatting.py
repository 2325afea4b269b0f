"""Rendering values into report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with '.0'
    appended to whole numbers (45 gives '45.0').

    Whole values below 1e16 are printed as plain digits; other finite values
    use Spark's shortest round-trip rendering.
    """
    whole = (F.abs(c) < F.lit(1e16)) & (c == F.floor(c))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        whole, F.concat(c.cast("decimal(17,0)").cast("string"), F.lit(".0"))
    ).when(c == F.lit(float("inf")), F.lit("inf")).when(
        c == F.lit(float("-inf")), F.lit("-inf")
    ).otherwise(c.cast("string"))
