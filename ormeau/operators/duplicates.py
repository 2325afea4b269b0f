"""Exact duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(df: DataFrame, cols: Sequence[str], count_col: str = "n_copies") -> DataFrame:
    """One row per group of rows equal in ``cols`` (NULL equals NULL) that has
    at least two members, with the group size.  Partial aggregation counts
    copies before the shuffle."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
