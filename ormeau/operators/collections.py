"""Per-key sorted sets of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_values(df: DataFrame, key: str | list[str], value: str, out: str) -> DataFrame:
    """One row per key with its distinct values sorted by code point.

    De-duplication is a separate (key, value) aggregate, so a key with many
    rows is spread over tasks by value before its distinct values meet.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pairs = df.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(out))


def sorted_values_ignore_case(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per key with its distinct values ordered by lower-cased value,
    then by the value itself.  Grouping and de-duplication stay exact."""
    pairs = df.select(key, value).distinct()
    ordered = F.array_sort(F.collect_list(F.struct(F.lower(F.col(value)).alias("k"), F.col(value).alias("v"))))
    return pairs.groupBy(key).agg(F.transform(ordered, lambda x: x["v"]).alias(out))


def value_catalog(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """Distinct non-blank ``value`` per non-blank ``key``, ordered ignoring
    case; rows ordered ignoring case too.  Groups stay case-sensitive."""
    usable = df.where((F.col(key) != "") & (F.col(value) != ""))
    return sorted_values_ignore_case(usable, key, value, out).orderBy(F.lower(key), key)
