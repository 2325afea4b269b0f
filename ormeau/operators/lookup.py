"""Joins against small lookup relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_once(df: DataFrame, lookup: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left-join ``cols`` of ``lookup`` by ``on``; repeated identical lookup
    rows attach once.  No strategy is forced: adaptive execution picks a
    broadcast from the measured size of the de-duplicated lookup."""
    return df.join(lookup.select(*on, *cols).distinct(), list(on), "left")


def with_total(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Add the column sum of ``measure`` over all rows as ``out``.

    The total is a scalar subquery: computed once by a global aggregate and
    used as a constant, with no join.
    """
    return df.withColumn(out, df.agg(F.sum(measure)).scalar())


def attach_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str, n_rows: str, max_heavy: int = 256,
                  parts: int = 32) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key`` and in ``n_rows`` how many rows that one meets.

    One key may hold a large share of all rows.  Keys with more than one in
    ``max_heavy`` of them are therefore joined in ``parts`` parts, dealt by the
    column ``by``.  There are fewer than ``max_heavy`` such keys, which bounds what is broadcast.
    """
    heavy = F.col(n_rows) * max_heavy > lookup.agg(F.sum(n_rows)).scalar()
    names = F.broadcast(lookup.where(heavy).select(key, F.lit(parts).alias("_parts")))
    dealt = rows.join(names, key, "left").withColumn("_part", F.pmod(F.hash(by), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    last = F.when(heavy, parts - 1).otherwise(0)
    return dealt.join(lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), last))), [key, "_part"]).drop("_part")
