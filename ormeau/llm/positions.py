"""Numbering rows in a total order without gathering them."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ormeau.sources.sinks import stored



def numbered(rows: DataFrame, order: list[Column], column: str) -> DataFrame:
    """``rows`` with their position in ``order``, from 0, in ``column``.

    Ranges of rows are sorted side by side; a row's position is its place in
    its range plus the sizes of the ranges before it.  The driver sees one
    number per range.  ``rows`` is read twice.
    """
    # monotonically_increasing_id() holds the range's number above 33 bits with the place in it.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias(column))
    placed = stored(placed, "numbered")
    part = F.shiftright(column, 33).cast("int")
    sizes = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    parts = sorted(sizes)
    before = dict(zip(parts, accumulate((sizes[p] for p in parts), initial=0)))
    ranges = rows.sparkSession.createDataFrame(list(before.items()), "_part int, _before long")
    within = F.col(column).bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(ranges, part == F.col("_part")).select(
        *rows.columns, (F.col("_before") + within).alias(column))
