"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ormeau.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns a, b); a component is named by its smallest id.

    Alternates large-star and small-star steps, which attach each node to the
    smallest neighbour it sees, until nothing changes.  The number of rounds
    grows with the logarithm of the longest path; each round's links are
    written to the shared work folder.
    """
    def attached(edges: DataFrame, end: str, lowest: DataFrame) -> DataFrame:
        """Edges with the smallest neighbour of their ``end`` beside them."""
        # Merged, as a copy of all nodes would otherwise pass through the driver in every round.
        return edges.join(lowest.hint("merge"), F.col(end) == F.col("node"), "left")

    def lowest_parents(edges: DataFrame) -> DataFrame:
        return edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("lowest"))

    edges = stored(
        links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("child > parent").distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("child").alias("id"), F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct())
        state = seen
        # Large star: a parent's children move to the parent's smallest neighbour.
        moved = attached(edges, "parent", lowest_parents(edges)).select("child", F.coalesce("lowest", "parent").alias("parent"))
        moved = stored(moved.distinct(), "links")
        # Small star: a child's parents, and the child, move to the smallest of them.
        both = attached(moved, "child", lowest_parents(moved))
        edges = stored(
            both.select("child", F.col("lowest").alias("parent"))
            .union(both.where("parent > lowest").select("parent", "lowest")).distinct(), "links")
