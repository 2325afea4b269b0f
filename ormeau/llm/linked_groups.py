"""Groups of similar items found through shared buckets.

Items that fall into the same bucket may be similar; an exact comparison says
which pairs are.  Emitting every pair of a bucket would square the size
of a large group of copies, so members are first compared with one pivot per
bucket.  Only buckets whose members then still belong to different groups are
looked at again, and only pairs across groups are compared there.  Every pair
that shares a bucket is so either compared or already known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ormeau.operators.components import connected_components
from ormeau.sources.sinks import stored


def linked_groups(members: DataFrame, traits: DataFrame, details_of: Callable[[DataFrame], DataFrame],
                  similar: Callable[[Column, Column], Column], may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """(id, component) of all ids that are linked to another one.

    ``members`` has bucket and id.  ``traits`` has, once per id, ``buckets``
    (all buckets of the id) and ``trait``; ``may_link`` takes two traits and is
    false only for pairs that can't be similar.  ``details_of`` gets the ids
    that share a bucket with another one and returns (id, detail) for each;
    ``similar`` takes two details and decides.
    """
    buckets = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("last > pivot")
    shared = stored(members.join(stored(buckets.select("bucket", "pivot"), "buckets"), "bucket"), "members")
    details = stored(details_of(stored(shared.select("id").distinct(), "ids")), "details")

    def verified(pairs: DataFrame) -> DataFrame:
        both = (
            stored(pairs, "pairs")
            .join(details.select(F.col("id").alias("a"), F.col("detail").alias("of_a")), "a")
            .join(details.select(F.col("id").alias("b"), F.col("detail").alias("of_b")), "b"))
        return stored(both.where(similar(F.col("of_a"), F.col("of_b"))).select("a", "b"), "verified")

    links = verified(shared.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    groups = stored(connected_components(links), "groups")

    named = shared.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    named = stored(named, "members")
    split = named.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("other > main")
    open_members = named.join(stored(split.select("bucket", "main"), "buckets"), "bucket").join(traits, "id")
    open_members = stored(open_members, "members")
    one, two = open_members.where("component > main").alias("one"), open_members.alias("two")
    # Across groups, a pair is taken with its higher group on the left, and in its first common bucket.
    across = one.join(two, (
        (F.col("one.bucket") == F.col("two.bucket"))
        & (F.col("one.component") > F.col("two.component"))
        & may_link(F.col("one.trait"), F.col("two.trait"))
        & (F.array_min(F.array_intersect("one.buckets", "two.buckets")) == F.col("one.bucket"))))
    more = verified(across.select(F.col("one.id").alias("a"), F.col("two.id").alias("b")))
    return connected_components(links.union(more))
