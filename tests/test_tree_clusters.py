"""Tree clusters against a comparison of all pairs.  All trees are made up for the tests."""

from __future__ import annotations

import math
import random

from ormeau.plans.tree_clusters import EARTH_RADIUS, contagion_clusters

METRE = 180 / math.pi / EARTH_RADIUS  # degrees of latitude


def lines(spark, trees):
    """Lines after a header, of trees given as (genus, position)."""
    rows = [(i + 2, "f", i + 2, ";".join([str(position), f"id{i}", *[""] * 9, genus, ""])) for i, (genus, position) in enumerate(trees)]
    return spark.createDataFrame([(1, "f", 1, "header"), *rows], "line_id long, file_name string, line_no long, line string")


def clusters(spark, trees, **options):
    found = contagion_clusters(lines(spark, trees), **options).collect()
    return {r["line_id"] - 2: (r["cluster_id"] - 2, r["n_trees"]) for r in found}


def at(lat, lon):
    return f"{lat!r}, {lon!r}"


def distance(p, q):
    (a, b), (c, d) = ([math.radians(v) for v in map(float, s.split(","))] for s in (p, q))
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))


def test_clusters_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    trees = []
    # Around Paris, across the date line, and at a pole, so sparse that clusters of all sizes form.
    for lat, lon, width in ((48.85, 2.35, 1 / math.cos(math.radians(48.85))), (-17.0, 180.0, 1.05), (89.9999, 0.0, 400_000)):
        for _ in range(350):
            x = lon + rnd.uniform(0, 900) * METRE * width
            trees.append((rnd.choice("ABB"), at(min(90.0, lat + rnd.uniform(-450, 450) * METRE), (x + 180) % 360 - 180)))
    group = list(range(len(trees)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (genus, p) in enumerate(trees):
        for j in range(i):
            if trees[j][0] == genus and distance(p, trees[j][1]) <= 50:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    names = [root(i) for i in range(len(trees))]
    assert clusters(spark, trees) == {i: (names[i], names.count(names[i])) for i in range(len(trees))}


def test_only_the_closest_trees_of_two_dense_stands_link_them(spark):
    rnd = random.Random(4)
    west = [("A", at(48.0, 2.0 - rnd.uniform(0.5, 8) * METRE * 1.4944)) for _ in range(300)]
    east = [("A", at(48.0, 2.0 + (49.9 + rnd.uniform(0.2, 8)) * METRE * 1.4944)) for _ in range(300)]
    assert len({c for c, _ in clusters(spark, west + east).values()}) == 2
    bridge = [("A", at(48.0, 2.0)), ("A", at(48.0, 2.0 + 49.9 * METRE * 1.4944))]
    assert set(clusters(spark, west + east + bridge).values()) == {(0, 602)}


def test_a_hundred_thousand_trees_at_one_spot(spark):
    ids = spark.range(2, 100_002)
    spot = ids.selectExpr("id AS line_id", "'f' AS file_name", "id AS line_no",
                          "concat('48.85, 2.', 35000000 + id % 1000, ';', id, ';;;;;;;;;;A;') AS line")
    found = contagion_clusters(spot)
    assert found.distinct().count() == 100_000
    assert found.select("cluster_id", "n_trees").distinct().collect() == [(2, 100_000)]


def test_lines_without_a_position_or_genus_are_left_out_and_copies_count_once(spark):
    trees = [("A", "1,2"), ("", "1,2"), ("A", "1"), ("A", "1,2,3"), ("A", "91,2"), ("A", "1,181"), ("A", "n/a, 2"), ("a", "1,2"), ("A", " 1.0 ,2 ")]
    rows = lines(spark, trees)
    copy = rows.where("line_id = 2").selectExpr("50L AS line_id", "file_name", "50L AS line_no", "line")
    found = sorted(tuple(r) for r in contagion_clusters(rows.union(copy)).collect())
    assert found == [(2, "A", 2, 2), (9, "a", 9, 1), (10, "A", 2, 2), (50, "A", 2, 2)]
    assert contagion_clusters(rows.where("line_id = 1")).count() == 0


def test_no_copy_of_the_trees_passes_through_the_driver(spark):
    plan = contagion_clusters(lines(spark, [("A", at(48.8, 2.3)), ("A", at(48.8, 2.3001))]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
