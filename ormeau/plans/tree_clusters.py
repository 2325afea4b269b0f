"""Groups of same-genus trees that stand close enough for a disease to cross.

Positions become points in space, in metres from the centre of the earth, so
neither the date line nor the poles need care.  Space is cut into cubes small
enough that any two trees of a cube are linked.  What remains is which cubes
are linked: first one spot per small part of each cube is compared, and only
for cubes that this leaves apart are all spots near the limit looked at.  A
dense stand of trees therefore costs no more than its cubes.

Both sides of the joins grow with the trees, so they are merged: files much smaller
than their rows would otherwise be taken for small tables and sent through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.functions.numbers import parse_decimal
from ormeau.functions.strings import field, split_fields, strip_ws
from ormeau.operators.components import connected_components
from ormeau.plans import duckdb_sql
from ormeau.plans.trees import GENUS, GPS, data_lines
from ormeau.sources.sinks import stored
from ormeau.sources.tables import read_table

EARTH_RADIUS = 6_371_000.0
REACH = 50.0
PARTS = 8  # small parts along each edge of a cube

AXES = ("x", "y", "z")


def located_trees(tree_lines: DataFrame) -> DataFrame:
    """line_id, line, genus and the point (x, y, z) of each line that names a genus and a valid position."""
    fields = split_fields(F.col("line"))
    degrees = F.split(F.get(fields, F.lit(GPS)), ",", -1)
    read = data_lines(tree_lines).select(
        "line_id", "line", field(fields, GENUS).alias("genus"), F.size(degrees).alias("n"),
        parse_decimal(strip_ws(F.get(degrees, F.lit(0)))).alias("lat"), parse_decimal(strip_ws(F.get(degrees, F.lit(1)))).alias("lon"))
    read = read.where("genus != '' AND n = 2 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    lat, lon = F.radians("lat"), F.radians("lon")
    return read.select(
        "line_id", "line", "genus", (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"))


def _distance(a: Column, b: Column) -> Column:
    """The straight line between two points."""
    return F.sqrt(sum(((a[c] - b[c]) * (a[c] - b[c]) for c in AXES), F.lit(0.0)))


def _neighbours(edge: float, reach: float) -> Column:
    """The cubes after a cube (ix, iy, iz) that hold ground within its reach."""
    far = math.ceil(reach / edge)
    steps = range(-far, far + 1)
    offsets = [(i, j, k) for i in steps for j in steps for k in steps if (i, j, k) > (0, 0, 0)]
    cubes = F.array(*[F.struct(*[(F.col(f"i{c}") + d).alias(f"i{c}") for c, d in zip(AXES, offset)]) for offset in offsets])
    centre = {c: lambda cube, c=c: (cube[f"i{c}"] + 0.5) * edge for c in AXES}
    height = lambda cube: F.sqrt(sum((centre[c](cube) * centre[c](cube) for c in AXES), F.lit(0.0))) - EARTH_RADIUS
    return F.filter(cubes, lambda cube: F.abs(height(cube)) <= edge)


def linked_cubes(trees: DataFrame, reach: float) -> tuple[DataFrame, DataFrame]:
    """``trees`` (line_id, cube) and (id, component) of all cubes that are linked to another one.

    A cube is named by its smallest line_id.
    """
    chord = 2 * EARTH_RADIUS * math.sin(reach / (2 * EARTH_RADIUS))
    edge = 0.999 * chord / math.sqrt(3)
    part_width = edge / PARTS * math.sqrt(3)  # from corner to corner
    indexes = [F.floor(F.col(c) / edge).alias(f"i{c}") for c in AXES]
    part = sum((F.floor((F.col(c) / edge - F.floor(F.col(c) / edge)) * PARTS) * PARTS**k for k, c in enumerate(AXES)), F.lit(0))
    placed = stored(trees.select("line_id", "genus", *AXES, *indexes, part.alias("part")), "trees")

    place = ["genus", *[f"i{c}" for c in AXES]]
    parts = placed.groupBy(*place, "part").agg(
        F.min("line_id").alias("first"), F.min_by(F.struct(*AXES), F.struct(*AXES)).alias("spot"))
    # A cube has a bounded number of parts, so its list of spots stays short.
    cubes = stored(parts.groupBy(*place).agg(
        F.min("first").alias("cube"), F.collect_list(F.struct("part", "spot")).alias("spots")), "cubes")
    pairs = cubes.select("genus", "cube", "spots", F.explode(_neighbours(edge, chord)).alias("next")).select(
        "genus", "next.*", F.col("cube").alias("a"), F.col("spots").alias("of_a")).join(
            cubes.withColumnsRenamed({"cube": "b", "spots": "of_b"}).hint("merge"), place)
    near = lambda limit: F.flatten(F.transform("of_a", lambda s: F.transform(
        F.filter("of_b", lambda t: _distance(s["spot"], t["spot"]) <= limit),
        lambda t: F.struct(s["part"].alias("part_a"), t["part"].alias("part_b"), _distance(s["spot"], t["spot"]).alias("distance")))))
    pairs = stored(pairs.select("a", "b", near(chord + 2 * part_width).alias("parts")).select(
        "a", "b", "parts", F.exists("parts", lambda p: p["distance"] <= chord).alias("linked")), "cube-pairs")
    sure = pairs.where("linked").select("a", "b")

    # Cubes still apart may have trees within reach of each other beside the spots compared so far.
    open_pairs = pairs.where("NOT linked AND size(parts) > 0").select("a", "b", F.explode("parts").alias("p"))
    groups = stored(connected_components(sure), "groups")
    for end in "ab":
        own = groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
        open_pairs = open_pairs.join(own.hint("merge"), end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    open_pairs = open_pairs.where("group_a != group_b").select("a", "b", "p.part_a", "p.part_b")
    named = stored(placed.join(cubes.select(*place, "cube").hint("merge"), place).select("line_id", "cube", "part", *AXES), "trees")
    spots = named.select("cube", "part", F.struct(*AXES).alias("spot")).distinct()
    for end in "ab":
        own = spots.withColumnsRenamed({"cube": end, "part": f"part_{end}", "spot": f"spot_{end}"})
        open_pairs = open_pairs.join(own.hint("merge"), [end, f"part_{end}"])
    found = open_pairs.where(_distance(F.col("spot_a"), F.col("spot_b")) <= chord).select("a", "b").distinct()
    return named.select("line_id", "cube"), connected_components(sure.union(found))


def contagion_clusters(tree_lines: DataFrame, reach: float = REACH) -> DataFrame:
    """Each located tree line with its cluster: line_id, genus, cluster_id, n_trees.

    Lines of one genus within ``reach`` metres of each other are linked, and a cluster
    is all that links connect, named by its smallest line_id.  ``n_trees`` counts
    verbatim copies of a line once.  Lines without a genus or a valid position are left out.
    """
    trees = located_trees(tree_lines)
    placed, groups = linked_cubes(trees, reach)
    members = placed.join(groups.hint("merge"), F.col("cube") == F.col("id"), "left").select(
        "line_id", F.coalesce("component", "cube").alias("cluster_id"))
    members = stored(trees.select("line_id", "genus", "line").join(members.hint("merge"), "line_id"), "members")
    sizes = members.groupBy("cluster_id").agg(F.count_distinct("line").alias("n_trees"))
    return members.join(sizes.hint("merge"), "cluster_id").select("line_id", "genus", "cluster_id", "n_trees")


def genus_contagion_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contagion_clusters(read_table(spark, data_dir, "tree_lines"))


def _degrees(k: int) -> str:
    return duckdb_sql.decimal(duckdb_sql.strip(f"string_split(string_split(line, ';')[1], ',')[{k}]"))


# All pairs of a genus are compared, and a tree's cluster is the smallest line it reaches.
CONTAGION_CLUSTERS_SQL = f"""WITH RECURSIVE t AS (
  SELECT line_id, line, {duckdb_sql.strip("string_split(line, ';')[12]")} AS genus, radians({_degrees(1)}) AS lat, radians({_degrees(2)}) AS lon
  FROM tree_lines WHERE line_no <> 1 AND len(string_split(line, ';')) >= 12 AND len(string_split(string_split(line, ';')[1], ',')) = 2),
v AS (SELECT * FROM t WHERE genus <> '' AND lat BETWEEN -pi() / 2 AND pi() / 2 AND lon BETWEEN -pi() AND pi()),
links AS (SELECT a.line_id AS a, b.line_id AS b FROM v a JOIN v b ON a.genus = b.genus
  AND 2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 50),
reached AS (SELECT line_id, line_id AS other FROM v UNION SELECT r.line_id, l.b FROM reached r JOIN links l ON r.other = l.a),
named AS (SELECT line_id, min(other) AS cluster_id FROM reached GROUP BY line_id)
SELECT line_id, genus, cluster_id, n_trees FROM named JOIN v USING (line_id)
JOIN (SELECT cluster_id, count(DISTINCT line) AS n_trees FROM named JOIN v USING (line_id) GROUP BY cluster_id) USING (cluster_id)"""
