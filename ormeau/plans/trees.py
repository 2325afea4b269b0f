"""Tree inventory jobs over raw ';'-separated export lines.

Input is ``tree_lines`` (line_id, file_name, line_no, line): one row per
physical line, never parsed.  Line 1 of every file is a header.  A line is
split at every ';' with no quoting; fields are zero-based and stripped of
Unicode whitespace.  Useful fields: 0 GPS, 3 commune, 6 address,
7 circumference, 8 height, 11 genus, 12 species, 14 remarkable flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.functions.districts import district_of
from ormeau.functions.formatting import float_text
from ormeau.functions.numbers import parse_decimal
from ormeau.functions.strings import field, split_fields, strip_ws
from ormeau.operators.collections import sorted_values_ignore_case
from ormeau.operators.ranking import first_by, group_leaders
from ormeau.plans import duckdb_sql
from ormeau.sources.tables import read_table

GPS, COMMUNE, ADDRESS, GIRTH, HEIGHT, GENUS, SPECIES, REMARKABLE = 0, 3, 6, 7, 8, 11, 12, 14


def data_lines(tree_lines: DataFrame) -> DataFrame:
    """All lines except each file's header (line 1)."""
    return tree_lines.where(F.col("line_no") != 1)


def parse_tree_lines(tree_lines: DataFrame) -> DataFrame:
    """Typed, nullable record per non-header line; no line is dropped.

    A field past the end of a short line is NULL, an empty one ''.  Girth
    and height are doubles when the stripped field is a number, else NULL.
    """
    fields = split_fields(F.col("line"))
    return data_lines(tree_lines).select(
        "line_id",
        "file_name",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        field(fields, GPS).alias("gps"),
        field(fields, COMMUNE).alias("commune"),
        field(fields, ADDRESS).alias("address"),
        parse_decimal(field(fields, GIRTH)).alias("circumference"),
        parse_decimal(field(fields, HEIGHT)).alias("height"),
        field(fields, GENUS).alias("genus"),
        field(fields, SPECIES).alias("species"),
        field(fields, REMARKABLE).alias("remarkable"),
    )


def tag_districts(tree_lines: DataFrame) -> DataFrame:
    """line_id, commune (field 3, NULL on lines with fewer than 4 fields) and
    its district 1..20 or NULL."""
    commune = field(split_fields(F.col("line")), COMMUNE)
    return data_lines(tree_lines).select(
        "line_id", commune.alias("commune"), district_of(commune).alias("district")
    )


def assign_district(df: DataFrame, commune: str = "commune", out: str = "district") -> DataFrame:
    """Add the Paris district (1..20, else NULL) named in column ``commune``."""
    return df.withColumn(out, district_of(F.col(commune)))


def _with_district(records: DataFrame) -> DataFrame:
    return assign_district(records)


def tallest_tree(tree_lines: DataFrame) -> DataFrame:
    """The valid line with the greatest height, earliest (file, line) on ties,
    with its report line.  No valid line gives no row."""
    valid = parse_tree_lines(tree_lines).where(F.col("height").isNotNull())
    best = first_by(valid, [F.col("height").desc(), F.col("file_name"), F.col("line_no")])
    line = F.concat(
        F.lit("GPS: "), F.col("gps"),
        F.lit(" | Hauteur (m): "), float_text(F.col("height")),
        F.lit(" | Adresse: "), F.col("address"),
    )
    return best.select("line_id", "gps", "height", "address", line.alias("line"))


def largest_girth_by_district(tree_lines: DataFrame) -> DataFrame:
    """Per district, the largest circumference and the sorted distinct GPS
    positions of all lines reaching it, with the report line."""
    valid = _with_district(parse_tree_lines(tree_lines)).where(
        F.col("district").isNotNull() & F.col("circumference").isNotNull()
    )
    per_district = group_leaders(valid, ["district"], "circumference").groupBy("district").agg(
        F.max("circumference").alias("max_girth"), F.sort_array(F.collect_set("gps")).alias("gps_list")
    )
    line = F.concat(F.lit("Arrondissement "), F.col("district").cast("string"), F.lit(": "),
                    F.array_join("gps_list", ", "))
    return per_district.select("district", "max_girth", "gps_list", line.alias("line")).orderBy("district")


def _species_lines(tree_lines: DataFrame) -> DataFrame:
    rec = parse_tree_lines(tree_lines)
    return rec.where(
        (F.col("n_fields") >= 13) & (F.col("genus") != "") & (F.col("species") != "")
    )


def species_by_genus(tree_lines: DataFrame) -> DataFrame:
    """Distinct species of each genus (exact, case-sensitive groups), ordered
    ignoring case, with the report line; rows ordered ignoring case."""
    catalog = sorted_values_ignore_case(_species_lines(tree_lines), "genus", "species", "species")
    line = F.concat(F.col("genus"), F.lit(": "), F.array_join("species", ", "))
    return catalog.select("genus", "species", line.alias("line")).orderBy(F.lower("genus"), "genus")


def genus_species_pairs(tree_lines: DataFrame) -> DataFrame:
    """Each distinct (genus, species) pair with the number of lines naming it."""
    return _species_lines(tree_lines).groupBy("genus", "species").agg(F.count(F.lit(1)).alias("n_lines"))


def tree_height_rejects(tree_lines: DataFrame) -> DataFrame:
    """Every line the tallest-tree job cannot use, with the first reason:
    header, empty, short, no_height, bad_height."""
    fields = split_fields(F.col("line"))
    height_text = field(fields, HEIGHT)
    reason = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(strip_ws(F.col("line")) == "", F.lit("empty"))
        .when(F.size(fields) < HEIGHT + 1, F.lit("short"))
        .when(height_text == "", F.lit("no_height"))
        .when(parse_decimal(height_text).isNull(), F.lit("bad_height"))
    )
    return tree_lines.select("line_id", "file_name", "line_no", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )


def tree_count_by_district(tree_lines: DataFrame) -> DataFrame:
    """Non-header lines per district, with one row (NULL) for lines naming none."""
    return tag_districts(tree_lines).groupBy("district").agg(F.count(F.lit(1)).alias("n_lines"))


def tallest_tree_by_district(tree_lines: DataFrame) -> DataFrame:
    """Per district: valid lines, greatest height and sorted distinct GPS
    positions reaching it.  Both branches aggregate to at most 20 rows."""
    valid = _with_district(parse_tree_lines(tree_lines)).where(
        F.col("district").isNotNull() & F.col("height").isNotNull()
    )
    counts = valid.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_valid"), F.max("height").alias("max_height")
    )
    tops = group_leaders(valid, ["district"], "height").groupBy("district").agg(
        F.sort_array(F.collect_set("gps")).alias("gps_list")
    )
    return counts.join(tops, "district").select("district", "n_valid", "max_height", "gps_list").orderBy("district")


def tallest_tree_by_genus(tree_lines: DataFrame) -> DataFrame:
    """Per genus (exact), the greatest height and the ascending line_ids of
    every valid line reaching it."""
    valid = parse_tree_lines(tree_lines).where(
        (F.col("n_fields") >= 12) & (F.col("genus") != "") & F.col("height").isNotNull()
    )
    leaders = group_leaders(valid, ["genus"], "height")
    return leaders.groupBy("genus").agg(
        F.max("height").alias("max_height"), F.sort_array(F.collect_list("line_id")).alias("line_ids")
    )


def genus_count_by_district(tree_lines: DataFrame) -> DataFrame:
    """Per district: counting lines and distinct genera (exact).  Lines are
    first aggregated per (district, genus), then per district."""
    rec = _with_district(parse_tree_lines(tree_lines)).where(
        F.col("district").isNotNull() & (F.col("n_fields") >= 12) & (F.col("genus") != "")
    )
    per_genus = rec.groupBy("district", "genus").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_genus.groupBy("district")
        .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_genera"))
        .orderBy("district")
    )


def duplicate_tree_lines(tree_lines: DataFrame) -> DataFrame:
    """Line texts occurring more than once (headers and blank lines excluded),
    with the copy count, the line_id to keep and all line_ids.

    Copies are counted first without carrying ids, so only repeated texts
    gather their ids.
    """
    lines = data_lines(tree_lines).where(strip_ws(F.col("line")) != "").select("line_id", "line")
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    ids = lines.join(repeated.select("line"), "line", "left_semi").groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("line_id").alias("keep_line_id"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
    )
    return ids


def height_stats_by_genus(tree_lines: DataFrame) -> DataFrame:
    """Per genus: count, mean, sample deviation, minimum and maximum of the
    finite heights of lines with a genus."""
    rec = parse_tree_lines(tree_lines).where((F.col("n_fields") >= 12) & (F.col("genus") != ""))
    finite = rec.where(F.abs(F.col("height")) < F.lit(float("inf")))
    return finite.groupBy("genus").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("height").alias("mean_height"),
        F.stddev_samp("height").alias("std_height"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    )


def height_quantiles_by_district(tree_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: valid lines and approximate median and 90th percentile
    height (rank error at most n/accuracy), from mergeable quantile sketches."""
    valid = _with_district(parse_tree_lines(tree_lines)).where(
        F.col("district").isNotNull() & F.col("height").isNotNull()
    )
    q = F.percentile_approx("height", [0.5, 0.9], accuracy)
    return (
        valid.groupBy("district")
        .agg(F.count(F.lit(1)).alias("n_valid"), q.alias("_q"))
        .select("district", "n_valid", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
        .orderBy("district")
    )


def tree_height_outliers(tree_lines: DataFrame, factor: float = 10.0, accuracy: int = 10000) -> DataFrame:
    """Lines whose height is implausible for their genus, for review before
    height reports: not positive, or more than ``factor`` times above or below
    the genus median (exports hold heights 100 times too large).

    The genus median comes from a mergeable quantile sketch (rank error at
    most n/accuracy), one small row per genus joined back to the lines.
    """
    rec = parse_tree_lines(tree_lines).where(
        (F.col("n_fields") >= 12) & (F.col("genus") != "") & (F.abs(F.col("height")) < F.lit(float("inf")))
    )
    medians = rec.where(F.col("height") > 0).groupBy("genus").agg(
        F.percentile_approx("height", 0.5, accuracy).alias("genus_median")
    )
    reason = (
        F.when(F.col("height") <= 0, F.lit("not_positive"))
        .when(F.col("height") > F.col("genus_median") * factor, F.lit("too_tall"))
        .when(F.col("height") * factor < F.col("genus_median"), F.lit("too_short"))
    )
    return (
        rec.join(medians, "genus", "left")
        .select("line_id", "genus", "height", "genus_median", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def remarkable_trees_by_district(tree_lines: DataFrame) -> DataFrame:
    """Per district: lines with a remarkable flag (field 14 'OUI' or 'NON',
    compared ignoring case), how many are flagged 'OUI', and their share.
    Lines naming no district count under a NULL district."""
    flag = F.upper(F.col("remarkable"))
    rec = _with_district(parse_tree_lines(tree_lines)).where(flag.isin("OUI", "NON"))
    return rec.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_flagged"),
        F.count(F.when(flag == "OUI", F.lit(1))).alias("n_remarkable"),
    ).withColumn("share_remarkable", F.col("n_remarkable") / F.col("n_flagged"))


def species_richness_by_district(tree_lines: DataFrame) -> DataFrame:
    """Per district (NULL for lines naming none): lines with a genus and a
    species, distinct (genus, species) pairs, distinct genera, and distinct
    genera ignoring case.  The last two differ by the genera spelled in
    several cases ('Acer', 'acer').

    Lines are first reduced to (district, genus, species) counts, so the
    distinct counts run on that small table.
    """
    pairs = (
        _with_district(_species_lines(tree_lines))
        .groupBy("district", "genus", "species")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("district").agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("genus").alias("n_genera"),
        F.count_distinct(F.lower("genus")).alias("n_genera_ignoring_case"),
    )


# Jobs over a data folder holding tree_lines.parquet.

def tree_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tree_lines(read_table(spark, data_dir, "tree_lines"))


def district_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_districts(read_table(spark, data_dir, "tree_lines"))


def tallest_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallest_tree(read_table(spark, data_dir, "tree_lines"))


def largest_girth_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_girth_by_district(read_table(spark, data_dir, "tree_lines"))


def species_by_genus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_by_genus(read_table(spark, data_dir, "tree_lines"))


def genus_species_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genus_species_pairs(read_table(spark, data_dir, "tree_lines"))


def tree_height_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_height_rejects(read_table(spark, data_dir, "tree_lines"))


def tree_count_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_count_by_district(read_table(spark, data_dir, "tree_lines"))


def tallest_tree_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallest_tree_by_district(read_table(spark, data_dir, "tree_lines"))


def tallest_tree_by_genus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallest_tree_by_genus(read_table(spark, data_dir, "tree_lines"))


def genus_count_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genus_count_by_district(read_table(spark, data_dir, "tree_lines"))


def duplicate_tree_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_tree_lines(read_table(spark, data_dir, "tree_lines"))


def height_stats_by_genus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return height_stats_by_genus(read_table(spark, data_dir, "tree_lines"))


def tree_height_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_height_outliers(read_table(spark, data_dir, "tree_lines"))


def remarkable_trees_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remarkable_trees_by_district(read_table(spark, data_dir, "tree_lines"))


def species_richness_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_richness_by_district(read_table(spark, data_dir, "tree_lines"))


def height_quantiles_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return height_quantiles_by_district(read_table(spark, data_dir, "tree_lines"))


# DuckDB statements of what the jobs above return, over a view ``tree_lines``.
_REC = duckdb_sql.tree_records()
_FLOAT_TEXT = (
    "CASE WHEN height = floor(height) AND abs(height) < 1e16 THEN CAST(CAST(height AS HUGEINT) AS VARCHAR) || '.0' "
    "WHEN height = 'inf'::DOUBLE THEN 'inf' ELSE CAST(height AS VARCHAR) END"
)

TREE_LINES_PARSE_SQL = f"""SELECT line_id, file_name, line_no, n_fields, gps, commune, address, circumference,
  height, genus, species, remarkable FROM {_REC}"""

DISTRICT_TAGGING_SQL = f"SELECT line_id, commune, district FROM {_REC}"

TALLEST_TREE_SQL = f"""SELECT line_id, gps, height, address,
  'GPS: ' || gps || ' | Hauteur (m): ' || ({_FLOAT_TEXT}) || ' | Adresse: ' || address AS line
FROM {_REC} WHERE height IS NOT NULL ORDER BY height DESC, file_name, line_no LIMIT 1"""

LARGEST_GIRTH_BY_DISTRICT_SQL = f"""WITH v AS (SELECT * FROM {_REC} WHERE district IS NOT NULL AND circumference IS NOT NULL),
m AS (SELECT district, max(circumference) AS max_girth FROM v GROUP BY district)
SELECT district, max_girth, gps_list, 'Arrondissement ' || district || ': ' || array_to_string(gps_list, ', ') AS line
FROM (SELECT m.district, m.max_girth, list_sort(list(DISTINCT v.gps)) AS gps_list
      FROM m JOIN v ON v.district = m.district AND v.circumference = m.max_girth GROUP BY m.district, m.max_girth)
ORDER BY district"""

_SPECIES_LINES = f"(SELECT * FROM {_REC} WHERE n_fields >= 13 AND genus <> '' AND species <> '')"

SPECIES_BY_GENUS_SQL = f"""SELECT genus, species, genus || ': ' || array_to_string(species, ', ') AS line FROM (
  SELECT genus, list(species ORDER BY lower(species), species) AS species
  FROM (SELECT DISTINCT genus, species FROM {_SPECIES_LINES}) GROUP BY genus)
ORDER BY lower(genus), genus"""

GENUS_SPECIES_PAIRS_SQL = f"SELECT genus, species, count(*) AS n_lines FROM {_SPECIES_LINES} GROUP BY genus, species"

TREE_HEIGHT_REJECTS_SQL = f"""SELECT * FROM (
  SELECT line_id, file_name, line_no,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN {duckdb_sql.strip('line')} = '' THEN 'empty'
         WHEN len(string_split(line, ';')) < 9 THEN 'short'
         WHEN {duckdb_sql.strip("string_split(line, ';')[9]")} = '' THEN 'no_height'
         WHEN {duckdb_sql.decimal(duckdb_sql.strip("string_split(line, ';')[9]"))} IS NULL THEN 'bad_height'
    END AS reason, line
  FROM tree_lines) WHERE reason IS NOT NULL"""

TREE_COUNT_BY_DISTRICT_SQL = f"SELECT district, count(*) AS n_lines FROM {_REC} GROUP BY district"

TALLEST_TREE_BY_DISTRICT_SQL = f"""WITH v AS (SELECT * FROM {_REC} WHERE district IS NOT NULL AND height IS NOT NULL),
m AS (SELECT district, count(*) AS n_valid, max(height) AS max_height FROM v GROUP BY district)
SELECT m.district, m.n_valid, m.max_height, list_sort(list(DISTINCT v.gps)) AS gps_list
FROM m JOIN v ON v.district = m.district AND v.height = m.max_height
GROUP BY m.district, m.n_valid, m.max_height ORDER BY m.district"""

TALLEST_TREE_BY_GENUS_SQL = f"""WITH v AS (SELECT * FROM {_REC} WHERE n_fields >= 12 AND genus <> '' AND height IS NOT NULL),
m AS (SELECT genus, max(height) AS max_height FROM v GROUP BY genus)
SELECT m.genus, m.max_height, list(v.line_id ORDER BY v.line_id) AS line_ids
FROM m JOIN v ON v.genus = m.genus AND v.height = m.max_height GROUP BY m.genus, m.max_height"""

GENUS_COUNT_BY_DISTRICT_SQL = f"""SELECT district, count(*) AS n_lines, count(DISTINCT genus) AS n_genera
FROM {_REC} WHERE district IS NOT NULL AND n_fields >= 12 AND genus <> '' GROUP BY district ORDER BY district"""

DUPLICATE_TREE_LINES_SQL = f"""SELECT line, count(*) AS n_copies, min(line_id) AS keep_line_id,
  list(line_id ORDER BY line_id) AS line_ids
FROM tree_lines WHERE line_no <> 1 AND {duckdb_sql.strip('line')} <> '' GROUP BY line HAVING count(*) > 1"""

HEIGHT_STATS_BY_GENUS_SQL = f"""SELECT genus, count(*) AS n, avg(height) AS mean_height, stddev_samp(height) AS std_height,
  min(height) AS min_height, max(height) AS max_height
FROM {_REC} WHERE n_fields >= 12 AND genus <> '' AND isfinite(height) GROUP BY genus"""

REMARKABLE_TREES_BY_DISTRICT_SQL = f"""SELECT district, count(*) AS n_flagged,
  count(*) FILTER (WHERE upper(remarkable) = 'OUI') AS n_remarkable,
  count(*) FILTER (WHERE upper(remarkable) = 'OUI') / count(*) AS share_remarkable
FROM {_REC} WHERE upper(remarkable) IN ('OUI', 'NON') GROUP BY district"""

SPECIES_RICHNESS_BY_DISTRICT_SQL = f"""SELECT district, count(*) AS n_lines,
  count(DISTINCT (genus, species)) AS n_pairs, count(DISTINCT genus) AS n_genera,
  count(DISTINCT lower(genus)) AS n_genera_ignoring_case
FROM {_SPECIES_LINES} GROUP BY district"""
