"""Tree jobs on a hand-written export: headers, ragged lines, decimal
commas, ties and case-sensitive genera."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ormeau.functions.districts import district_of
from ormeau.plans import trees

# A made-up export for these tests: header, ties, a decimal comma, short and empty lines.
EXPORT = [
    "gps;;;commune;;;adresse;circ;hauteur;;;genre;espece",
    "g1;;;PARIS 4E ARRDT;;;rue a;300;45;;;Acer;rubrum",
    "g2;;;PARIS 4E ARRDT;;;rue b;300.0;45.0;;;Acer;Negundo",
    "g2;;;PARIS 4E ARRDT;;;rue b;300;10;;;Acer;rubrum",
    "g3;;;Paris 12;;;rue c;250;12,5;;;betula;nigra",
    "g4;;;BOIS DE BOULOGNE;;;rue d;900;;;;Cedrus;",
    "g5;;;PARIS 1ER ARRDT;;;rue e;120",
    "short;row",
    "",
]


@pytest.fixture()
def export(spark):
    rows = [(i + 1, "arbres.csv", i + 1, line) for i, line in enumerate(EXPORT)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_tallest_tree_keeps_first_of_tied_lines(export):
    rows = trees.tallest_tree(export).collect()
    assert [r.line for r in rows] == ["GPS: g1 | Hauteur (m): 45.0 | Adresse: rue a"]
    assert rows[0].line_id == 2


def test_tallest_tree_tie_is_stable_under_repartitioning(export):
    shuffled = export.repartition(5, F.col("line")).sortWithinPartitions(F.col("line_id").desc())
    assert trees.tallest_tree(shuffled).first().line_id == 2


def test_largest_girth_keeps_all_ties(export):
    got = [r.line for r in trees.largest_girth_by_district(export).collect()]
    assert got == ["Arrondissement 1: g5", "Arrondissement 4: g1, g2", "Arrondissement 12: g3"]


def test_species_catalog_skips_header_and_orders_ignoring_case(export):
    got = [r.line for r in trees.species_by_genus(export).collect()]
    assert got == ["Acer: Negundo, rubrum", "betula: nigra"]


def test_parse_keeps_every_data_line(export):
    rows = {r.line_id: r for r in trees.parse_tree_lines(export).collect()}
    assert len(rows) == len(EXPORT) - 1
    assert rows[5].height is None and rows[5].circumference == 250.0
    assert rows[8].n_fields == 2 and rows[8].commune is None
    assert rows[9].n_fields == 1 and rows[9].gps == ""


def test_height_rejects_reasons(export):
    got = {r.line_id: r.reason for r in trees.tree_height_rejects(export).collect()}
    assert got == {1: "header", 5: "bad_height", 6: "no_height", 7: "short", 8: "short", 9: "empty"}


@pytest.mark.parametrize(
    "commune,district",
    [
        ("PARIS 16E ARRDT", 16), ("75016E", 16), ("PARIS 1ER ARRDT", 1), ("PARIS 4 e", 4), ("paris 12e", 12),
        ("120e", 20), ("Paris 7", 7), ("21e 5", 5), ("21e 5e", None), ("25 3", None), ("0 12", None),
        ("75016", None), ("PARIS 8ème", None), ("BOIS DE BOULOGNE", None), ("", None), ("PARIS 3 e", 3),
    ],
)
def test_district_rule(spark, commune, district):
    df = spark.createDataFrame([(commune,)], "c string")
    assert df.select(district_of(F.col("c")).alias("d")).first().d == district


def test_duplicate_lines_report_ids(spark):
    lines = ["h", "x;1", "x;1", "y", "x;1", " ", " "]
    rows = [(i + 1, "f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    got = [(r.line, r.n_copies, r.keep_line_id, list(r.line_ids)) for r in trees.duplicate_tree_lines(df).collect()]
    assert got == [("x;1", 3, 2, [2, 3, 5])]


def test_height_outliers_against_exact_medians(spark):
    # Made-up export lines: genus A has heights 10..14 plus a 100x entry and a zero.
    heights = ["10", "11", "12", "13", "14", "1200", "0", "0.5"]
    lines = ["h"] + [f"g{i};;;PARIS 1E;;;a;1;{h};;;A;s" for i, h in enumerate(heights)] + ["g;;;x;;;a;1;5;;;B;s"]
    rows = [(i + 1, "f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    got = {r.height: (r.reason, r.genus_median) for r in trees.tree_height_outliers(df).collect()}
    assert got == {1200.0: ("too_tall", 12.0), 0.0: ("not_positive", 12.0), 0.5: ("too_short", 12.0)}


def test_fields_lose_unicode_whitespace(spark):
    # Made-up lines padded with no-break, ideographic and tab spaces.
    lines = ["h", " g1　;;;\tPARIS 12E ;;;rue a; 250 ;　 12.5\t;;;Acer ;rubrum"]
    rows = [(i + 1, "f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    rec = trees.parse_tree_lines(df).first()
    assert (rec.gps, rec.commune, rec.circumference, rec.height, rec.genus) == ("g1", "PARIS 12E", 250.0, 12.5, "Acer")
    assert trees.tag_districts(df).first().district == 12
    assert trees.tallest_tree(df).first().line == "GPS: g1 | Hauteur (m): 12.5 | Adresse: rue a"


def test_height_text_matches_shortest_round_trip(spark):
    values = [45.0, 0.0, 12.5, 0.25, 1234.75, 3.3, 0.1, 17.05, 999999.5, 1e15, 123456789.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "h double")
    from ormeau.functions.formatting import float_text

    got = [r.t for r in df.select(float_text(F.col("h")).alias("t")).collect()]
    assert got == [repr(v) if v < 1e16 and v != int(v) else f"{int(v)}.0" for v in values]
