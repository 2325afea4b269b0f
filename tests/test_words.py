"""Word count rules on hand-built lines, and the approximate word jobs
against exact counts."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from ormeau.plans import words
from ormeau.sources.tables import read_table


def lines_df(spark, texts, files=None):
    files = files or ["f.txt"] * len(texts)
    rows = [(i + 1, files[i], i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def as_dict(df, key="word", value="count"):
    return {r[key]: r[value] for r in df.collect()}


# Lines in these tests are made up to exercise the splitting rules.


def test_tokens_split_on_single_spaces_only(spark):
    df = lines_df(spark, ["a b a", "", "A  b, ", "a\tb"])
    assert as_dict(words.word_count(df)) == {"": 3, "a": 2, "b": 1, "A": 1, "b,": 1, "a\tb": 1}


def test_min_count_is_inclusive(spark):
    df = lines_df(spark, ["a b a", "", "A  b, ", "a\tb"])
    assert as_dict(words.word_count_min_count(df, 2)) == {"": 3, "a": 2}


def test_line_breaks_inside_a_cell_split(spark):
    df = lines_df(spark, ["x\r\ny\rz\nw"])
    assert as_dict(words.word_count(df)) == {"x": 1, "y": 1, "z": 1, "w": 1}


def test_counts_per_file_add_up(spark):
    df = lines_df(spark, ["a b", "a", "b b"], ["one", "two", "one"])
    got = {(r.file_name, r.word): r["count"] for r in words.word_count_by_file(df).collect()}
    assert got == {("one", "a"): 1, ("one", "b"): 3, ("two", "a"): 1}


def test_top_words_break_ties_by_code_point(spark):
    df = lines_df(spark, ["b a c", "é e"])
    got = [(r.rk, r.word) for r in words.top_words(df, k=3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_normalized_words_fold_case_and_edge_punctuation(spark):
    df = lines_df(spark, ["Mot, mot\t« mot »", "", "l'eau  film-noir.", " MOT!"])
    assert as_dict(words.word_count_normalized(df)) == {"mot": 4, "l'eau": 1, "film-noir": 1}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_distinct_words_within_five_percent(spark, sample):
    data = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    lines = read_table(spark, data, "text_lines")
    exact = words.word_count(lines).count()
    row = words.approx_distinct_words(lines).first()
    assert abs(row.n_distinct_est - exact) <= 0.05 * exact
    assert row.n_tokens == words.tokens(lines).count()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, sample):
    data = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    lines = read_table(spark, data, "text_lines")
    exact = as_dict(words.word_count(lines))
    n = sum(exact.values())
    got = as_dict(words.approx_top_words(lines), value="est_count")
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0005 * n


def test_counts_do_not_depend_on_partitioning(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = read_table(spark, data, "text_lines")
    a = sorted(words.word_count(lines).collect())
    b = sorted(words.word_count(lines.repartition(7, F.col("line_id"))).collect())
    assert a == b


def test_word_frequencies_on_any_text_column(spark):
    df = spark.createDataFrame([("a a b",), ("b",)], "body string")
    assert as_dict(words.word_frequencies(df, "body")) == {"a": 2, "b": 2}
    assert as_dict(words.word_frequencies(df, "body", min_count=3)) == {}


def test_letters_are_lowered_one_by_one(spark):
    lines = spark.createDataFrame([("ΟΔΟΣ οδοσ İzmir izmir",)], "line string")
    assert {r["word"]: r["count"] for r in words.word_count_normalized(lines).collect()} == {"οδοσ": 2, "izmir": 2}
