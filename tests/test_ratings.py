"""Polarization and rating jobs on the four-user example."""

from __future__ import annotations

import datetime

import pytest

from ormeau.plans import polarization, ratings

T0 = datetime.datetime(2020, 1, 1)
SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"
# Made-up ratings of three films by four users.
GRID = {1: (5, 1, 3), 2: (1, 4, 4), 3: (5, 4, 3), 4: (1, 2, 3)}


def rating_rows(extra=()):
    rows = []
    for u, values in GRID.items():
        for item, r in zip((10, 20, 30), values):
            rows.append((u, item, float(r), T0, T0))
    return rows + list(extra)


@pytest.fixture()
def movies(spark):
    return spark.createDataFrame([(10, "A", "Drama|War"), (20, "B", None), (10, "A", "Drama|War")],
                                 "movie_id bigint, title string, genres string")


def scores(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.movie_id: r for r in polarization.polarization_scores(df, **kw).collect()}


def test_scores_of_the_example(spark):
    got = scores(spark, rating_rows(), min_n=4)
    assert sorted(got) == [10, 20, 30]
    assert got[10].resid_std == pytest.approx(1.825742, abs=1e-6)
    assert got[10].controversy == pytest.approx(1.825742, abs=1e-6)
    assert got[30].mean_resid == pytest.approx(0.25)
    assert got[20].prop_pos == 0.25 and got[20].balance == 0.5
    assert got[20].controversy == pytest.approx(0.629153, abs=1e-6)
    assert (got[20].min_resid, got[20].max_resid) == (-2.0, 1.0)


def test_thresholds(spark):
    assert sorted(scores(spark, rating_rows(), min_n=4, t=1.0)) == [10]
    assert scores(spark, rating_rows(), min_n=5) == {}


def test_null_rating_counts_in_n_only(spark):
    got = scores(spark, rating_rows([(1, 10, None, T0, T0)]), min_n=4)
    assert got[10].n == 5 and got[10].prop_pos == pytest.approx(0.4)
    assert got[10].resid_std == pytest.approx(1.825742, abs=1e-6)


def test_null_user_changes_nothing(spark):
    base = scores(spark, rating_rows(), min_n=4)
    got = scores(spark, rating_rows([(None, 10, 5.0, T0, T0)]), min_n=4)
    assert {k: tuple(v) for k, v in got.items()} == {k: tuple(v) for k, v in base.items()}


def test_user_offset_leaves_scores_unchanged(spark):
    shifted = [(u, m, r + 0.5 if u == 4 else r, a, b) for u, m, r, a, b in rating_rows()]
    base, got = scores(spark, rating_rows(), min_n=4), scores(spark, shifted, min_n=4)
    for k in base:
        assert got[k].controversy == pytest.approx(base[k].controversy)


def test_top_overall_with_titles(spark, movies):
    df = spark.createDataFrame(rating_rows(), SCHEMA)
    top = polarization.top_polarizing(polarization.polarization_scores(df, min_n=4), movies).collect()
    assert [(r.rk, r.movie_id, r.title) for r in top] == [(1, 10, "A"), (2, 30, None), (3, 20, "B")]


def test_top_by_genre_null_genre_first(spark, movies):
    df = spark.createDataFrame(rating_rows(), SCHEMA)
    got = polarization.top_polarizing_by_genre(polarization.polarization_scores(df, min_n=4), movies).collect()
    assert [(r.genre, r.rk, r.movie_id, r.title) for r in got] == [
        (None, 1, 30, None), (None, 2, 20, None), ("Drama", 1, 10, "A"), ("War", 1, 10, "A"),
    ]


def test_validation_statuses(spark):
    rows = [(None, 1, 1.0, T0, T0), (1, None, 1.0, T0, T0), (1, 1, None, T0, T0), (1, 1, 4.25, T0, T0),
            (1, 1, 0.0, T0, T0), (1, 1, 4.5, T0, T0)]
    got = [r.status for r in ratings.validate_ratings(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == ["no_user", "no_movie", "no_rating", "bad_rating", "bad_rating", "ok"]


def test_current_ratings_prefers_latest_then_greater(spark):
    t1, t2 = T0, T0 + datetime.timedelta(days=1)
    rows = [(1, 1, 3.0, t1, t1), (1, 1, 3.0, t1, t1), (1, 1, 4.0, t2, t2), (1, 1, 2.0, t2, t2), (1, 1, 5.0, t1, t2)]
    got = ratings.current_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.rating, r.rated_at, r.n_versions) for r in got] == [(4.0, t2, 4)]


def test_upsert_is_idempotent(spark, scratch):
    t1, t2 = T0, T0 + datetime.timedelta(days=1)
    first = spark.createDataFrame([(1, 1, 3.0, t1, t1), (2, 1, 1.0, t1, t1)], SCHEMA)
    second = spark.createDataFrame([(1, 1, 4.0, t2, t2), (1, 1, 3.0, t1, t1), (3, 1, 2.0, t1, t1)], SCHEMA)
    ratings.upsert_current_ratings(spark, first, scratch)
    ratings.upsert_current_ratings(spark, second, scratch)
    again = ratings.upsert_current_ratings(spark, second, scratch)
    got = sorted((r.user_id, r.rating, r.n_versions) for r in again.collect())
    assert got == [(1, 4.0, 2), (2, 1.0, 1), (3, 2.0, 1)]
    whole = ratings.current_ratings(first.unionByName(second))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in whole.collect())


def test_catalog_load_collapses_copies(spark, movies):
    got = sorted((r.movie_id, r.genre_list) for r in ratings.load_catalog(movies).collect())
    assert got == [(10, ["Drama", "War"]), (20, None)]


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    import os

    t1, t2 = T0, T0 + datetime.timedelta(days=1)
    first = spark.createDataFrame([(u, 1, 3.0, t1, t1) for u in range(1, 41)], SCHEMA)
    ratings.upsert_current_ratings(spark, first, scratch, buckets=8)
    before = {d: os.listdir(os.path.join(scratch, "current", d)) for d in os.listdir(os.path.join(scratch, "current"))
              if d.startswith("bucket=")}
    update = spark.createDataFrame([(7, 1, 5.0, t2, t2)], SCHEMA)
    got = ratings.upsert_current_ratings(spark, update, scratch, buckets=8)
    after = {d: os.listdir(os.path.join(scratch, "current", d)) for d in before}
    assert sum(before[d] != after[d] for d in before) == 1
    rows = {r.user_id: (r.rating, r.n_versions) for r in got.collect()}
    assert len(rows) == 40 and rows[7] == (5.0, 2) and rows[8] == (3.0, 1)


def test_genre_summary_of_the_example(spark, movies):
    df = spark.createDataFrame(rating_rows(), SCHEMA)
    got = {r.genre: r for r in polarization.genre_polarization_summary(
        polarization.polarization_scores(df, min_n=4), movies).collect()}
    assert set(got) == {None, "Drama", "War"}
    assert got[None].n_eligible == 2 and got["Drama"].n_eligible == 1
    assert got[None].max_controversy == pytest.approx(0.957427, abs=1e-6)
    assert got["War"].mean_resid_std == pytest.approx(1.825742, abs=1e-6)


def test_most_rated_breaks_ties_by_film_and_keeps_missing_titles(spark, movies):
    rows = [(u, m, 3.0, T0, T0) for u, m in [(1, 30), (2, 30), (1, 10), (2, 10), (3, 20), (None, 20), (1, None)]]
    got = ratings.most_rated_movies(spark.createDataFrame(rows, SCHEMA), movies, k=3).collect()
    assert [(r.rk, r.movie_id, r.title, r.n_rows) for r in got] == [(1, 10, "A", 2), (2, 20, "B", 2), (3, 30, None, 2)]


def test_titles_match_by_their_words_and_counts(spark):
    titles = ["The Élan (1999)", "élan, THE 1999 ", "Elan, The (1999)", "New York, New York", "New York", "york new! new york", "...", "?!",
              "ΣΟΦΟΣ", "σοφοσ", "İ", "i"]
    movies = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)] * 2, "movie_id bigint, title string, genres string")
    rated = spark.createDataFrame([(1, 1, None, T0, T0), (1, 1, None, T0, T0), (None, 5, 3.0, T0, T0)], SCHEMA)
    got = sorted(tuple(r) for r in ratings.duplicate_film_candidates(movies, rated).collect())
    assert [(i, keep, n, rows) for i, _, keep, n, rows in got] == [
        (0, 0, 2, 0), (1, 0, 2, 2), (3, 3, 2, 0), (5, 3, 2, 1), (8, 8, 2, 0), (9, 8, 2, 0), (10, 10, 2, 0), (11, 10, 2, 0)]


def test_confidence_is_unknown_where_a_score_without_one_row_is(spark):
    rows = [(1, 10, 5.0, T0, T0), (1, 11, 1.0, T0, T0), (2, 10, 1.0, T0, T0), (2, 11, 5.0, T0, T0), (2, 10, None, T0, T0)]
    got = {r.movie_id: r.std_error for r in polarization.polarization_confidence(spark.createDataFrame(rows, SCHEMA), min_n=2).collect()}
    assert got == {10: None, 11: None}


def test_a_heavy_key_meets_its_lookup_row_in_parts(spark):
    from ormeau.operators import attach_spread

    rows = spark.range(10_000).selectExpr("if(id % 3 = 0, 1, id) AS k", "id AS other")
    lookup = rows.groupBy("k").count()
    joined = attach_spread(rows, lookup, "k", "other", "count")
    assert joined.count() == 10_000 and joined.columns == ["k", "other", "count"]
    assert joined.where("k = 1").select("count").distinct().count() == 1
