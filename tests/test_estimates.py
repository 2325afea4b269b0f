"""Approximate and learned outputs checked against exact or held-out truth."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ormeau.plans import ratings, trees, words
from ormeau.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    root = os.environ["TEST_DATA_DIR"]
    if request.param == "odd" and not os.path.isdir(os.path.join(root, "odd")):
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    return os.path.join(root, request.param)


def rank_ok(values, est, q, slack):
    """``est`` is a value whose ascending rank is within ``slack`` of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < est) + 1
    hi = sum(1 for v in values if v <= est)
    return est in values and lo - slack <= target <= hi + slack


def test_height_quantiles_within_rank_error(spark, data):
    lines = read_table(spark, data, "tree_lines")
    est = {r.district: r for r in trees.height_quantiles_by_district(lines).collect()}
    valid = trees._with_district(trees.parse_tree_lines(lines)).where("district IS NOT NULL AND height IS NOT NULL")
    heights = {}
    for r in valid.select("district", "height").collect():
        heights.setdefault(r.district, []).append(r.height)
    assert set(est) == set(heights)
    for d, hs in heights.items():
        assert est[d].n_valid == len(hs)
        assert rank_ok(hs, est[d].p50, 0.5, 0.01 * len(hs))
        assert rank_ok(hs, est[d].p90, 0.9, 0.01 * len(hs))


def test_rating_median_within_rank_error(spark, data):
    df = read_table(spark, data, "ratings")
    est = {r.movie_id: r for r in ratings.approx_rating_median_by_movie(df).collect()}
    values = {}
    for r in df.where("movie_id IS NOT NULL AND rating IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(est) == set(values)
    for m, vs in values.items():
        assert est[m].n_rated == len(vs)
        assert rank_ok(vs, est[m].median_est, 0.5, max(1.0, 0.01 * len(vs)))


def test_distinct_raters_within_five_percent(spark, data):
    df = read_table(spark, data, "ratings")
    est = {r.movie_id: r for r in ratings.approx_distinct_raters_by_movie(df).collect()}
    exact = (
        df.where("movie_id IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        assert est[r.movie_id].n_rows == r.n
        assert abs(est[r.movie_id].n_users_est - r.u) <= 0.05 * r.u


def test_heavy_hitters_stay_within_their_bounds(spark):
    # Made-up text: 60,000 rare tokens, more than the sketch follows, and 40 frequent ones around the threshold.
    frequent = {f"often{k}": 20 * k for k in range(1, 41)}
    text = [f"rare{k}" for k in range(60_000)] + [w for w, n in frequent.items() for _ in range(n)]
    lines = spark.createDataFrame([(" ".join(text[k::500]),) for k in range(500)], "line string").repartition(4)
    found = {r["word"]: r["est_count"] for r in words.approx_top_words(lines).collect()}
    total = len(text)
    assert {w for w, n in frequent.items() if n >= 0.001 * total} <= set(found)
    assert all(frequent.get(w, 1) >= 0.0005 * total and abs(n - frequent.get(w, 1)) <= 0.0005 * total for w, n in found.items())
