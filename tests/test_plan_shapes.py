"""Physical plans stay on the JVM, read only the columns they need and
aggregate partially before shuffles."""

from __future__ import annotations

import os

import pytest

from ormeau.plans import clock, polarization, ratings, trees, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


JOBS = [
    words.word_count_job, words.top_words_job, words.word_count_normalized_job, trees.largest_girth_by_district_job,
    trees.species_by_genus_job, trees.tallest_tree_by_genus_job, ratings.movie_rating_summary_job,
    ratings.current_ratings_merge_job, ratings.genre_rating_means_job, polarization.top_polarizing_movies_job,
    polarization.top_polarizing_by_genre_job, polarization.polarization_eligibility_grid_job,
    clock.clock_converter_comparison_job, clock.clock_hour_histogram_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data, job):
    plan = plan_of(job(spark, data))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_word_count_reads_one_column(spark, data):
    plan = plan_of(words.word_count_job(spark, data))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_polarization_reads_three_columns_and_pre_aggregates(spark, data):
    plan = plan_of(polarization.polarization_scores_job(spark, data))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "partial_avg" in plan and "partial_stddev_samp" in plan


def test_per_genre_ranking_limits_before_the_shuffle(spark, data):
    plan = plan_of(polarization.top_polarizing_by_genre_job(spark, data))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ratings_filters_reach_the_scan(spark, data):
    plan = plan_of(ratings.orphan_ratings_job(spark, data))
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan
