"""Polarization: which films split their audience most once each rater's
generosity is removed.

For every rating with a known user, ``resid = rating - user_mean`` where
``user_mean`` is the mean of all that user's non-NULL ratings.  Per film:

    n            rows (NULL ratings included)
    resid_std    sample standard deviation of the residuals
    min/max/mean of the residuals
    prop_pos     share of the n rows with resid > 0
    balance      1 - 2 * |prop_pos - 0.5|     (1 for an even split)
    controversy  resid_std * balance

A film is eligible with ``n >= min_n``, ``min_resid < -t``, ``max_resid > t``
and a defined ``resid_std``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.operators.lookup import attach_spread
from ormeau.operators.ranking import top_k, top_n_per_group
from ormeau.plans import duckdb_sql
from ormeau.plans.ratings import current_ratings, genre_membership, rating_residuals
from ormeau.sources.tables import read_table

SCORE_COLUMNS = [
    "movie_id", "n", "resid_std", "prop_pos", "balance", "controversy", "mean_resid", "min_resid", "max_resid",
]

# Ranking order: most controversial first, then widest spread, then most
# rated; movie_id makes the order total.
def rank_order() -> list[Column]:
    return [F.col("controversy").desc(), F.col("resid_std").desc(), F.col("n").desc(), F.col("movie_id").asc()]


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Ratings with a known user reduced to (user_id, movie_id, rating, c):
    how many rows give that user, film and rating value (rating may be NULL).

    Every film statistic is a weighted sum over these cells.  Cells are the
    compact state the streaming job rescores at each trigger; for a single
    batch pass :func:`film_statistics` works on raw rows, which saves the
    shuffle that building cells costs when few rows repeat.
    """
    return ratings.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id", "rating").agg(
        F.count(F.lit(1)).alias("c")
    )


def film_statistics_from_cells(cells: DataFrame) -> DataFrame:
    """Residual statistics of every rated film from rating cells.

    ``user_mean`` is the weighted mean of a user's non-NULL ratings; each
    cell's residual is ``rating - user_mean``.  The sample deviation comes
    from weighted first and second moments of the residuals.
    """
    rated = F.col("rating").isNotNull()
    means = cells.groupBy("user_id").agg(
        (F.sum(F.when(rated, F.col("c") * F.col("rating"))) / F.sum(F.when(rated, F.col("c")))).alias("user_mean")
    )
    resid = F.col("rating") - F.col("user_mean")
    joined = cells.where(F.col("movie_id").isNotNull()).join(means, "user_id").withColumn("resid", resid)
    valid_c = F.when(F.col("resid").isNotNull(), F.col("c"))
    stats = joined.groupBy("movie_id").agg(
        F.sum("c").alias("n"),
        F.sum(valid_c).alias("_m"),
        F.sum(F.col("c") * F.col("resid")).alias("_s1"),
        F.sum(F.col("c") * F.col("resid") * F.col("resid")).alias("_s2"),
        F.sum(F.when(F.col("resid") > 0, F.col("c")).otherwise(F.lit(0))).alias("_pos"),
        F.min("resid").alias("min_resid"),
        F.max("resid").alias("max_resid"),
    )
    variance = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_m")) / (F.col("_m") - 1)
    resid_std = F.when(F.col("_m") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0))))
    prop_pos = F.col("_pos") / F.col("n")
    balance = F.lit(1.0) - F.lit(2.0) * F.abs(prop_pos - F.lit(0.5))
    return stats.select(
        "movie_id",
        F.col("n").cast("bigint").alias("n"),
        resid_std.alias("resid_std"),
        prop_pos.cast("double").alias("prop_pos"),
        balance.cast("double").alias("balance"),
        (resid_std * balance).alias("controversy"),
        (F.col("_s1") / F.col("_m")).alias("mean_resid"),
        "min_resid",
        "max_resid",
    )


def film_statistics(ratings: DataFrame) -> DataFrame:
    """Residual statistics of every rated film, before eligibility.

    The per-film statistics are partial aggregates, so only per-film partial
    results are shuffled after :func:`rating_residuals` has joined the means.
    """
    return _statistics(film_residuals(ratings)).select(*SCORE_COLUMNS)


def film_residuals(ratings: DataFrame) -> DataFrame:
    return rating_residuals(ratings).where(F.col("movie_id").isNotNull())


def _statistics(resid: DataFrame) -> DataFrame:
    stats = resid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("resid").alias("resid_std"),
        F.avg(F.when(F.col("resid") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("prop_pos"),
        F.avg("resid").alias("mean_resid"),
        F.min("resid").alias("min_resid"),
        F.max("resid").alias("max_resid"),
        F.count("resid").alias("n_resid"),
        F.count_if(F.col("resid") > 0).alias("n_pos"),
    )
    balance = F.lit(1.0) - F.lit(2.0) * F.abs(F.col("prop_pos") - F.lit(0.5))
    return stats.withColumn("balance", balance).withColumn("controversy", F.col("resid_std") * F.col("balance"))


def eligible(min_n: int | Column, t: float | Column) -> Column:
    """Support and extremity test of a film's statistics."""
    return (
        (F.col("n") >= min_n)
        & (F.col("min_resid") < -t)
        & (F.col("max_resid") > t)
        & F.col("resid_std").isNotNull()
    )


def polarization_scores(ratings: DataFrame, min_n: int = 30, t: float = 0.75) -> DataFrame:
    """One row per eligible film with its statistics."""
    return film_statistics(ratings).where(eligible(min_n, t))


def polarization_confidence(ratings: DataFrame, min_n: int = 30, t: float = 0.75) -> DataFrame:
    """The standard error of each eligible film's controversy: movie_id, n, controversy, std_error.

    It is the jackknife's: each of the film's rows is left out in turn.  What the
    score would be without a row follows from the film's sums and that row
    alone, so no score is computed anew.  ``std_error`` is NULL if a score without some row is.
    """
    rows = film_residuals(ratings).select("user_id", "movie_id", "resid")
    films = _statistics(rows).where(eligible(min_n, t)).select("movie_id", "n", "controversy", "resid_std", "mean_resid", "n_resid", "n_pos")
    rated = F.col("resid").isNotNull().cast("int")
    left = F.col("n_resid") - rated
    off = F.coalesce(F.col("resid") - F.col("mean_resid"), F.lit(0.0))
    squares = F.col("resid_std") * F.col("resid_std") * (F.col("n_resid") - 1) - off * off * F.col("n_resid") / (F.col("n_resid") - 1)
    std = F.when(left >= 2, F.sqrt(F.greatest(squares, F.lit(0.0)) / F.nullif(left - 1, F.lit(0))))
    positive = (F.col("n_pos") - F.coalesce((F.col("resid") > 0).cast("int"), F.lit(0))) / (F.col("n") - 1)
    without = std * (1 - 2 * F.abs(positive - 0.5))
    return attach_spread(rows, films, "movie_id", "user_id", "n").withColumn("without", without).groupBy("movie_id").agg(
        F.first("n").alias("n"), F.first("controversy").alias("controversy"),
        F.when(F.count("without") == F.count("*"), F.sqrt((F.count("*") - 1) * F.var_pop("without"))).alias("std_error"))


def top_polarizing(scores: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most polarizing films with title and raw genres, by rank.

    The ranking runs before the catalog join, so only ``k`` rows are joined.
    """
    best = top_k(scores, rank_order(), k)
    catalog = movies.select("movie_id", "title", "genres").distinct()
    return (
        best.join(catalog, "movie_id", "left")
        .select(
            F.col("rk").cast("int"), "movie_id", "title", "n", "resid_std", "prop_pos", "balance",
            "controversy", "mean_resid", "min_resid", "max_resid", "genres",
        )
        .orderBy("rk")
    )


def _scores_by_genre(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Scores with one row per (film, genre).  Films missing from the catalog
    or without genres land once in the NULL genre, with a NULL title."""
    return scores.join(genre_membership(movies, keep_genreless=False), "movie_id", "left")


def top_polarizing_by_genre(scores: DataFrame, movies: DataFrame, n_per_genre: int = 5) -> DataFrame:
    """The ``n_per_genre`` most polarizing films of each genre, NULL genre first."""
    ranked = top_n_per_group(_scores_by_genre(scores, movies), ["genre"], rank_order(), n_per_genre)
    return ranked.select(
        "genre", F.col("rk").cast("int"), "movie_id", "title", "n", "resid_std", "balance", "controversy"
    ).orderBy(F.col("genre").asc_nulls_first(), "rk")


def genre_polarization_summary(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre with an eligible film: how many, and their mean and maximum
    controversy and mean deviation."""
    return _scores_by_genre(scores, movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.avg("controversy").alias("mean_controversy"),
        F.max("controversy").alias("max_controversy"),
        F.avg("resid_std").alias("mean_resid_std"),
    )


# Threshold grid of the eligibility sweep.
GRID_MIN_N = (10, 30, 100)
GRID_T = (0.5, 0.75, 1.0)


def eligibility_grid(ratings: DataFrame, min_ns=GRID_MIN_N, ts=GRID_T) -> DataFrame:
    """Eligible films and their greatest controversy for each threshold pair.

    Film statistics are computed once; every pair is a conditional count and
    maximum in a single aggregate, unpivoted afterwards, so the film table is
    neither copied per pair nor joined to the grid.
    """
    stats = film_statistics(ratings)
    aggs, cells = [], []
    for i, m in enumerate(min_ns):
        for j, t in enumerate(ts):
            cond = eligible(m, t)
            aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"c_{i}_{j}"))
            aggs.append(F.max(F.when(cond, F.col("controversy"))).alias(f"m_{i}_{j}"))
            cells.append(F.struct(
                F.lit(m).cast("int").alias("min_n"), F.lit(t).cast("double").alias("t"),
                F.col(f"c_{i}_{j}").alias("n_eligible"), F.col(f"m_{i}_{j}").alias("max_controversy"),
            ))
    wide = stats.agg(*aggs)
    return wide.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def polarization_on_current(ratings: DataFrame, min_n: int = 30, t: float = 0.75) -> DataFrame:
    """Polarization over each rater's latest rating of each film only."""
    latest = current_ratings(ratings).select("user_id", "movie_id", "rating")
    return polarization_scores(latest, min_n, t)


def release_decade(title) -> Column:
    """Decade of the release year a title ends with, as in 'Heat (1995)'."""
    year = F.regexp_extract(F.rtrim(title), r"\(([0-9]{4})\)$", 1)
    return F.when(year != "", (F.floor(year.cast("int") / 10) * 10).cast("int"))


def polarization_by_release_decade(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Eligible polarizing films per release decade (from the title's year):
    count, mean and maximum controversy.  Films missing from the catalog or
    whose title has no year fall in the NULL decade."""
    titles = movies.select("movie_id", "title").distinct()
    return (
        scores.join(titles, "movie_id", "left")
        .groupBy(release_decade(F.col("title")).alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("n_eligible"),
            F.avg("controversy").alias("mean_controversy"),
            F.max("controversy").alias("max_controversy"),
        )
    )


def polarization_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarization_scores(read_table(spark, data_dir, "ratings"))


def polarization_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarization_confidence(read_table(spark, data_dir, "ratings"))


def top_polarizing_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = polarization_scores(read_table(spark, data_dir, "ratings"))
    return top_polarizing(scores, read_table(spark, data_dir, "movies"))


def top_polarizing_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = polarization_scores(read_table(spark, data_dir, "ratings"))
    return top_polarizing_by_genre(scores, read_table(spark, data_dir, "movies"))


def genre_polarization_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = polarization_scores(read_table(spark, data_dir, "ratings"))
    return genre_polarization_summary(scores, read_table(spark, data_dir, "movies"))


def polarization_eligibility_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligibility_grid(read_table(spark, data_dir, "ratings"))


def polarization_by_release_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = polarization_scores(read_table(spark, data_dir, "ratings"))
    return polarization_by_release_decade(scores, read_table(spark, data_dir, "movies"))


def polarization_on_current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarization_on_current(read_table(spark, data_dir, "ratings"))


# DuckDB statements of what the jobs above return, over views ``ratings``
# and ``movies``.
POLARIZATION_SCORES_SQL = f"SELECT * FROM {duckdb_sql.scores()}"

# Every row is left out in turn and the score computed from the others.
POLARIZATION_CONFIDENCE_SQL = f"""WITH r AS (SELECT movie_id, resid, row_number() OVER () AS id FROM {duckdb_sql.residuals()}),
c AS (SELECT a.movie_id, a.id,
        stddev_samp(b.resid) * (1 - 2 * abs(avg(CASE WHEN b.resid > 0 THEN 1.0 ELSE 0.0 END) - 0.5)) AS without
      FROM r a JOIN r b ON a.movie_id = b.movie_id AND a.id <> b.id
      WHERE a.movie_id IN (SELECT movie_id FROM {duckdb_sql.scores()}) GROUP BY a.movie_id, a.id)
SELECT s.movie_id, s.n, s.controversy, e.std_error FROM {duckdb_sql.scores()} s JOIN (
  SELECT movie_id, CASE WHEN count(without) = count(*) THEN sqrt((count(*) - 1) * var_pop(without)) END AS std_error
  FROM c GROUP BY movie_id) e USING (movie_id)"""

TOP_POLARIZING_MOVIES_SQL = f"""SELECT rk::INTEGER AS rk, s.movie_id, c.title, n, resid_std, prop_pos, balance,
  controversy, mean_resid, min_resid, max_resid, c.genres
FROM (SELECT *, row_number() OVER (ORDER BY controversy DESC, resid_std DESC, n DESC, movie_id) AS rk
      FROM {duckdb_sql.scores()}) s
LEFT JOIN (SELECT DISTINCT movie_id, title, genres FROM movies) c USING (movie_id)
WHERE rk <= 25 ORDER BY rk"""

TOP_POLARIZING_BY_GENRE_SQL = f"""SELECT genre, rk::INTEGER AS rk, movie_id, title, n, resid_std, balance, controversy FROM (
  SELECT g.genre, s.movie_id, g.title, s.n, s.resid_std, s.balance, s.controversy,
    row_number() OVER (PARTITION BY g.genre ORDER BY s.controversy DESC, s.resid_std DESC, s.n DESC, s.movie_id) AS rk
  FROM {duckdb_sql.scores()} s LEFT JOIN {duckdb_sql.membership(keep_genreless=False)} g USING (movie_id))
WHERE rk <= 5 ORDER BY genre NULLS FIRST, rk"""

GENRE_POLARIZATION_SUMMARY_SQL = f"""SELECT g.genre, count(*) AS n_eligible, avg(s.controversy) AS mean_controversy,
  max(s.controversy) AS max_controversy, avg(s.resid_std) AS mean_resid_std
FROM {duckdb_sql.scores()} s LEFT JOIN {duckdb_sql.membership(keep_genreless=False)} g USING (movie_id)
GROUP BY g.genre"""

ELIGIBILITY_GRID_SQL = f"""SELECT p.min_n::INTEGER AS min_n, p.t::DOUBLE AS t,
  count(f.movie_id) AS n_eligible, max(f.controversy) AS max_controversy
FROM (SELECT * FROM (VALUES (10), (30), (100)) a(min_n), (VALUES (0.5), (0.75), (1.0)) b(t)) p
LEFT JOIN {duckdb_sql.film_stats()} f
  ON f.n >= p.min_n AND f.min_resid < -p.t AND f.max_resid > p.t AND f.resid_std IS NOT NULL
GROUP BY p.min_n, p.t"""

POLARIZATION_ON_CURRENT_SQL = f"SELECT * FROM {duckdb_sql.scores(source=duckdb_sql.current())}"

POLARIZATION_BY_RELEASE_DECADE_SQL = f"""SELECT
  (floor(TRY_CAST(NULLIF(regexp_extract(rtrim(c.title), '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) / 10) * 10)::INTEGER
    AS decade,
  count(*) AS n_eligible, avg(s.controversy) AS mean_controversy, max(s.controversy) AS max_controversy
FROM {duckdb_sql.scores()} s LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies) c USING (movie_id)
GROUP BY 1"""
