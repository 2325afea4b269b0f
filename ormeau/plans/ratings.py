"""Film rating jobs: validation, the de-duplicated catalog, per-user and
per-film statistics, and audits of the raw rating rows.

``ratings`` is (user_id, movie_id, rating, rated_at, ingested_at), one row
per loaded rating with repeats, re-ratings and odd values as loaded;
``movies`` is (movie_id, title, genres) whose repeated rows are exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.operators.duplicates import exact_duplicates
from ormeau.operators.lookup import attach_once, attach_spread, with_total
from ormeau.operators.ranking import top_k
from ormeau.operators.versions import latest_versions
from ormeau.plans import duckdb_sql
from ormeau.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]

# The valid star values: half steps from 0.5 to 5.0.
VALID_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def rating_status() -> Column:
    """First failing check of a rating row: no_user, no_movie, no_rating,
    bad_rating, else ok.  Depends on the row alone."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("movie_id").isNull(), F.lit("no_movie"))
        .when(F.col("rating").isNull(), F.lit("no_rating"))
        .when(~F.col("rating").isin(VALID_STARS), F.lit("bad_rating"))
        .otherwise(F.lit("ok"))
    )


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with its five columns unchanged plus ``status``."""
    return ratings.select(*RATING_COLUMNS, rating_status().alias("status"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """The rows whose status is ok."""
    return validate_ratings(ratings).where(F.col("status") == "ok").drop("status")


def load_catalog(movies: DataFrame) -> DataFrame:
    """One row per film (full-row copies collapse) with its genres as a list,
    pieces kept exactly and in order; NULL list for NULL genres."""
    return movies.select("movie_id", "title", "genres").distinct().withColumn(
        "genre_list", F.split(F.col("genres"), r"\|", -1)
    )


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs; films with NULL genres give none."""
    return (
        movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
        .distinct()
    )


def genre_membership(movies: DataFrame, keep_genreless: bool = True) -> DataFrame:
    """(movie_id, title, genre) for every distinct genre of every catalog film.

    With ``keep_genreless`` a film with NULL genres belongs once to the NULL
    genre; without it such a film has no row at all.
    """
    catalog = movies.select("movie_id", "title", "genres").distinct()
    pieces = F.array_distinct(F.split(F.col("genres"), r"\|", -1))
    explode = F.explode_outer if keep_genreless else F.explode
    return catalog.select("movie_id", "title", explode(pieces).alias("genre"))


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Distinct films per genre, with a NULL genre for films without genres."""
    return genre_membership(movies).groupBy("genre").agg(F.count_distinct("movie_id").alias("n_movies"))


def user_rating_means(ratings: DataFrame) -> DataFrame:
    """Per user: rows, non-NULL ratings and their mean (the rater's bias)."""
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("user_mean"),
        )
    )


def rating_residuals(ratings: DataFrame) -> DataFrame:
    """Each rating with a known user minus that user's mean rating."""
    rated = ratings.where(F.col("user_id").isNotNull())
    means = rated.groupBy("user_id").agg(F.avg("rating").alias("user_mean"), F.count("*").alias("_n"))
    joined = attach_spread(rated, means, "user_id", "movie_id", "_n").drop("_n")
    return joined.withColumn("resid", F.col("rating") - F.col("user_mean"))


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per film: rows, distinct raters, mean, sample deviation and range of
    its ratings, with its catalog title (NULL when missing)."""
    stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("std_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
    return attach_once(stats, movies, ["movie_id"], ["title"]).select(
        "movie_id", "title", "n_rows", "n_users", "mean_rating", "std_rating", "min_rating", "max_rating"
    )


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` films with most rating rows (ties by movie_id), with titles."""
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    best = top_k(counts, [F.col("n_rows").desc(), F.col("movie_id").asc()], k)
    return (
        attach_once(best, movies, ["movie_id"], ["title"])
        .select(F.col("rk").cast("int"), "movie_id", "title", "n_rows")
        .orderBy("rk")
    )


def most_active_users(ratings: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` users with most rating rows (ties by user_id) and their mean."""
    per_user = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating")
    )
    best = top_k(per_user, [F.col("n_rows").desc(), F.col("user_id").asc()], k)
    return best.select(F.col("rk").cast("int"), "user_id", "n_rows", "mean_rating").orderBy("rk")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL and invalid values included) and
    each value's share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_total(counts, "n_rows", "_total").select(
        "rating", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per calendar month of rated_at: rows, distinct raters and mean rating."""
    month = F.trunc(F.to_date("rated_at"), "month").alias("month")
    return (
        ratings.groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
        .orderBy("month")
    )


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Groups of rating rows equal in all five columns, with their size."""
    return exact_duplicates(ratings, RATING_COLUMNS)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each (user, film)'s latest rating: latest rated_at, then latest
    ingested_at, then greater rating; n_versions counts distinct versions.

    The result depends only on the set of rows, so merging batches in any
    order and re-merging the same rows give the same table.
    """
    usable = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )
    latest = latest_versions(usable, ["user_id", "movie_id"], ["rated_at", "ingested_at", "rating"])
    return latest.select("user_id", "movie_id", "rating", "rated_at", "ingested_at", "n_versions")


def upsert_current_ratings(spark: SparkSession, updates: DataFrame, table_dir: str, buckets: int = 256) -> DataFrame:
    """Merge rating rows into the current-ratings table under ``table_dir``.

    The table keeps two Parquet folders partitioned by ``bucket``, a hash of
    (user, film): ``versions`` holds every distinct usable (user, film,
    rating, rated_at, ingested_at) row once, and ``current`` the latest
    version of each pair with its version count.  A merge touches only the
    buckets its rows hash to: new versions are appended after an anti-join
    against those buckets of the log, then those buckets of ``current`` are
    rebuilt from the log and replaced (dynamic partition overwrite).
    Rerunning a batch, or restarting after a failed run, adds nothing twice
    and yields the same table.  Returns the current table.
    """
    from pyspark.errors import AnalysisException

    versions_path = f"{table_dir.rstrip('/')}/versions"
    current_path = f"{table_dir.rstrip('/')}/current"
    bucket = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(buckets)).cast("int")
    usable = (
        updates.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .select(*RATING_COLUMNS)
        .distinct()
        .withColumn("bucket", bucket)
        .persist()
    )
    # At most ``buckets`` small integers: a bounded list for static partition pruning.
    touched = [r.bucket for r in usable.select("bucket").distinct().collect()]
    try:
        seen = spark.read.parquet(versions_path).where(F.col("bucket").isin(touched))
        fresh = usable.join(seen, [*RATING_COLUMNS, "bucket"], "left_anti")
    except AnalysisException:
        fresh = usable
    fresh.write.mode("append").partitionBy("bucket").parquet(versions_path)
    usable.unpersist()
    if touched:
        log = spark.read.parquet(versions_path).where(F.col("bucket").isin(touched))
        rebuilt = current_ratings(log).withColumn("bucket", bucket)
        (
            rebuilt.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(current_path)
        )
    return spark.read.parquet(current_path).drop("bucket")


def duplicate_film_candidates(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films whose titles have the same words, in any order, under several ids.

    Each such film has its own number of rating rows in ``n_rows``; ``keep_movie_id``
    is the smallest id among the film and its matches, and ``n_films`` how many they are.
    """
    # One letter at a time: a capital sigma is lowered the same way at the end of a word as elsewhere.
    lowered = F.lower(F.translate("title", "\u03a3\u0130", "\u03c3i"))
    words = F.array_sort(F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{Nd}]+"), 0))
    films = movies.select("movie_id", "title", F.array_join(words, " ").alias("words")).where("words != ''").distinct()
    groups = films.groupBy("words").agg(F.min("movie_id").alias("keep_movie_id"), F.count("*").alias("n_films")).where("n_films > 1")
    matched = films.join(groups, "words")
    counts = ratings.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count("*").alias("n_rows"))
    return matched.join(counts, "movie_id", "left").select(
        "movie_id", "title", "keep_movie_id", "n_films", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Films rated but absent from the catalog, with row count and first rating
    time.  Ratings are aggregated per film before the anti-join."""
    per_film = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("rated_at").alias("first_rated_at")
    )
    return per_film.join(movies.select("movie_id").distinct(), "movie_id", "left_anti")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog films no rating row refers to, with their title."""
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return movies.select("movie_id", "title").distinct().join(rated, "movie_id", "left_anti")


def late_rating_audit(ratings: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Rows loaded more than ``max_lag_seconds`` after they were given, with
    the whole seconds of delay (rounded down)."""
    lag_us = F.expr("timestampdiff(MICROSECOND, rated_at, ingested_at)")
    return ratings.where(lag_us > F.lit(max_lag_seconds * 1_000_000)).select(
        *RATING_COLUMNS, F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
    )


def genre_rating_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean raw and rater-debiased rating per genre.

    Residuals are summed per film first, so the join with genre membership
    handles one row per film instead of one per rating.
    """
    per_film = (
        rating_residuals(ratings)
        .where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("sum_rating"),
            F.sum("resid").alias("sum_resid"),
        )
    )
    member = genre_membership(movies).select("movie_id", "genre")
    return (
        per_film.join(member, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("sum_rating") / F.sum("n")).alias("mean_rating"),
            (F.sum("sum_resid") / F.sum("n")).alias("mean_resid"),
        )
    )


def rater_drift_by_year(ratings: DataFrame) -> DataFrame:
    """Each rater's mean rating per calendar year of rating time and its change
    from the rater's previous active year: whether rater bias is stable enough
    to subtract once.

    One aggregate per (user, year), then a window over each user's years,
    which holds one row per year, however many ratings the user gave.
    """
    from pyspark.sql import Window

    yearly = (
        ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("user_id", F.year("rated_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rated"), F.avg("rating").alias("mean_rating"))
    )
    w = Window.partitionBy("user_id").orderBy("year")
    return yearly.withColumn("change", F.col("mean_rating") - F.lag("mean_rating").over(w)).select(
        "user_id", F.col("year").cast("int").alias("year"), "n_rated", "mean_rating", "change"
    )


def approx_distinct_raters_by_movie(ratings: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Per film: exact rows and an estimate of distinct raters.

    The HyperLogLog sketch has 2^``log2_buckets`` registers for a film with many
    raters, so a 5 % error is more than four standard errors; a film with few
    raters is held as a sparse list and counted almost exactly.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("n_users_est"),
        )
    )


def approx_rating_median_by_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per film: exact count of ratings and an approximate median from a
    mergeable quantile sketch (rank error at most n/accuracy)."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rated"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median_est"),
        )
    )


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ratings(_ratings(spark, data_dir))


def movie_catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(_movies(spark, data_dir))


def user_rating_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_means(_ratings(spark, data_dir))


def rating_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_residuals(_ratings(spark, data_dir)).select("user_id", "movie_id", "rating", "rated_at", "resid")


def movie_genre_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_genre_pairs(_movies(spark, data_dir))


def movie_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def most_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def most_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active_users(_ratings(spark, data_dir))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution(_ratings(spark, data_dir))


def monthly_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rating_counts(_ratings(spark, data_dir))


def exact_duplicate_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicate_ratings(_ratings(spark, data_dir))


def current_ratings_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(_ratings(spark, data_dir))


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_ratings(_ratings(spark, data_dir), _movies(spark, data_dir))


def duplicate_film_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_film_candidates(_movies(spark, data_dir), _ratings(spark, data_dir))


def unrated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unrated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def genre_movie_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_movie_counts(_movies(spark, data_dir))


def genre_rating_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_means(_ratings(spark, data_dir), _movies(spark, data_dir))


def late_rating_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rating_audit(_ratings(spark, data_dir))


def rater_drift_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_drift_by_year(_ratings(spark, data_dir))


def approx_distinct_raters_by_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters_by_movie(_ratings(spark, data_dir))


def approx_rating_median_by_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_median_by_movie(_ratings(spark, data_dir))


# DuckDB statements of what the jobs above return, over views ``ratings``
# and ``movies``.
RATING_VALIDATION_SQL = """SELECT user_id, movie_id, rating, rated_at, ingested_at,
  CASE WHEN user_id IS NULL THEN 'no_user' WHEN movie_id IS NULL THEN 'no_movie'
       WHEN rating IS NULL THEN 'no_rating'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
       ELSE 'ok' END AS status
FROM ratings"""

MOVIE_CATALOG_SQL = """SELECT movie_id, title, genres, string_split(genres, '|') AS genre_list
FROM (SELECT DISTINCT movie_id, title, genres FROM movies)"""

USER_RATING_MEANS_SQL = """SELECT user_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS user_mean
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""

RATING_RESIDUALS_SQL = f"SELECT user_id, movie_id, rating, rated_at, resid FROM {duckdb_sql.residuals()}"

MOVIE_GENRE_PAIRS_SQL = """SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL"""

MOVIE_RATING_SUMMARY_SQL = """SELECT s.movie_id, c.title, n_rows, n_users, mean_rating, std_rating, min_rating, max_rating
FROM (SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
        stddev_samp(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating
      FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) s
LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies) c USING (movie_id)"""

MOST_RATED_MOVIES_SQL = """SELECT rk::INTEGER AS rk, s.movie_id, c.title, n_rows FROM (
  SELECT movie_id, n_rows, row_number() OVER (ORDER BY n_rows DESC, movie_id) AS rk
  FROM (SELECT movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)) s
LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies) c USING (movie_id) WHERE rk <= 25 ORDER BY rk"""

MOST_ACTIVE_USERS_SQL = """SELECT rk::INTEGER AS rk, user_id, n_rows, mean_rating FROM (
  SELECT user_id, n_rows, mean_rating, row_number() OVER (ORDER BY n_rows DESC, user_id) AS rk
  FROM (SELECT user_id, count(*) AS n_rows, avg(rating) AS mean_rating FROM ratings
        WHERE user_id IS NOT NULL GROUP BY user_id)) WHERE rk <= 25 ORDER BY rk"""

RATING_DISTRIBUTION_SQL = """SELECT rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating"""

MONTHLY_RATING_COUNTS_SQL = """SELECT date_trunc('month', rated_at)::DATE AS month, count(*) AS n_rows,
  count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1 ORDER BY 1"""

EXACT_DUPLICATE_RATINGS_SQL = """SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) > 1"""

CURRENT_RATINGS_SQL = f"SELECT user_id, movie_id, rating, rated_at, ingested_at, n_versions FROM {duckdb_sql.current()}"

ORPHAN_RATINGS_SQL = """SELECT movie_id, count(*) AS n_rows, min(rated_at) AS first_rated_at FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

DUPLICATE_FILM_CANDIDATES_SQL = """WITH w AS (
  SELECT movie_id, title, list_sort(regexp_extract_all(lower(title), '[\\pL\\p{Nd}]+')) AS words
  FROM (SELECT DISTINCT movie_id, title FROM movies)),
g AS (SELECT words, min(movie_id) AS keep_movie_id, count(*) AS n_films FROM w WHERE len(words) > 0 GROUP BY words HAVING count(*) > 1)
SELECT movie_id, title, keep_movie_id, n_films, (SELECT count(*) FROM ratings r WHERE r.movie_id = w.movie_id) AS n_rows
FROM w JOIN g USING (words)"""

UNRATED_MOVIES_SQL = """SELECT DISTINCT movie_id, title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)"""

GENRE_MOVIE_COUNTS_SQL = f"SELECT genre, count(DISTINCT movie_id) AS n_movies FROM {duckdb_sql.membership()} GROUP BY genre"

GENRE_RATING_MEANS_SQL = f"""SELECT g.genre, count(*) AS n_rows, avg(r.rating) AS mean_rating, avg(r.resid) AS mean_resid
FROM {duckdb_sql.residuals()} r JOIN {duckdb_sql.membership()} g USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY g.genre"""

LATE_RATING_AUDIT_SQL = """SELECT user_id, movie_id, rating, rated_at, ingested_at,
  date_diff('microsecond', rated_at, ingested_at) // 1000000 AS lag_seconds
FROM ratings WHERE date_diff('microsecond', rated_at, ingested_at) > 86400000000"""

RATER_DRIFT_BY_YEAR_SQL = """SELECT user_id, year::INTEGER AS year, n_rated, mean_rating,
  mean_rating - lag(mean_rating) OVER (PARTITION BY user_id ORDER BY year) AS change
FROM (SELECT user_id, year(rated_at) AS year, count(*) AS n_rated, avg(rating) AS mean_rating
      FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)"""
