"""Command-line runner: execute one job and write its outputs.

    python -m ormeau run JOB --data-dir DIR --out DIR [--ratings-csv P]
                             [--movies-csv P] [--text-files P] [--tree-files P]
    python -m ormeau stream JOB --data-dir DIR --out DIR --checkpoint DIR
                             [--interval "1 minute"]
    python -m ormeau list

Inputs default to the Parquet tables of ``--data-dir``; raw CSV or text
files can replace a table.  Each job writes what its consumers expect: text
folders, one-file reports, headed CSV exports, Parquet tables and quarantine
tables.  The caller's Spark configuration (master, spark.checkpoint.dir on
shared storage, ...) comes from spark-submit as usual.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.plans import clock, factorization, polarization, ratings, recommendations, tree_clusters, trees, words
from ormeau.session import apply_settings, scale_settings, session_settings
from ormeau.sources import files, sinks
from ormeau.sources.tables import read_table
from ormeau.streaming import jobs as streaming
from ormeau.streaming.runtime import stream_table


class Inputs:
    """The job's input tables, read from Parquet or from raw files."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def table(self, name: str) -> DataFrame:
        a = self.args
        if name == "ratings" and a.ratings_csv:
            return files.scan_ratings_csv(self.spark, a.ratings_csv)
        if name == "movies" and a.movies_csv:
            return files.scan_movies_csv(self.spark, a.movies_csv)
        if name == "text_lines" and a.text_files:
            return files.read_lines(self.spark, a.text_files)
        if name == "tree_lines" and a.tree_files:
            return files.read_lines(self.spark, a.tree_files)
        return read_table(self.spark, a.data_dir, name)


def _split_write(df: DataFrame, status_col: str, ok_path: str, quarantine_path: str, keep: list[str]) -> None:
    """Append accepted rows to one table and the others, with status, to a quarantine table."""
    df = df.persist()
    try:
        sinks.append_table(df.where(F.col(status_col) == "ok").select(*keep), ok_path)
        sinks.append_table(df.where(F.col(status_col) != "ok"), quarantine_path)
    finally:
        df.unpersist()


def run(spark: SparkSession, job: str, inp: Inputs, out: str) -> None:
    r, m = (lambda: inp.table("ratings")), (lambda: inp.table("movies"))
    text, tree, clk = (lambda: inp.table("text_lines")), (lambda: inp.table("tree_lines")), (
        lambda: inp.table("clock_readings"))

    def p(*parts: str) -> str:
        return os.path.join(out, *parts)

    if job == "word_count":
        sinks.write_text_folder(words.word_count(text()), p("word_count"))
    elif job == "word_count_min_count":
        sinks.write_text_folder(words.word_count_min_count(text()), p("word_count_min_count"))
    elif job == "tallest_tree":
        sinks.write_text_report(trees.tallest_tree(tree()), p("tallest_tree"), ["line_id"])
    elif job == "largest_girth_by_district":
        sinks.write_text_report(trees.largest_girth_by_district(tree()), p("largest_girth_by_district"), ["district"])
    elif job == "species_by_genus":
        df = trees.species_by_genus(tree()).withColumn("_k", F.lower("genus"))
        sinks.write_text_report(df, p("species_by_genus"), ["_k", "genus"])
    elif job == "top_polarizing_movies":
        scores = polarization.polarization_scores(r())
        sinks.write_csv_report(polarization.top_polarizing(scores, m()), p("top_global.csv"), ["rk"])
    elif job == "top_polarizing_by_genre":
        scores = polarization.polarization_scores(r())
        df = polarization.top_polarizing_by_genre(scores, m())
        sinks.write_csv_report(df, p("top5_by_genre.csv"), [F.col("genre").asc_nulls_first(), "rk"])
    elif job == "rating_validation":
        _split_write(ratings.validate_ratings(r()), "status", p("ratings"), p("ratings_quarantine"),
                     ratings.RATING_COLUMNS)
    elif job == "clock_time_validation":
        _split_write(clock.validate_clock_readings(clk()), "status", p("clock_readings_valid"),
                     p("clock_readings_quarantine"), ["reading_id", "hms", "seconds"])
    elif job == "tree_height_rejects":
        sinks.append_table(trees.tree_height_rejects(tree()), p("tree_height_quarantine"))
    elif job == "current_ratings_merge":
        ratings.upsert_current_ratings(spark, r(), p("current_ratings"))
    else:
        fn = BATCH_TABLE_JOBS[job]
        sinks.write_table(fn(inp), p(job))


# Jobs whose output is a plain Parquet table named after the job.
BATCH_TABLE_JOBS = {
    "approx_distinct_words": lambda i: words.approx_distinct_words(i.table("text_lines")),
    "approx_top_words": lambda i: words.approx_top_words(i.table("text_lines")),
    "word_count_by_file": lambda i: words.word_count_by_file(i.table("text_lines")),
    "top_words": lambda i: words.top_words(i.table("text_lines")),
    "word_count_normalized": lambda i: words.word_count_normalized(i.table("text_lines")),
    "tree_lines_parse": lambda i: trees.parse_tree_lines(i.table("tree_lines")),
    "district_tagging": lambda i: trees.tag_districts(i.table("tree_lines")),
    "genus_species_pairs": lambda i: trees.genus_species_pairs(i.table("tree_lines")),
    "tree_count_by_district": lambda i: trees.tree_count_by_district(i.table("tree_lines")),
    "tallest_tree_by_district": lambda i: trees.tallest_tree_by_district(i.table("tree_lines")),
    "tallest_tree_by_genus": lambda i: trees.tallest_tree_by_genus(i.table("tree_lines")),
    "genus_count_by_district": lambda i: trees.genus_count_by_district(i.table("tree_lines")),
    "duplicate_tree_lines": lambda i: trees.duplicate_tree_lines(i.table("tree_lines")),
    "height_stats_by_genus": lambda i: trees.height_stats_by_genus(i.table("tree_lines")),
    "approx_height_quantiles_by_district": lambda i: trees.height_quantiles_by_district(i.table("tree_lines")),
    "movie_catalog_load": lambda i: ratings.load_catalog(i.table("movies")),
    "user_rating_means": lambda i: ratings.user_rating_means(i.table("ratings")),
    "rating_residuals": lambda i: ratings.rating_residuals(i.table("ratings")),
    "movie_genre_pairs": lambda i: ratings.movie_genre_pairs(i.table("movies")),
    "movie_rating_summary": lambda i: ratings.movie_rating_summary(i.table("ratings"), i.table("movies")),
    "most_rated_movies": lambda i: ratings.most_rated_movies(i.table("ratings"), i.table("movies")),
    "most_active_users": lambda i: ratings.most_active_users(i.table("ratings")),
    "rating_distribution": lambda i: ratings.rating_distribution(i.table("ratings")),
    "monthly_rating_counts": lambda i: ratings.monthly_rating_counts(i.table("ratings")),
    "exact_duplicate_ratings": lambda i: ratings.exact_duplicate_ratings(i.table("ratings")),
    "orphan_ratings": lambda i: ratings.orphan_ratings(i.table("ratings"), i.table("movies")),
    "unrated_movies": lambda i: ratings.unrated_movies(i.table("ratings"), i.table("movies")),
    "genre_movie_counts": lambda i: ratings.genre_movie_counts(i.table("movies")),
    "genre_rating_means": lambda i: ratings.genre_rating_means(i.table("ratings"), i.table("movies")),
    "late_rating_audit": lambda i: ratings.late_rating_audit(i.table("ratings")),
    "rater_drift_by_year": lambda i: ratings.rater_drift_by_year(i.table("ratings")),
    "approx_distinct_raters_by_movie": lambda i: ratings.approx_distinct_raters_by_movie(i.table("ratings")),
    "approx_rating_median_by_movie": lambda i: ratings.approx_rating_median_by_movie(i.table("ratings")),
    "polarization_scores": lambda i: polarization.polarization_scores(i.table("ratings")),
    "polarization_confidence": lambda i: polarization.polarization_confidence(i.table("ratings")),
    "duplicate_film_candidates": lambda i: ratings.duplicate_film_candidates(i.table("movies"), i.table("ratings")),
    "film_recommendations": lambda i: recommendations.film_recommendations(i.table("ratings"), i.table("movies")),
    "genus_contagion_clusters": lambda i: tree_clusters.contagion_clusters(i.table("tree_lines")),
    "genre_polarization_summary": lambda i: polarization.genre_polarization_summary(
        polarization.polarization_scores(i.table("ratings")), i.table("movies")),
    "polarization_eligibility_grid": lambda i: polarization.eligibility_grid(i.table("ratings")),
    "polarization_on_current_ratings": lambda i: polarization.polarization_on_current(i.table("ratings")),
    "iterative_rating_debiasing": lambda i: factorization.iterative_debiasing(i.table("ratings")),
    "rating_prediction_model": lambda i: factorization.rating_prediction_model(i.table("ratings")),
    "rating_prediction_accuracy": lambda i: factorization.rating_prediction_accuracy(i.table("ratings")),
    "tree_height_outliers": lambda i: trees.tree_height_outliers(i.table("tree_lines")),
    "remarkable_trees_by_district": lambda i: trees.remarkable_trees_by_district(i.table("tree_lines")),
    "tree_species_richness_by_district": lambda i: trees.species_richness_by_district(i.table("tree_lines")),
    "polarization_by_release_decade": lambda i: polarization.polarization_by_release_decade(
        polarization.polarization_scores(i.table("ratings")), i.table("movies")),
    "clock_seconds_indexed": lambda i: clock.clock_seconds_indexed(i.table("clock_readings")),
    "clock_seconds_zipped": lambda i: clock.clock_seconds_zipped(i.table("clock_readings")),
    "clock_status_counts": lambda i: clock.clock_status_counts(i.table("clock_readings")),
    "clock_hour_histogram": lambda i: clock.clock_hour_histogram(i.table("clock_readings")),
    "clock_status_by_station": lambda i: clock.clock_status_by_station(i.table("clock_readings")),
    "clock_converter_comparison": lambda i: clock.clock_converter_comparison(i.table("clock_readings")),
}

SPECIAL_JOBS = [
    "word_count", "word_count_min_count", "tallest_tree", "largest_girth_by_district", "species_by_genus",
    "top_polarizing_movies", "top_polarizing_by_genre", "rating_validation", "clock_time_validation",
    "tree_height_rejects", "current_ratings_merge",
]

# Streaming jobs: (source table, start function).
STREAM_JOBS = {
    "word_count": ("text_lines", streaming.start_word_count),
    "rating_ingest": ("ratings", streaming.start_rating_ingest),
    "current_ratings": ("ratings", streaming.start_current_ratings),
    "polarization_scores": ("ratings", streaming.start_polarization),
    "clock_validation": ("clock_readings", streaming.start_clock_validation),
    "daily_rating_counts": ("ratings", streaming.start_daily_counts),
    "late_rating_drop": ("ratings", streaming.start_closed_daily_counts),
    "tree_line_ingest": ("tree_lines", streaming.start_tree_line_ingest),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ormeau")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for name in ("run", "stream"):
        c = sub.add_parser(name)
        c.add_argument("job")
        c.add_argument("--data-dir", default=".")
        c.add_argument("--out", required=True)
        c.add_argument("--ratings-csv")
        c.add_argument("--movies-csv")
        c.add_argument("--text-files")
        c.add_argument("--tree-files")
        c.add_argument("--input-bytes", type=int, help="approximate input size, to size shuffles and splits")
        if name == "stream":
            c.add_argument("--checkpoint", required=True)
            c.add_argument("--interval", default=None, help="processing-time trigger; default: run to completion")
            c.add_argument("--state-partitions", type=int, default=None,
                           help="state partitions, fixed at the query's first start")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("batch:", ", ".join(sorted([*SPECIAL_JOBS, *BATCH_TABLE_JOBS])))
        print("stream:", ", ".join(sorted([*STREAM_JOBS, "tree_file_ingest"])))
        return 0
    spark = SparkSession.builder.appName(f"ormeau-{args.job}").getOrCreate()
    if args.input_bytes:
        apply_settings(spark, scale_settings(args.input_bytes))
    if args.command == "run":
        run(spark, args.job, Inputs(spark, args), args.out)
        return 0
    trigger = {"processingTime": args.interval} if args.interval else None
    state = {"spark.sql.shuffle.partitions": str(args.state_partitions)} if args.state_partitions else {}
    with session_settings(spark, state):
        if args.job == "tree_file_ingest":
            if not args.tree_files:
                parser.error("tree_file_ingest needs --tree-files (the landing folder)")
            queries = streaming.start_tree_file_ingest(spark, args.tree_files, args.out, args.checkpoint, trigger)
        else:
            table, start_fn = STREAM_JOBS[args.job]
            queries = start_fn(stream_table(spark, args.data_dir, table), args.out, args.checkpoint, trigger)
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
