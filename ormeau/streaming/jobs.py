"""Streaming jobs.

Each job has a ``start_*`` function taking a streaming DataFrame and the
folders to use and returning the running query, a ``*_result`` function
reading the current result, and a ``*_job(spark, data_dir)`` function that
streams the table of a data folder to completion and returns the result.
Running a ``*_job`` again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ormeau.plans.clock import validate_clock_readings
from ormeau.plans.polarization import eligible, film_statistics_from_cells, rating_cells
from ormeau.plans.ratings import RATING_COLUMNS, current_ratings, rating_status
from ormeau.plans.trees import parse_tree_lines
from ormeau.plans.words import tokens
from ormeau.sources.files import number_lines, raw_lines, with_scan_position
from ormeau.sources.tables import SCHEMAS
from ormeau.streaming.runtime import (
    BATCH_COL,
    changelog_writer,
    finish,
    latest_by_key,
    read_changelog,
    read_file_sink,
    run_dir,
    start,
    stream_table,
)

# Repeated rows are removed without a watermark, because one would also discard
# valid rows that land late, such as a backfilled file.  The state then holds a
# key per distinct row for good; keep it in RocksDB (``STATE_STORE_SETTINGS``).


# Word counts ---------------------------------------------------------------

def start_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running token counts; each micro-batch logs the counts it changed."""
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start(counts, checkpoint, output_mode="update", sink=changelog_writer(out), trigger=trigger)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_key(read_changelog(spark, out, "word string, count bigint"), ["word"])


def streaming_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "word_count", data_dir)
    finish(start_word_count(stream_table(spark, data_dir, "text_lines"), f"{base}/out", f"{base}/checkpoint"))
    return word_count_result(spark, f"{base}/out")


# Rating ingest -------------------------------------------------------------

def _event_time(df: DataFrame, column: str) -> DataFrame:
    """Add ``_event``, a zone-aware copy of a zone-less timestamp for watermarks."""
    return df.withColumn("_event", F.col(column).cast("timestamp"))


def start_rating_ingest(ratings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving ratings; accepted rows go once to ``out/accepted``,
    rejected rows with their status to ``out/quarantine``."""
    checked = ratings.select(*RATING_COLUMNS, rating_status().alias("status"))
    accepted = checked.where(F.col("status") == "ok").dropDuplicates(RATING_COLUMNS)
    rejected = checked.where(F.col("status") != "ok")
    accepted_log, quarantine_log = changelog_writer(f"{out}/accepted"), changelog_writer(f"{out}/quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted_log(batch.where(F.col("status") == "ok").drop("status"), batch_id)
        quarantine_log(batch.where(F.col("status") != "ok"), batch_id)
        batch.unpersist()

    return start(accepted.unionByName(rejected), checkpoint, sink=route, trigger=trigger)


def rating_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/accepted", SCHEMAS["ratings"]).drop(BATCH_COL)


def rating_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/quarantine", SCHEMAS["ratings"] + ", status string").drop(BATCH_COL)


def streaming_rating_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "rating_ingest", data_dir)
    finish(start_rating_ingest(stream_table(spark, data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint"))
    return rating_ingest_result(spark, f"{base}/out")


# Current ratings -------------------------------------------------------------

def start_current_ratings(ratings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest rating of every (user, film), as a table that is merged when read.

    Each micro-batch adds its distinct usable versions to the table under ``out``
    (replay-safe), and :func:`current_ratings_result` lets the latest version of each pair
    replace the others.  No streaming state grows with the ratings.
    """
    versions = changelog_writer(out)
    usable = ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL").select(*RATING_COLUMNS)
    return start(usable, checkpoint, trigger=trigger, sink=lambda batch, batch_id: versions(batch.distinct(), batch_id))


def current_ratings_result(spark: SparkSession, out: str) -> DataFrame:
    """The current rating of each pair over all versions so far, with their number."""
    return current_ratings(read_changelog(spark, out, SCHEMAS["ratings"]))


def streaming_current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "current_ratings", data_dir)
    finish(start_current_ratings(stream_table(spark, data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint"))
    return current_ratings_result(spark, f"{base}/out")


# Polarization ----------------------------------------------------------------

def start_polarization(ratings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep what polarization scores need current.

    A new rating moves its user's mean and thereby every residual of that
    user, so scores cannot be patched row by row.  Each micro-batch only appends
    its rating cells (rows per user, film and rating value) to ``out/cells``
    (replay-safe); :func:`polarization_result` scores them when asked.
    """
    cells_log = changelog_writer(f"{out}/cells")
    return start(ratings.select(*RATING_COLUMNS), checkpoint, trigger=trigger,
                 sink=lambda batch, batch_id: cells_log(rating_cells(batch), batch_id))


CELLS_SCHEMA = "user_id bigint, movie_id bigint, rating double, c bigint"


def polarization_result(spark: SparkSession, out: str, min_n: int = 30, t: float = 0.75) -> DataFrame:
    """Scores of the eligible films over all rating cells logged so far."""
    logged = read_changelog(spark, f"{out}/cells", CELLS_SCHEMA)
    cells = logged.groupBy("user_id", "movie_id", "rating").agg(F.sum("c").alias("c"))
    return film_statistics_from_cells(cells).where(eligible(min_n, t))


def streaming_polarization_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "polarization", data_dir)
    finish(start_polarization(stream_table(spark, data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint"))
    return polarization_result(spark, f"{base}/out")


# Clock validation ------------------------------------------------------------

CLOCK_SCHEMA = "reading_id bigint, hms string, seconds bigint, status string"


def start_clock_validation(readings: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Check each arriving reading alone; valid ones are appended to
    ``out/valid`` and the others, with their status, to ``out/quarantine``
    through Spark's exactly-once file sink."""
    checked = validate_clock_readings(readings)
    return [
        start(checked.where(F.col("status") == "ok"), f"{checkpoint}/valid", path=f"{out}/valid", trigger=trigger),
        start(checked.where(F.col("status") != "ok"), f"{checkpoint}/quarantine", path=f"{out}/quarantine",
              trigger=trigger),
    ]


def clock_validation_result(spark: SparkSession, out: str) -> DataFrame:
    return read_file_sink(spark, f"{out}/valid", CLOCK_SCHEMA).unionByName(
        read_file_sink(spark, f"{out}/quarantine", CLOCK_SCHEMA)
    )


def streaming_clock_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "clock_validation", data_dir)
    finish(*start_clock_validation(stream_table(spark, data_dir, "clock_readings"), f"{base}/out",
                                   f"{base}/checkpoint"))
    return clock_validation_result(spark, f"{base}/out")


# Daily rating counts -----------------------------------------------------------

def start_daily_counts(ratings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-day counts by rating date; late rows update their day."""
    daily = ratings.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating")
    )
    return start(daily, checkpoint, output_mode="update", sink=changelog_writer(out), trigger=trigger)


def daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "day date, n_rows bigint, n_rated bigint, mean_rating double"
    return latest_by_key(read_changelog(spark, out, schema), ["day"]).orderBy("day")


def streaming_daily_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "daily_counts", data_dir)
    finish(start_daily_counts(stream_table(spark, data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint"))
    return daily_counts_result(spark, f"{base}/out")


# Daily counts with a lateness allowance -----------------------------------------

DAILY_CLOSED_SCHEMA = "day date, n_rows bigint, n_rated bigint, mean_rating double"


def start_closed_daily_counts(ratings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                              allowance: str = "1 day") -> StreamingQuery:
    """Per-day counts emitted once, when the watermark (latest rating time
    seen minus ``allowance``) passes the end of the day.  Rows for a day
    already closed are dropped; state is kept only for open days."""
    daily = (
        _event_time(ratings, "rated_at")
        .withWatermark("_event", allowance)
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating"))
        .select(F.to_date(F.col("window.start")).alias("day"), "n_rows", "n_rated", "mean_rating")
    )
    return start(daily, checkpoint, output_mode="append", path=out, trigger=trigger)


def closed_daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return read_file_sink(spark, out, DAILY_CLOSED_SCHEMA).orderBy("day")


def streaming_late_rating_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "closed_daily_counts", data_dir)
    finish(start_closed_daily_counts(stream_table(spark, data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint"))
    return closed_daily_counts_result(spark, f"{base}/out")


# Tree line ingest ----------------------------------------------------------------

TREE_RECORD_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, n_fields int, gps string, commune string, "
    "address string, circumference double, height double, genus string, species string, remarkable string"
)


def start_tree_line_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving export lines and append typed records (file sink)."""
    return start(parse_tree_lines(lines), checkpoint, path=out, trigger=trigger)


def start_tree_file_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse raw export files as they land in ``landing`` and append typed
    records to ``out`` (one Parquet partition per micro-batch, replay-safe).

    A file source never splits a file across micro-batches, so each batch
    numbers its files' lines exactly (first line of a file is its header).
    ``line_id`` is unique and increasing in arrival order: the batch id in
    the high bits, the line's position among the batch's lines below.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = raw_lines(reader.load(landing), with_position=False)
    records = changelog_writer(out)

    def parse(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(with_scan_position(batch), first_id=(batch_id << 40) + 1)
        records(parse_tree_lines(numbered), batch_id)

    return start(raw, checkpoint, sink=parse, trigger=trigger)


def tree_file_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, TREE_RECORD_SCHEMA).drop(BATCH_COL)


def tree_line_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_file_sink(spark, out, TREE_RECORD_SCHEMA)


def streaming_tree_line_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "tree_line_ingest", data_dir)
    finish(start_tree_line_ingest(stream_table(spark, data_dir, "tree_lines"), f"{base}/out", f"{base}/checkpoint"))
    return tree_line_ingest_result(spark, f"{base}/out")


# DuckDB statements of the final results: once every row has been processed,
# each stream equals its batch counterpart over the whole table.
def _final_sql() -> dict[str, str]:
    from ormeau.plans import clock, polarization, ratings, trees, words

    return {
        "word_count": words.WORD_COUNT_SQL,
        "rating_ingest": f"""SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at
            FROM ({ratings.RATING_VALIDATION_SQL}) WHERE status = 'ok'""",
        "current_ratings": ratings.CURRENT_RATINGS_SQL,
        "polarization": polarization.POLARIZATION_SCORES_SQL,
        "clock_validation": clock.CLOCK_TIME_VALIDATION_SQL,
        "daily_counts": """SELECT rated_at::DATE AS day, count(*) AS n_rows, count(rating) AS n_rated,
            avg(rating) AS mean_rating FROM ratings GROUP BY 1 ORDER BY 1""",
        "tree_line_ingest": trees.TREE_LINES_PARSE_SQL,
    }


_FINAL = _final_sql()
STREAMING_WORD_COUNT_SQL = _FINAL["word_count"]
STREAMING_RATING_INGEST_SQL = _FINAL["rating_ingest"]
STREAMING_CURRENT_RATINGS_SQL = _FINAL["current_ratings"]
STREAMING_POLARIZATION_SQL = _FINAL["polarization"]
STREAMING_CLOCK_VALIDATION_SQL = _FINAL["clock_validation"]
STREAMING_DAILY_COUNTS_SQL = _FINAL["daily_counts"]
STREAMING_TREE_LINE_INGEST_SQL = _FINAL["tree_line_ingest"]
