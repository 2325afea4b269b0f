"""Streaming jobs fed several files in several micro-batches, stopped and
restarted, end equal to their batch counterparts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ormeau.plans import clock, polarization, ratings, trees, words
from ormeau.sources.tables import SCHEMAS, read_table
from ormeau.streaming import jobs
from ormeau.streaming.runtime import finish, stream_folder
from tests.compare import rows_of_spark


def small(spark, name):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name)


def write_chunks(df, folder, order_col, n):
    """Split ``df`` into ``n`` Parquet files by ``order_col`` rank."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n + 1):
        p = os.path.join(folder, f"chunk-{i:03d}")
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


def run_in_two_parts(spark, scratch, df, order_col, name, start, result):
    """Stream the first chunks, stop, add the rest, restart, then rerun once
    more with nothing new; returns the result after each run."""
    staged = os.path.join(scratch, "staged")
    chunks = write_chunks(df, staged, order_col, 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    results = []
    for batch in (chunks[:2], chunks[2:], []):
        for c in batch:
            for f in os.listdir(c):
                if f.endswith(".parquet"):
                    os.link(os.path.join(c, f), os.path.join(landing, f"{os.path.basename(c)}-{f}"))
        stream = stream_folder(spark, landing, SCHEMAS[name], max_files_per_trigger=1)
        queries = start(stream, out, ckpt)
        finish(*(queries if isinstance(queries, list) else [queries]))
        results.append(rows(result(spark, out)))
    return results


def test_word_count_stream(spark, scratch):
    lines = small(spark, "text_lines")
    got = run_in_two_parts(spark, scratch, lines, "line_id", "text_lines", jobs.start_word_count, jobs.word_count_result)
    assert got[1] == got[2] == rows(words.word_count(lines))
    assert got[0] != got[1]


def test_rating_ingest_stream(spark, scratch):
    df = small(spark, "ratings")
    got = run_in_two_parts(spark, scratch, df, "ingested_at", "ratings", jobs.start_rating_ingest,
                           jobs.rating_ingest_result)
    want = rows(ratings.valid_ratings(df).distinct())
    assert got[1] == got[2] == want
    bad = jobs.rating_quarantine(spark, os.path.join(scratch, "out"))
    assert bad.count() == ratings.validate_ratings(df).where("status != 'ok'").count()


def test_current_ratings_stream(spark, scratch):
    df = small(spark, "ratings")
    got = run_in_two_parts(spark, scratch, df, "ingested_at", "ratings", jobs.start_current_ratings,
                           jobs.current_ratings_result)
    assert got[1] == got[2] == rows(ratings.current_ratings(df))


def test_current_ratings_keep_no_streaming_state(spark, scratch):
    write_chunks(small(spark, "ratings"), os.path.join(scratch, "landing"), "ingested_at", 2)
    stream = stream_folder(spark, os.path.join(scratch, "landing", "*"), SCHEMAS["ratings"])
    query = jobs.start_current_ratings(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    finish(query)
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_polarization_stream(spark, scratch):
    df = small(spark, "ratings")
    got = run_in_two_parts(spark, scratch, df, "ingested_at", "ratings", jobs.start_polarization,
                           jobs.polarization_result)
    assert got[1] == got[2] == rows(polarization.polarization_scores(df))


def test_clock_stream(spark, scratch):
    df = small(spark, "clock_readings")
    got = run_in_two_parts(spark, scratch, df, "reading_id", "clock_readings", jobs.start_clock_validation,
                           jobs.clock_validation_result)
    assert got[1] == got[2] == rows(clock.validate_clock_readings(df))


def test_daily_counts_stream(spark, scratch):
    df = small(spark, "ratings")
    got = run_in_two_parts(spark, scratch, df, "ingested_at", "ratings", jobs.start_daily_counts,
                           jobs.daily_counts_result)
    want = df.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating"))
    assert got[1] == got[2] == rows(want)


def test_tree_line_stream(spark, scratch):
    df = small(spark, "tree_lines")
    got = run_in_two_parts(spark, scratch, df, "line_id", "tree_lines", jobs.start_tree_line_ingest,
                           jobs.tree_line_ingest_result)
    assert got[1] == got[2] == rows(trees.parse_tree_lines(df))


def test_closed_days_drop_rows_later_than_allowance(spark, scratch):
    import datetime

    schema = SCHEMAS["ratings"]
    d = datetime.datetime
    # Made-up ratings: two on time, then two that arrive late for their days.
    first = [(1, 1, 4.0, d(2020, 1, 1, 10), d(2020, 1, 1, 10)), (1, 2, 3.0, d(2020, 1, 5, 10), d(2020, 1, 5, 10))]
    late = [(2, 1, 2.0, d(2020, 1, 1, 12), d(2020, 1, 6)), (2, 2, 5.0, d(2020, 1, 5, 12), d(2020, 1, 6))]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # Raw parquet files are moved into one flat folder for the file source.
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)

    def land(sub):
        for f in os.listdir(os.path.join(landing, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, sub, f), os.path.join(flat, f"{sub}-{f}"))

    land("a")
    finish(jobs.start_closed_daily_counts(stream_folder(spark, flat, schema, 1), out, ckpt))
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(landing, "b"))
    land("b")
    finish(jobs.start_closed_daily_counts(stream_folder(spark, flat, schema, 1), out, ckpt))
    got = {r.day: r.n_rows for r in jobs.closed_daily_counts_result(spark, out).collect()}
    # Jan 1 closed after the first batch, so its late row is dropped.
    assert got == {datetime.date(2020, 1, 1): 1}


def test_raw_export_files_parsed_as_they_land(spark, scratch):
    # Made-up export files: a header, data lines, an empty and a short line.
    files_by_batch = [
        {"a.csv": ["hdr", "g1;;;PARIS 4E;;;rue a;300;45;;;Acer;rubrum", "", "short;row"]},
        {"b.csv": ["hdr", "g2;;;Paris 7;;;rue b;120;12,5;;;Betula;nigra"],
         "c.csv": ["hdr", "g3;;;75016;;;rue c;90;9;;;Tilia;"]},
    ]
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for files in files_by_batch:
        for name, lines in files.items():
            staged = os.path.join(scratch, name)
            with open(staged, "w", newline="") as f:
                f.write("\n".join(lines) + "\n")
            os.link(staged, os.path.join(landing, name))
        finish(jobs.start_tree_file_ingest(spark, landing, out, ckpt))
    got = jobs.tree_file_ingest_result(spark, out).collect()
    parsed = sorted((r.file_name, r.line_no, r.n_fields, r.gps, r.height) for r in got)
    assert parsed == [
        ("a.csv", 2, 13, "g1", 45.0), ("a.csv", 3, 1, "", None), ("a.csv", 4, 2, "short", None),
        ("b.csv", 2, 13, "g2", None), ("c.csv", 2, 13, "g3", 9.0),
    ]
    assert len({r.line_id for r in got}) == len(got)


def test_a_file_that_lands_late_keeps_its_ratings(spark, scratch):
    """A January file arrives after a February one (made-up ratings)."""
    landing = os.path.join(scratch, "landing")
    for month in ("2024-02", "2024-01"):
        spark.sql(
            f"SELECT 1L user_id, 2L movie_id, 4.0D rating, timestamp_ntz'{month}-01 10:00:00' rated_at, "
            f"timestamp_ntz'{month}-01 10:05:00' ingested_at FROM range(2)").coalesce(1).write.mode("append").parquet(landing)
        stream = stream_folder(spark, landing, SCHEMAS["ratings"], max_files_per_trigger=1)
        finish(jobs.start_rating_ingest(stream, f"{scratch}/ingest", f"{scratch}/ingest-checkpoint"))
        finish(jobs.start_current_ratings(stream, f"{scratch}/current", f"{scratch}/current-checkpoint"))
    assert jobs.rating_ingest_result(spark, f"{scratch}/ingest").count() == 2
    current = jobs.current_ratings_result(spark, f"{scratch}/current").collect()
    assert [(r["n_versions"], str(r["rated_at"])) for r in current] == [(2, "2024-02-01 10:00:00")]
