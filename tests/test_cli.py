"""The command-line runner writes each job's outputs where expected."""

from __future__ import annotations

import glob
import os

import pytest

from ormeau.cli import main


def parquet_rows(spark, path):
    return spark.read.parquet(path).count()


def test_reports_tables_and_quarantine(spark, small_dir, scratch):
    for job in ("word_count", "top_polarizing_movies", "species_by_genus", "rating_validation",
                "tree_height_rejects", "tree_lines_parse"):
        assert main(["run", job, "--data-dir", small_dir, "--out", scratch]) == 0
    assert glob.glob(os.path.join(scratch, "word_count", "part-*"))
    csv = glob.glob(os.path.join(scratch, "top_global.csv"))
    assert len(csv) == 1 and open(csv[0]).readline().startswith("rk,movie_id,title,n,")
    report = [p for p in glob.glob(os.path.join(scratch, "species_by_genus", "part-*")) if os.path.getsize(p)]
    assert len(report) == 1
    total = spark.read.parquet(os.path.join(small_dir, "ratings.parquet")).count()
    ok, bad = parquet_rows(spark, os.path.join(scratch, "ratings")), parquet_rows(
        spark, os.path.join(scratch, "ratings_quarantine"))
    assert ok + bad == total and bad > 0
    assert parquet_rows(spark, os.path.join(scratch, "tree_height_quarantine")) > 0
    with pytest.raises(Exception):
        main(["run", "word_count", "--data-dir", small_dir, "--out", scratch])


def test_current_ratings_rerun_changes_nothing(spark, small_dir, scratch):
    main(["run", "current_ratings_merge", "--data-dir", small_dir, "--out", scratch])
    first = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "current_ratings", "current")).collect())
    main(["run", "current_ratings_merge", "--data-dir", small_dir, "--out", scratch])
    again = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "current_ratings", "current")).collect())
    assert first == again and len(first) > 0


def test_raw_export_files_give_the_same_catalog(spark, small_dir, scratch):
    table = spark.read.parquet(os.path.join(small_dir, "tree_lines.parquet"))
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    by_file = {}
    for r in table.orderBy("line_id").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        with open(os.path.join(raw, name), "w", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    from_table, from_files = os.path.join(scratch, "t"), os.path.join(scratch, "f")
    main(["run", "species_by_genus", "--data-dir", small_dir, "--out", from_table])
    main(["run", "species_by_genus", "--tree-files", raw, "--out", from_files])

    def report(path):
        return [line for p in sorted(glob.glob(os.path.join(path, "species_by_genus", "part-*")))
                for line in open(p).read().splitlines()]

    assert report(from_table) == report(from_files) and report(from_table)


def test_rating_validation_from_csv(spark, scratch):
    # Made-up ratings file with a NULL user, a bad star value and a repeat.
    body = (
        "user_id,movie_id,rating,rated_at,ingested_at\n"
        "1,10,4.5,2020-01-01 10:00:00,2020-01-01 10:05:00\n"
        ",10,3.0,2020-01-01 11:00:00,2020-01-01 11:00:01\n"
        "2,11,4.25,2020-01-02 09:00:00,2020-01-02 09:00:00\n"
        "1,10,4.5,2020-01-01 10:00:00,2020-01-01 10:05:00\n"
    )
    src = os.path.join(scratch, "ratings.csv")
    with open(src, "w") as f:
        f.write(body)
    out = os.path.join(scratch, "out")
    main(["run", "rating_validation", "--ratings-csv", src, "--out", out])
    ok = spark.read.parquet(os.path.join(out, "ratings")).collect()
    bad = sorted(r.status for r in spark.read.parquet(os.path.join(out, "ratings_quarantine")).collect())
    assert len(ok) == 2 and {r.rating for r in ok} == {4.5}
    assert str(ok[0].rated_at) == "2020-01-01 10:00:00"
    assert bad == ["bad_rating", "no_user"]
