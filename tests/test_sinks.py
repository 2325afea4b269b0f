"""Writers and readers round-trip content and order."""

from __future__ import annotations

import glob
import os

import pytest

from ormeau.sources import files, sinks


def test_csv_report_round_trip_keeps_quotes_spaces_and_order(spark, scratch):
    # Made-up catalog rows with quotes, commas and trailing spaces.
    rows = [(2, 'Say "Hi", Bob (2001)', "Drama|War"), (1, "Tail space ", None), (3, "Ωmega, The", "")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genres string")
    out = os.path.join(scratch, "top.csv")
    sinks.write_csv_report(df, out, ["movie_id"])
    assert os.path.isfile(out)
    back = files.scan_movies_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [(1, "Tail space ", None), (2, 'Say "Hi", Bob (2001)', "Drama|War"),
                                        (3, "Ωmega, The", "")]
    sinks.write_csv_report(df.limit(1), out, ["movie_id"])
    assert len(files.scan_movies_csv(spark, out).collect()) == 1
    assert not glob.glob(f"{out}-*")


def test_empty_csv_report_keeps_header(spark, scratch):
    df = spark.createDataFrame([], "movie_id bigint, title string")
    out = os.path.join(scratch, "empty.csv")
    sinks.write_csv_report(df, out, ["movie_id"])
    assert open(out).read().splitlines() == ["movie_id,title"]


def test_text_report_is_one_ordered_file(spark, scratch):
    df = spark.createDataFrame([(i, f"line {i}") for i in (5, 3, 9, 1)], "k int, line string").repartition(3)
    out = os.path.join(scratch, "report")
    sinks.write_text_report(df, out, ["k"])
    parts = [p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["line 1", "line 3", "line 5", "line 9"]


def test_text_folder_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count bigint")
    out = os.path.join(scratch, "counts")
    sinks.write_text_folder(df, out)
    lines = sorted(line for p in glob.glob(os.path.join(out, "part-*")) for line in open(p).read().splitlines())
    assert lines == ["a\t2", "b\t1"]
    with pytest.raises(Exception):
        sinks.write_text_folder(df, out)


def test_scan_text_and_header_skip(spark, scratch):
    for name, body in (("a.txt", "h1\nx\ny\n"), ("b.txt", "h2\r\nz\r\n")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(body)
    lines = files.skip_file_headers(files.scan_text(spark, scratch))
    assert sorted((r.file_name, r.line) for r in lines.collect()) == [("a.txt", "x"), ("a.txt", "y"), ("b.txt", "z")]


def test_headers_of_files_with_one_name_in_two_folders_are_skipped(spark, scratch):
    for folder in ("one", "two"):
        os.mkdir(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "a.txt"), "w") as f:
            f.write(f"head\n{folder}\n")
    lines = files.skip_file_headers(files.scan_text(spark, os.path.join(scratch, "*")))
    assert sorted(r.line for r in lines.collect()) == ["one", "two"]


def test_read_lines_numbers_lines_exactly(spark, scratch):
    bodies = {"b.csv": "".join(f"row {i}\n" for i in range(1, 2001)), "a.csv": "head\r\nx\r\n\r\ny\r\n"}
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(body)
    # Small splits force the long file across several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [(r.line_id, r.file_name, r.line_no, r.line) for r in files.read_lines(spark, scratch).orderBy("line_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(1, "a.csv", 1, "head"), (2, "a.csv", 2, "x"), (3, "a.csv", 3, ""), (4, "a.csv", 4, "y")]
    want += [(4 + i, "b.csv", i, f"row {i}") for i in range(1, 2001)]
    assert got == want


def test_scale_settings_grow_with_input():
    from ormeau.session import scale_settings

    small, big = scale_settings(10 << 30), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 20480
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 1 << 30
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_session_settings_are_restored(spark):
    from ormeau.session import session_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "7"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_csv_columns_are_read_by_name(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as file:  # made-up ratings
        file.write("rating,userId,movieId,timestamp\n4.5,7,3,964982703\n")
    row = files.scan_ratings_csv(spark, path).first()
    assert (row["user_id"], row["movie_id"], row["rating"]) == (7, 3, 4.5)
    assert str(row["rated_at"]) == str(row["ingested_at"]) == "2000-07-30 18:45:03"
    with open(os.path.join(scratch, "other.csv"), "w") as file:
        file.write("stars,userId,movieId,timestamp\n4.5,7,3,964982703\n")
    with pytest.raises(ValueError):
        files.scan_ratings_csv(spark, os.path.join(scratch, "other.csv"))


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    files_in = {
        "a b.csv": "userId,movieId,rating,timestamp\n1,20,3.5,0\n,21,,1577836800\n",
        "b.csv": "rating,timestamp,movieId,userId\n4.0,60,200,7\n",
        "c.csv": '\ufeffmovieId,"userId",rating\r\n5,6,9.9\r\n', "empty.csv": "", "head.csv": "rating,userId,movieId\n"}
    for name, body in files_in.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(body)
    got = {tuple(map(str, r)) for r in files.scan_ratings_csv(spark, scratch).drop("ingested_at").collect()}
    assert got == {
        ("1", "20", "3.5", "1970-01-01 00:00:00"), ("None", "21", "None", "2020-01-01 00:00:00"),
        ("7", "200", "4.0", "1970-01-01 00:01:00"), ("6", "5", "9.9", "None")}
    with open(os.path.join(scratch, "d.csv"), "w") as file:
        file.write("userId,rating\n1,2\n")
    with pytest.raises(ValueError, match="d.csv"):
        files.scan_ratings_csv(spark, scratch)
