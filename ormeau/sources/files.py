"""Raw file readers: text lines, ragged delimited lines and headed CSV."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.functions.strings import split_fields

RATINGS_CSV_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"
MOVIES_CSV_SCHEMA = "movie_id bigint, title string, genres string"

# RFC 4180: fields quoted with '"', a quote inside a field doubled.  Leading
# and trailing spaces are data, not padding.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``.

    Columns: ``file_name``, ``line_order`` (a key increasing in file order:
    the file's path, the split's byte offset, then the row's position in the scan) and
    ``line``.  No sort or shuffle is needed to build it.
    """
    return spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
        ).alias("line_order"),
        F.regexp_replace(F.col("value"), "\\r$", "").alias("line"),
    )


def skip_file_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file of a :func:`scan_text` result.

    The first lines are found with one small aggregate per file and removed
    with an anti-join, so no file is ever gathered into a single task.
    """
    firsts = lines.groupBy("line_order.path").agg(F.min("line_order").alias("line_order"))
    return lines.join(firsts, "line_order", "left_anti").select(*lines.columns)


def raw_lines(reader_df: DataFrame, with_position: bool = True) -> DataFrame:
    """Lines of a text read with their file, split offset and (unless
    ``with_position`` is off, as streams require) scan position: the inputs
    of :func:`number_lines`."""
    lines = reader_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace(F.col("value"), "\\r$", "").alias("line"),
    )
    return with_scan_position(lines) if with_position else lines


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add ``_pos``, increasing within each input split in file order."""
    return lines.withColumn("_pos", F.monotonically_increasing_id())


def number_lines(raw: DataFrame, first_id: int = 1) -> DataFrame:
    """Exact (line_id, file_name, line_no, line) for the rows of :func:`raw_lines`.

    ``line_no`` is the 1-based line number in its file and ``line_id``
    numbers all lines in (file path, line) order from ``first_id``.  Both
    come from counts: the lines of each input split, then running sums over
    the splits of a file and over the files, which are tiny tables; the
    lines themselves are never sorted or gathered per file.
    """
    from pyspark.sql import Window

    splits = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    files = splits.groupBy("_path").agg(F.sum("_n").alias("_file_n"))
    across = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_file_n").over(across), F.lit(0))).drop("_file_n")
    numbered = raw.join(splits.join(files, "_path"), ["_path", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.select(
        (F.lit(first_id - 1).cast("bigint") + F.col("_offset") + line_no).alias("line_id"),
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("file_name"),
        line_no.alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as (line_id, file_name, line_no, line), the layout of
    the ``text_lines`` and ``tree_lines`` tables, numbered exactly by
    :func:`number_lines`."""
    return number_lines(raw_lines(spark.read.text(path)))


def scan_delimited(lines: DataFrame, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Add ``fields``, the line split at every ``sep`` with no quoting."""
    return lines.withColumn("fields", split_fields(F.col(line_col), sep))


# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string; the explicit marker keeps Spark from also mapping "" to NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N"}


SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)  # the years 1 to 9999 in seconds since 1970

# Other names under which a column may stand in a header.
CSV_NAMES = {"userId": "user_id", "movieId": "movie_id", "timestamp": "rated_at"}


def file_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The fields of the first line of each file under ``path``; empty files are left out.

    Only first lines are read, a few files at a time, wherever Spark can read files.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(uri: str) -> tuple[str, str | None]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        opened, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        try:
            data = codec.createInputStream(opened) if codec else opened
            return file.toString(), jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(data, "UTF-8")).readLine()
        finally:
            opened.close()

    with ThreadPoolExecutor(16) as pool:
        lines = dict(pool.map(first_line, spark.read.text(path).inputFiles()))
    return {file: tuple(next(csv.reader([line.lstrip("\ufeff")]))) for file, line in lines.items() if line}


def _scan_headed_csv(spark: SparkSession, path: str, schema: str, optional: dict[str, str | None]) -> DataFrame:
    """Read CSV files, each by the names in its own header, in any order.

    Unknown or repeated names raise ``ValueError``, and so do missing ones unless
    they are ``optional``; those take the values of another column, or NULL.  A time may also be given in
    seconds since 1970.  A value that is not of its column's type becomes NULL.
    """
    kinds = dict(field.split(" ") for field in schema.split(", "))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in file_headers(spark, path).items():
        names = tuple(CSV_NAMES.get(c.strip(), c.strip()) for c in header)
        if set(kinds) - set(names) - set(optional) or len(set(names)) < len(names) or not set(names) <= set(kinds):
            raise ValueError(f"{file}: header {list(header)} does not name {[c for c in kinds if c not in optional]}")
        by_header.setdefault(names, []).append(file)

    def value(name: str, names: tuple[str, ...]) -> Column:
        source = name if name in names else optional[name]
        text = F.col(source) if source in names else F.lit(None).cast("string")
        if kinds[name] != "timestamp_ntz":
            return text.try_cast(kinds[name]).alias(name)
        # Counted from a time without zone, so that the session's zone plays no part.
        seconds = text.try_cast("bigint")
        known = F.when(seconds.between(*SECONDS_RANGE), seconds)
        counted = F.timestamp_add("SECOND", known, F.lit("1970-01-01").cast("timestamp_ntz"))
        return F.coalesce(counted, text.try_cast("timestamp_ntz")).alias(name)

    parts = [
        spark.read.options(**CSV_READ_OPTIONS).csv(files).toDF(*names).select(*[value(c, names) for c in kinds])
        for names, files in by_header.items()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed ratings CSV files, whatever the order of their columns.

    Without an ingestion time, the rating time stands for it; both may be missing.
    """
    return _scan_headed_csv(spark, path, RATINGS_CSV_SCHEMA, {"rated_at": None, "ingested_at": "rated_at"})


def scan_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed film catalog CSV with RFC 4180 quoting."""
    return _scan_headed_csv(spark, path, MOVIES_CSV_SCHEMA, {})
