"""Declared schemas of the project's tables and a Parquet reader for them.

Reading with a declared schema avoids a schema-inference pass and lets the
Parquet scan prune columns and push filters for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz",
    "movies": "movie_id bigint, title string, genres string",
    "tree_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "text_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "clock_readings": "reading_id bigint, station string, hms string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (stored as ``<data_dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
