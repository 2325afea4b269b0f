"""Clock-reading jobs over ``clock_readings`` (reading_id, station, hms).

Each reading is converted alone, so every job is a projection or a small
aggregate; a malformed reading never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.functions.clock import with_clock_values
from ormeau.plans import duckdb_sql
from ormeau.sources.tables import read_table


def validate_clock_times(df: DataFrame, hms: str = "hms") -> DataFrame:
    """Add ``seconds`` (NULL unless valid) and ``status`` for column ``hms``."""
    converted = with_clock_values(df, hms)
    return converted.select(*df.columns, F.col("strict_seconds").alias("seconds"), F.col("clock_status").alias("status"))


def clock_to_seconds(df: DataFrame, hms: str = "hms", mode: str = "indexed") -> DataFrame:
    """Add ``seconds`` for column ``hms`` without range checks; ``mode`` is
    'indexed' (first three parts) or 'zipped' (weighted parts present)."""
    if mode not in ("indexed", "zipped"):
        raise ValueError(f"unknown mode {mode!r}")
    converted = with_clock_values(df, hms)
    return converted.select(*df.columns, F.col(f"{mode}_seconds").alias("seconds"))


def validate_clock_readings(readings: DataFrame) -> DataFrame:
    """reading_id, hms, seconds (NULL unless valid) and status of each reading."""
    return with_clock_values(readings).select(
        "reading_id", "hms", F.col("strict_seconds").alias("seconds"), F.col("clock_status").alias("status")
    )


def clock_seconds_indexed(readings: DataFrame) -> DataFrame:
    """Seconds from the first three parts, without range checks."""
    return with_clock_values(readings).select("reading_id", "hms", F.col("indexed_seconds").alias("seconds"))


def clock_seconds_zipped(readings: DataFrame) -> DataFrame:
    """Seconds weighting the parts present; every part must be an integer."""
    return with_clock_values(readings).select("reading_id", "hms", F.col("zipped_seconds").alias("seconds"))


def clock_status_counts(readings: DataFrame) -> DataFrame:
    """Readings per validation status."""
    return (
        with_clock_values(readings)
        .groupBy(F.col("clock_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def clock_hour_histogram(readings: DataFrame) -> DataFrame:
    """Valid readings and distinct stations per hour of the day.

    Readings are first counted per (hour, station), invalid ones under a
    NULL hour.  Validity is tested on an aggregate of the group rather than
    on the hour: Spark pushes filters on grouping keys below the aggregate,
    which would inline the whole conversion into the scan's filter and
    convert every reading twice.
    """
    hours = with_clock_values(readings).select(
        (F.col("strict_seconds") / 3600).cast("int").alias("hour"), "station"
    )
    per_station = hours.groupBy("hour", "station").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("hour").isNotNull()).alias("valid")
    )
    return (
        per_station.where(F.col("valid"))
        .groupBy("hour")
        .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations"))
        .orderBy("hour")
    )


def clock_status_by_station(readings: DataFrame) -> DataFrame:
    """Per station: readings, valid ones, NULL ones and the valid share."""
    return (
        with_clock_values(readings)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(F.col("clock_status") == "ok", F.lit(1))).alias("n_ok"),
            F.count(F.when(F.col("hms").isNull(), F.lit(1))).alias("n_null"),
        )
        .withColumn("share_ok", F.col("n_ok") / F.col("n_readings"))
    )


def clock_converter_comparison(readings: DataFrame) -> DataFrame:
    """Readings on which the strict, indexed and zipped converters disagree
    (NULL equal only to NULL).

    The converted values pass through ``inline``, below which Spark pushes no
    filter; otherwise the filter would repeat the conversion for each value it reads.
    """
    values = ["reading_id", "hms", "clock_status", "strict_seconds", "indexed_seconds", "zipped_seconds"]
    converted = with_clock_values(readings).select(F.inline(F.array(F.struct(*values))))
    agree = F.col("strict_seconds").eqNullSafe(F.col("indexed_seconds")) & F.col("indexed_seconds").eqNullSafe(
        F.col("zipped_seconds")
    )
    return converted.where(~agree).select(
        "reading_id", "hms", F.col("clock_status").alias("status"), "strict_seconds", "indexed_seconds",
        "zipped_seconds",
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clock_readings")


def clock_time_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_clock_readings(_readings(spark, data_dir))


def clock_seconds_indexed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_seconds_indexed(_readings(spark, data_dir))


def clock_seconds_zipped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_seconds_zipped(_readings(spark, data_dir))


def clock_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_status_counts(_readings(spark, data_dir))


def clock_hour_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_hour_histogram(_readings(spark, data_dir))


def clock_status_by_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_status_by_station(_readings(spark, data_dir))


def clock_converter_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_converter_comparison(_readings(spark, data_dir))


# DuckDB statements of what the jobs above return, over a view ``clock_readings``.
def _clock_sql() -> dict[str, str]:
    s = duckdb_sql.strip
    is_int = duckdb_sql.integer_text
    parts = "string_split(hms, ':')"
    strict = f"""(SELECT reading_id, station, hms, status,
        CASE WHEN status = 'ok' THEN h::BIGINT * 3600 + m::BIGINT * 60 + sec::BIGINT END AS seconds FROM (
      SELECT *, CASE WHEN hms IS NULL OR len(p) <> 3 THEN 'format'
        WHEN NOT ({is_int('h')} AND {is_int('m')} AND {is_int('sec')}) THEN 'not_integer'
        WHEN NOT coalesce(TRY_CAST(h AS HUGEINT) BETWEEN 0 AND 23, false) THEN 'hour'
        WHEN NOT coalesce(TRY_CAST(m AS HUGEINT) BETWEEN 0 AND 59, false) THEN 'minute'
        WHEN NOT coalesce(TRY_CAST(sec AS HUGEINT) BETWEEN 0 AND 59, false) THEN 'second'
        ELSE 'ok' END AS status FROM (
        SELECT *, {s('p[1]')} AS h, {s('p[2]')} AS m, {s('p[3]')} AS sec
        FROM (SELECT *, {duckdb_sql.clock_parts()} AS p FROM clock_readings))))"""

    def part(i: int) -> str:
        return f"TRY_CAST(CASE WHEN {is_int(s(f'{parts}[{i}]'))} THEN {s(f'{parts}[{i}]')} END AS BIGINT)"

    indexed = f"""(SELECT reading_id, hms, CASE WHEN len({parts}) >= 3 AND {part(1)} IS NOT NULL
        AND {part(2)} IS NOT NULL AND {part(3)} IS NOT NULL
        THEN TRY_CAST({part(1)}::HUGEINT * 3600 + {part(2)}::HUGEINT * 60 + {part(3)}::HUGEINT AS BIGINT) END AS seconds
      FROM clock_readings)"""
    every = f"list_bool_and(list_transform({parts}, lambda x: {is_int(s('x'))} AND TRY_CAST({s('x')} AS BIGINT) IS NOT NULL))"
    zipped = f"""(SELECT reading_id, hms, CASE WHEN hms IS NOT NULL AND {every}
        THEN TRY_CAST({part(1)}::HUGEINT * 3600 + coalesce({part(2)}::HUGEINT * 60, 0) + coalesce({part(3)}::HUGEINT, 0)
                      AS BIGINT) END AS seconds
      FROM clock_readings)"""
    return {
        "validation": f"SELECT reading_id, hms, seconds, status FROM {strict}",
        "indexed": f"SELECT * FROM {indexed}",
        "zipped": f"SELECT * FROM {zipped}",
        "status_counts": f"SELECT status, count(*) AS n_readings FROM {strict} GROUP BY status",
        "hour_histogram": f"""SELECT (seconds // 3600)::INTEGER AS hour, count(*) AS n_readings,
            count(DISTINCT station) AS n_stations FROM {strict} WHERE status = 'ok' GROUP BY 1 ORDER BY 1""",
        "by_station": f"""SELECT station, count(*) AS n_readings, count(*) FILTER (WHERE status = 'ok') AS n_ok,
            count(*) FILTER (WHERE hms IS NULL) AS n_null,
            count(*) FILTER (WHERE status = 'ok') / count(*) AS share_ok FROM {strict} GROUP BY station""",
        "comparison": f"""SELECT a.reading_id, a.hms, a.status, a.seconds AS strict_seconds, b.seconds AS indexed_seconds,
            c.seconds AS zipped_seconds
          FROM {strict} a JOIN {indexed} b USING (reading_id) JOIN {zipped} c USING (reading_id)
          WHERE a.seconds IS DISTINCT FROM b.seconds OR b.seconds IS DISTINCT FROM c.seconds""",
    }


_CLOCK = _clock_sql()
CLOCK_TIME_VALIDATION_SQL = _CLOCK["validation"]
CLOCK_SECONDS_INDEXED_SQL = _CLOCK["indexed"]
CLOCK_SECONDS_ZIPPED_SQL = _CLOCK["zipped"]
CLOCK_STATUS_COUNTS_SQL = _CLOCK["status_counts"]
CLOCK_HOUR_HISTOGRAM_SQL = _CLOCK["hour_histogram"]
CLOCK_STATUS_BY_STATION_SQL = _CLOCK["by_station"]
CLOCK_CONVERTER_COMPARISON_SQL = _CLOCK["comparison"]
