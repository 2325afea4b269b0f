"""Stream sources, run folders and the changelog sink shared by the jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ormeau.sources.sinks import shared_work_dir
from ormeau.sources.tables import SCHEMAS

BATCH_COL = "batch_id"


def stream_folder(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a data folder (``<data_dir>/<name>.parquet``) read as a stream."""
    return stream_folder(spark, data_dir, SCHEMAS[name], max_files_per_trigger, f"{name}.parquet")


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's checkpoint and outputs over one source.

    It lives under the shared ``spark.checkpoint.dir`` and is keyed by the
    library version and the source, so running the job again on the same
    source resumes it, while a new version never resumes an old plan's state.
    """
    from ormeau import __version__

    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/ormeau-streams/{__version__}/{job}/{digest}"


def changelog_writer(path: str):
    """foreachBatch function appending a micro-batch's rows to ``path``,
    tagged with the batch id.

    Dynamic partition overwrite replaces exactly that batch's partition, so
    a batch replayed after a failure leaves one copy of its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(path)
        )

    return write


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a changelog, with their batch id."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")


def latest_by_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of every key in a changelog of updated aggregates.

    A hash aggregate keeps, per key, the row of the greatest batch id.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COL]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def start(df: DataFrame, checkpoint: str, *, output_mode: str = "append", sink=None, path: str | None = None,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query writing to a foreachBatch ``sink`` or a Parquet ``path``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger; raise on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_file_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Committed output of a file-sink query (empty before its first batch)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
