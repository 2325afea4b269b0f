"""Writers for job outputs.

* text folders, one file per partition, refusing to overwrite (bulk results);
* single-file text and CSV reports, for small ordered outputs only;
* Parquet tables, replaced or appended, for cleaned data and quarantine.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.sources.files import CSV_OPTIONS


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep streaming checkpoints there, so it must
    be storage every executor shares; it is read from the session, never
    invented.  Without it, Spark's default streaming checkpoint location is
    used.  If that is unset too, a session that runs on this machine alone gets
    a new temporary folder; on a cluster this raises ``ValueError``.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="run-")
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_scopes: list[list[str]] = []


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name nobody has used yet, under the shared work folder."""
    path = f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    if _scopes:
        _scopes[-1].append(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files that any executor can read, so a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], spark: SparkSession, purpose: str) -> DataFrame:
    """``make()``, stored, after which the folders that ``make`` stored on its way are deleted.

    Tables that ``make`` built for others to read must come from outside it.
    """
    _scopes.append([])
    try:
        made = make()
        own = new_work_folder(spark, purpose)
        made.write.parquet(own)
    finally:
        folders = _scopes.pop()
    folders.remove(own)
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    if _scopes:
        _scopes[-1].append(own)
    return spark.read.schema(made.schema).parquet(own)


def _as_text(df: DataFrame, sep: str = "\t") -> DataFrame:
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"))


def write_text_folder(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write rows as ``sep``-separated text lines, one file per partition.

    Fails if ``path`` exists, so a previous result is never silently replaced.
    """
    _as_text(df, sep).write.mode("errorifexists").text(path)


def write_text_report(df: DataFrame, path: str, order_by: list[str], column: str = "line") -> None:
    """Write one text column as a folder holding one file, lines in ``order_by`` order.

    Meant for reports whose size is bounded by the number of groups.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(F.col(column).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_csv_report(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write a headed RFC 4180 CSV report as one file, replacing an earlier report.

    Array columns are joined with '|'.  Errors propagate to the caller.  The file
    is written in a new folder beside ``path`` and takes the place of an earlier
    one in a single step, so readers never see half a report.
    """
    staging = f"{path.rstrip('/')}-{uuid.uuid4().hex}"
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name), "|").alias(f.name))
        else:
            cols.append(F.col(f.name))
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*cols)
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(staging)
    )
    _move_only_part(df.sparkSession, staging, path)


def _move_only_part(spark: SparkSession, folder: str, path: str) -> None:
    """Give the one part file in ``folder``, which this run wrote, the name ``path``, and remove the folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    conf = spark._jsc.hadoopConfiguration()
    files = source.getFileSystem(conf)
    (part,) = files.globStatus(hadoop.Path(source, "part-*"))
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = files.makeQualified(source)
    hadoop.FileContext.getFileContext(qualified.toUri(), conf).rename(part.getPath(), files.makeQualified(hadoop.Path(path)), options)
    files.delete(source, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)
