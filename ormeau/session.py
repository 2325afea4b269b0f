"""Spark settings sized to the input, for running the jobs at scale.

The jobs never force a join strategy or a partition count; they rely on
adaptive execution.  These settings give it room: a generous initial
shuffle partition count that adaptive execution coalesces to the advisory
size, skew splitting for joins on hot keys, and input splits sized so a
scan task fits comfortably in executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(input_bytes: int, shuffled_share: float = 0.1, advisory_partition_bytes: int = 512 * MB,
                   max_split_bytes: int = 1024 * MB, min_partitions: int = 200) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of input.

    The initial shuffle partition count allows for the largest shuffle moving
    ``shuffled_share`` of the input, after column pruning and partial aggregation;
    adaptive execution merges partitions smaller than ``advisory_partition_bytes``.
    Input splits grow with the input, up to ``max_split_bytes``.
    """
    partitions = max(min_partitions, math.ceil(shuffled_share * input_bytes / advisory_partition_bytes))
    split_bytes = min(max_split_bytes, max(128 * MB, input_bytes // 20_000))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


# Large streaming state (distinct rating versions, per-pair latest ratings)
# belongs in RocksDB rather than on the JVM heap; this must be set before a
# query's first run and kept for the life of its checkpoint.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


class session_settings:
    """Apply SQL settings to a session for the duration of a ``with`` block.

    A streaming query copies the session's settings when it starts, and a
    stateful query fixes its number of state partitions (from
    ``spark.sql.shuffle.partitions``) at its first start; starting it inside
    this block sizes the state for its data without changing the session for
    other work.
    """

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings, self.saved = spark, settings, {}

    def __enter__(self) -> SparkSession:
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self.spark

    def __exit__(self, *exc) -> None:
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
