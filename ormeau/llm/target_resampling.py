"""Drawing the documents that look most like a target collection.

Words fall into hashed buckets.  A bucket gains what its share in the target
exceeds its share in the corpus, as a rounded logarithm, and a document weighs
the sum of the gains of its words.  Documents are drawn without replacement in
proportion to their weight's exponential, by adding random noise to the
weights and taking the highest.

Sums are taken over bits.  A document's bucket counts are written as binary
numbers side by side, so that the lowest bits of all buckets form one plane,
the next bits another; the gains form such planes once for all documents.  The
bits that two planes share, times the planes' powers of two, add up to the
exact weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.positions import numbered
from ormeau.llm.tables import read_text_table, text_or_empty
from ormeau.sources.sinks import stored

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

# Lower-cases A-Z and makes every other ASCII character that isn't a letter or digit a space.
WORD_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def word_runs(text: str, longest: int) -> tuple[int, list[bytes]]:
    """How many words a text has, and its runs of 1 to ``longest`` of them."""
    words = text.encode().translate(WORD_BYTES).split()
    longer = [b" ".join(words[k:k + n]) for n in range(2, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), words + longer


def bucketed(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``texts`` (doc_id, text) as doc_id, n_words, n_features and ``features``, each one's bucket as a 32-bit integer."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, features = [], [], []
            for text in batch.column("text"):
                words, runs = word_runs(text.as_py(), longest)
                placed = np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)
                n_words.append(words)
                n_features.append(len(runs))
                features.append(placed.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(features, pa.binary())],
                names=["doc_id", "n_words", "n_features", "features"])

    return texts.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        place, "doc_id long, n_words long, n_features long, features binary")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket has in all; the driver gets one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column("features"):
                totals += np.bincount(np.frombuffer(held.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for r in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of target share over corpus share, rounded down; one is added to every count."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(buckets)) / ((corpus + 1.0) * (target.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Row k has bit k of every number, packed into 64-bit words."""
    bits = (numbers >> np.arange(int(numbers.max(initial=0)).bit_length())[:, None] & 1).astype(np.uint8)
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -len(numbers) % 64))), axis=1)
    return packed.view(np.uint64)


class GainPlanes:
    """The gains of all buckets as planes, those of gains below zero with negative powers."""

    def __init__(self, gains: np.ndarray):
        above, below = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.buckets = len(gains)
        self.planes = np.concatenate([above, below])
        self.powers = np.concatenate([1 << np.arange(len(above)), -(1 << np.arange(len(below)))])

    def weight(self, features: np.ndarray) -> int:
        counts = bit_planes(np.bincount(features, minlength=self.buckets))
        return sum(int(np.bitwise_count(self.planes & plane).sum(1, np.int64) @ self.powers) << k for k, plane in enumerate(counts))


def _weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = features.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = GainPlanes(shared.value)
        for batch in batches:
            weights = [planes.weight(np.frombuffer(held.as_buffer(), "<u4")) for held in batch.column("features")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], names=[*batch.schema.names[:3], "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample_to_target(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
                       buckets: int = BUCKETS, longest: int = 1, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    ``rank`` counts from 1 in the order of falling scores, for the drawn
    ``share_percent`` of the documents with ``min_words`` words or more; it is null for
    all others.  Null and empty texts have no features and weigh 0.  Equal scores go by
    doc_id, rows without one first.  Rows that share a doc_id share their noise.
    Both tables may be empty; other columns are ignored.
    """
    features = stored(bucketed(documents, buckets, longest), "word-buckets")
    wanted = bucket_totals(bucketed(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest), buckets)
    weighted = _weighted(features, bucket_gains(bucket_totals(features, buckets), wanted))
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")

    eligible = scored.where(F.col("n_words") >= min_words)
    n_drawn = eligible.count() * share_percent // 100
    ranked = numbered(eligible, [F.col("score").desc(), F.col("doc_id")], "position")
    rank = F.when(F.col("position") < n_drawn, F.col("position") + 1)
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def target_resampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark."""
    return resample_to_target(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
