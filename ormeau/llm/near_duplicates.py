"""Near-duplicate documents by circulant MinHash with exact verification.

A document is the set of its runs of five lower-cased words.  Documents with
equal sets form one class at once.  For each class, one permutation scatters
the set over a circle and a second one, shifted by one place per coordinate,
gives all signature coordinates; runs of coordinates are hashed into buckets.
Pairs found in a common bucket are confirmed on their full sets.

Sets, and the runs in them, are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.linked_groups import linked_groups
from ormeau.llm.tables import read_text_table
from ormeau.llm.word_arrays import Words, mixed, text_slices
from ormeau.operators.components import connected_components
from ormeau.sources.sinks import stored

SHINGLE_WORDS = 5
BAND_ROWS = 8
MAX_MISSED = 0.0005
CIRCLE = 1 << 20
OUTLINE_WORDS = 16
MIN_PERCENT = 85


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Each text's set of hashed five-word runs, sorted.

    A text with fewer words has one run of all of them; one without words has none.
    """
    hashes, n = words.hashes(), len(words.start)
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs[:n - k] = mixed(runs[:n - k] + hashes[k:] + np.uint64(k + 1))
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k, h in enumerate(hashes[a:b]):
                whole = mixed(whole + h + np.uint64(k + 101))
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def bands_for(min_percent: int) -> int:
    """How many bands miss a pair of exactly this similarity with a probability of about MAX_MISSED at most."""
    return max(1, ceil(log(MAX_MISSED) / log(1 - min(min_percent / 100, 0.99) ** BAND_ROWS)))


@lru_cache(2)
def _shifted(n: int) -> np.ndarray:
    """Row ``i`` has the second permutation's values at the ``n`` places from ``i`` on, around the circle."""
    places = np.random.default_rng(85).permutation(CIRCLE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([places, places[:n - 1]]), n)


def signature_buckets(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The bucket of each band of a non-empty set's circulant MinHash signature."""
    # The first permutation: multiplying by an odd number permutes the circle.
    places = ((shingles >> np.uint64(40)) * np.uint64(0x9E3779B1) + np.uint64(12345)) & np.uint64(CIRCLE - 1)
    signature = np.full(bands * BAND_ROWS, CIRCLE, np.int32)
    for k in range(0, len(places), 8192):
        np.minimum(signature, _shifted(len(signature))[places[k:k + 8192]].min(0), out=signature)
    buckets = np.arange(bands, dtype=np.uint64)
    for row in signature.reshape(bands, BAND_ROWS).T:
        buckets = mixed(buckets + row.astype(np.uint64))
    return buckets


def outline(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with a bit for each element of a set; several may share one.

    A bit that only one of two sets has stands for an element that the other lacks.
    """
    bits = np.zeros(64 * OUTLINE_WORDS, np.uint8)
    bits[(shingles >> np.uint64(20)) & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).view(np.uint64)


def _may_be_similar(a: Column, b: Column, min_percent: int) -> Column:
    """False only if the outlines and sizes of two sets rule the similarity out."""
    def lacking(x: Column, y: Column) -> Column:
        return sum(F.bit_count(x["outline"][k].bitwiseAND(F.bitwise_not(y["outline"][k]))) for k in range(OUTLINE_WORDS))

    most = F.least(a["size"] - lacking(a, b), b["size"] - lacking(b, a))
    return 100 * most >= min_percent * (a["size"] + b["size"] - most)


def _set_id(shingles: np.ndarray) -> int:
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def document_sets(documents: DataFrame) -> DataFrame:
    """doc_id, set_id and the set (``shingles``) of each document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in text_slices(batch.column("text")):
                sets = shingle_sets(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:to], pa.array(map(_set_id, sets), pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "set_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, set_id long, shingles array<long>")


def document_signatures(documents: DataFrame, bands: int) -> DataFrame:
    """doc_id, set_id, n_shingles, buckets and outline of each document's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in text_slices(batch.column("text")):
                sets = shingle_sets(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:to], pa.array(map(_set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array([signature_buckets(s, bands).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                     pa.array([outline(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "set_id", "n_shingles", "buckets", "outline"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, set_id long, n_shingles long, buckets array<long>, outline array<long>")


def near_duplicate_groups(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if the intersection of their sets is at least
    ``min_percent`` of the union; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks the document that has it.  Texts
    that are null or have no words are linked with nothing.  Rows that share
    a doc_id count as one document with several texts.  Rows without a doc_id
    are kept and are no part of any group.
    """
    described = stored(document_signatures(documents, bands_for(min_percent)), "signatures")
    usable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("buckets").alias("buckets"),
        F.first(F.struct(F.col("n_shingles").alias("size"), "outline")).alias("trait"))
    classes = stored(classes, "classes")
    members = classes.select(F.explode("buckets").alias("bucket"), F.col("set_id").alias("id"))
    traits = classes.select(F.col("set_id").alias("id"), "buckets", "trait")

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = stored(classes.join(ids, classes["set_id"] == ids["id"]).select(F.col("first_doc").alias("doc_id")).distinct(), "wanted")
        texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
        return document_sets(texts).select(F.col("set_id").alias("id"), F.col("shingles").alias("detail")).dropDuplicates(["id"])

    def similar(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b))
        return 100 * common >= min_percent * (F.size(a) + F.size(b) - common)

    groups = linked_groups(members, traits, sets_of, similar, lambda a, b: _may_be_similar(a, b, min_percent))
    # A doc_id with several texts connects their classes.
    texts = usable.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("doc_id", "a")
    bridges = usable.join(texts, "doc_id").select("a", F.col("set_id").alias("b")).where("a < b")
    joined = groups.select(F.col("component").alias("a"), F.col("id").alias("b")).union(bridges)
    groups = stored(connected_components(joined), "groups")
    named = classes.join(groups, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component"))
    named = stored(named, "classes")
    names = stored(named.groupBy("component").agg(F.min("first_doc").alias("component_id")), "names")
    by_set = stored(named.join(names, "component").select("set_id", "component_id"), "classes")
    result = described.select("doc_id", "set_id", "n_shingles").join(by_set, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
