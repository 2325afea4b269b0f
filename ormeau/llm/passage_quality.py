"""Quality scores of documents by attention over their passages.

A document is a bag of passages of 64 words, and only the document has a
label.  Each passage is encoded from the kinds of characters that follow each
other and from how often its words repeat.  A gated attention layer learns
which passages matter; the weighted mean of their encodings is scored by a
logistic layer.  The network is small and is trained with numpy on a bounded
sample; scoring runs over Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table
from ormeau.llm.word_arrays import Words, text_slices

PASSAGE_WORDS = 64
ENCODED, GATES = 24, 12

# Kinds of bytes; every other printable character is of kind 0.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,;:", "!?", "'\"()-",
          "#*$%&|<>", "/\\_=+@[]{}~^`")
KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(_KINDS, 1):
    KIND[list(_characters.encode())] = _k
KIND[128:] = len(_KINDS) + 1
N_KINDS = len(_KINDS) + 2
N_FEATURES = N_KINDS * N_KINDS + 4

Network = dict[str, np.ndarray]


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text (plus the end).

    A text without words has one passage of zeros.
    """
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    passage_of = first[text_of] + (np.arange(len(text_of)) - words.first[text_of]) // PASSAGE_WORDS
    n = int(first[-1])
    features = np.zeros((n, N_FEATURES), np.float32)
    if len(text_of):
        opens = np.flatnonzero(np.diff(passage_of, prepend=-1))
        size = np.diff(np.append(opens, len(passage_of)))
        owner = passage_of[opens]
        begin = words.start[opens]
        until = words.end[np.append(opens[1:], len(passage_of)) - 1]
        # Pairs of neighbouring bytes, from a passage's first byte to its last.
        step = np.zeros(len(words.data) + 1, np.int64)
        np.add.at(step, begin, owner + 1)
        np.add.at(step, until - 1, -(owner + 1))
        within = np.cumsum(step[:-1])[:-1]
        kinds = KIND[words.data]
        pair = (within - 1) * N_KINDS * N_KINDS + kinds[:-1] * N_KINDS + kinds[1:]
        pairs = np.bincount(pair[within > 0], minlength=n * N_KINDS * N_KINDS).reshape(n, -1)
        features[:, :-4] = np.sqrt(pairs / np.maximum(1, pairs.sum(1, keepdims=True)))
        key = np.sort((passage_of.astype(np.uint64) << np.uint64(40)) | (words.hashes() >> np.uint64(24)))
        distinct = np.bincount((key[np.diff(key, prepend=key[0] + np.uint64(1)) != 0] >> np.uint64(40)).astype(np.int64), minlength=n)
        features[owner, -4] = distinct[owner] / size
        features[owner, -3] = np.log1p(size) / 5
        features[owner, -2] = np.add.reduceat(words.end - words.start, opens) / size / 10
        features[owner, -1] = 1
    return features, first


def _forward(net: Network, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    size = np.diff(first)
    h = np.tanh(x @ net["encode"] + net["encode_bias"])
    t, g = np.tanh(h @ net["attend"]), 1 / (1 + np.exp(-(h @ net["gate"])))
    raw = (t * g) @ net["weigh"]
    e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), size))
    a = e / np.repeat(np.add.reduceat(e, first[:-1]), size)
    z = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
    p = 1 / (1 + np.exp(-np.clip(z @ net["score"] + net["score_bias"], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}


def _gradient(net: Network, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> Network:
    size, f = np.diff(first), _forward(net, x, first)
    h, t, g, a = f["h"], f["t"], f["g"], f["a"]
    error = (f["p"] - label) / len(label)
    dz = np.repeat(error, size)[:, None] * net["score"]
    da = (h * dz).sum(1)
    de = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), size))
    dt = de[:, None] * net["weigh"] * g * (1 - t * t)
    dg = de[:, None] * net["weigh"] * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ net["attend"].T + dg @ net["gate"].T) * (1 - h * h)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(0), "attend": h.T @ dt, "gate": h.T @ dg,
            "weigh": (t * g).T @ de, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True)}


def train_network(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64,
                  rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Network:
    """Fit the network to bags of passage features with labels 0 or 1 (Adam)."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, ENCODED), "encode_bias": (ENCODED,), "attend": (ENCODED, GATES), "gate": (ENCODED, GATES),
              "weigh": (GATES,), "score": (ENCODED,), "score_bias": (1,)}
    net = {k: (rng.standard_normal(s) / math.sqrt(s[0]) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    mean, square, step = {k: 0 * v for k, v in net.items()}, {k: 0 * v for k, v in net.items()}, 0
    for _ in range(epochs if len(bags) else 0):
        order = rng.permutation(len(bags))
        for k in range(0, len(order), batch):
            chosen = order[k:k + batch]
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
            gradient, step = _gradient(net, np.concatenate([bags[i] for i in chosen]), first, labels[chosen]), step + 1
            for name, d in gradient.items():
                d = d + decay * net[name]
                mean[name] = 0.9 * mean[name] + 0.1 * d
                square[name] = 0.999 * square[name] + 0.001 * d * d
                net[name] = net[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return net


def held_out():
    """Whether a document never takes part in training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_passage_network(documents: DataFrame, labels: DataFrame, max_documents: int = 4_000) -> Network:
    """Train on at most about ``max_documents`` labelled documents outside the held-out fifth.

    With more labels than that, a share of the documents chosen by a hash of
    their id is used, so the sample stays the same size for any corpus.
    Without labels, the network is untrained.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in text_slices(batch.column("text")):
                features, first = passage_features(words)
                bags = [features[first[k]:first[k + 1]].astype(np.float16).tobytes() for k in range(to - row)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:to], pa.array(bags, pa.binary())], names=["doc_id", "bag"])

    encoded = documents.where(chosen & ~held_out()).select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, bag binary")
    rows = encoded.join(known.where(chosen), "doc_id").orderBy("doc_id", F.xxhash64("bag")).select("bag", "quality").collect()
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, N_FEATURES).astype(np.float32) for r in rows]
    return train_network(bags, np.array([r["quality"] for r in rows], np.float32))


def score_documents(documents: DataFrame, net: Network, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score of being good, predicted (1 or 0).

    Null and empty texts are scored as one passage without words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in text_slices(batch.column("text")):
                p = _forward(net, *passage_features(words))["p"].astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:to], batch.column("held_out")[row:to], pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def passage_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_text_table(spark, data_dir, "documents")
    return score_documents(documents, learn_passage_network(documents, read_text_table(spark, data_dir, "labels")))
