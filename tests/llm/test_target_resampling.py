"""Resampling towards a target against plain sums over words.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ormeau.llm.target_resampling import GainPlanes, resample_to_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, longest):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(documents, target, percent, min_words, buckets, longest, seed):
    def place(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = [(i, *features(t, longest)) for i, t in documents]
    s, t = (Counter(place(f) for fs in runs for f in fs) for runs in ([f for *_, f in found], [features(x, longest)[1] for x in target]))
    n_s, n_t = s.total() + buckets, t.total() + buckets
    rows = []
    for i, n_words, fs in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in map(place, fs))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= min_words))
    order = sorted((-score, i) for i, *_, score, enough in rows if enough)
    rank = {i: k + 1 for k, (_, i) in enumerate(order[:len(order) * percent // 100])}
    return [(*r[:4], rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("percent, buckets, longest", [(10, 10_000, 1), (55, 7, 2)])
def test_weights_and_ranks_equal_plain_sums(spark, percent, buckets, longest):
    rnd = random.Random(buckets)
    vocabulary = [f"w{k}" for k in range(500)] + ["Été", "ÉTÉ", "中文", "don't", "x_y", "A", "a", "\x00"]
    texts = [None, "", " .\n", "one", "x " * 70_000] + [" ".join(rnd.choices(vocabulary, k=rnd.randrange(60))) for _ in range(300)]
    target = [None, ""] + [" ".join(rnd.choices(vocabulary[:50], k=30)) for _ in range(40)]
    documents = [(i * 7, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(*d, 1, 1, 1) for d in documents], "doc_id long, text string, weight int, rank int, position int").repartition(6)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_to_target(rows, wanted, percent, 20, buckets, longest, 5).collect()
    assert sorted(map(tuple, got)) == sorted(expected(documents, target, percent, 20, buckets, longest, 5))


def test_repeated_and_missing_ids_are_kept_and_empty_tables_work(spark):
    text = "word " * 30
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (1, None)], "doc_id long, text string")
    got = resample_to_target(rows, rows.limit(0), share_percent=100).collect()
    assert sorted((str(r["doc_id"]), r["n_features"], r["rank"] is None) for r in got) == [
        ("1", 0, True), ("1", 30, False), ("1", 30, False), ("None", 30, False)]
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resample_to_target(rows.limit(0), rows).count() == 0


def test_planes_give_exact_sums():
    rnd = np.random.default_rng(1)
    gains = rnd.integers(-20_000, 20_000, 1000)
    held = np.concatenate([rnd.integers(0, 1000, 5000), np.full(70_000, 3)])
    assert GainPlanes(gains).weight(held) == gains[held].sum()
    assert GainPlanes(np.zeros(5, np.int64)).weight(np.array([1, 2])) == 0
    assert GainPlanes(gains).weight(np.array([], np.int64)) == 0
