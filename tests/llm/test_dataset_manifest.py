"""The dataset manifest against a tree built in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ormeau.llm.dataset_manifest import dataset_manifest, leaf_positions

ROWS = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, n long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def reduce(digests):
    """The root of a list of digests, and for each of them the (before, after) digests on its way there."""
    steps, level, at = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for k, p in enumerate(at):
            run = p - p % 3
            steps[k].append(("".join(level[run:p]), "".join(level[p + 1:run + 3])))
        at = [p // 3 for p in at]
        level = [sha(*level[k:k + 3]) for k in range(0, len(level), 3)]
    return level[0], steps


def expected(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[5])))
    trees = {s: (sorted(v), *reduce([d for *_, d, _ in sorted(v)])) for s, v in by_source.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, above = reduce([trees[s][1] for s in order])
    result = []
    for source, top in zip(order, above):
        leaves, subroot, steps = trees[source]
        for (known, doc_id, own, received), path in zip(leaves, steps):
            folded = received
            for before, after in path + top:
                folded = sha(before, folded, after)
            result.append((doc_id if known else None, own, subroot, root, sha(*[b + a for b, a in path + top]), folded, folded == root))
    return result


def odd_ids(rnd, n):
    return [rnd.choice([rnd.randrange(-300, 300), rnd.randrange(1 << 40), -(1 << 63) + rnd.randrange(70), (1 << 63) - 1, None]) for _ in range(n)]


@pytest.mark.parametrize("seed, ids", [
    (1, lambda rnd: rnd.sample(range(20_000), 4_700)),  # three levels of blocks
    (2, lambda rnd: odd_ids(rnd, 900)),  # repeated, missing and extreme ids
    (3, lambda rnd: [7]),
])
def test_every_digest_equals_a_tree_built_in_memory(spark, seed, ids):
    rnd = random.Random(seed)
    rows = []
    for i in ids(rnd):
        text = rnd.choice([None, "", f"t{i}\nend", "é😀\n", f"{i}"])
        source = rnd.choice(["a", "a", "a", "a", "é", "", "z", None, f"s{rnd.randrange(12)}"])
        rows.append((i, source, rnd.choice(["de", None]), rnd.choice([3, None]), text,
                     text and text.replace("\n", "") if i is None or i % 2 else text, "extra", 1))
    got = dataset_manifest(spark.createDataFrame(rows, ROWS).repartition(5), "received").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))


def test_an_unchanged_copy_is_verified_and_an_empty_table_has_no_rows(spark):
    rows = spark.createDataFrame([(i, "a", "en", 1, f"text {i}", None, None, 0) for i in range(5)], ROWS)
    assert {r["verified"] for r in dataset_manifest(rows).collect()} == {True}
    assert dataset_manifest(rows.limit(0)).count() == 0


def test_positions_count_the_smaller_ids_of_a_tree(spark):
    rnd = random.Random(5)
    leaves = [(t, i, str(i)) for t in (None, "a", "b") for i in rnd.sample(range(-(10**12), 10**12), 300)]
    got = leaf_positions(spark.createDataFrame(leaves, "tree string, doc_id long, digest string")).collect()
    for tree in (None, "a", "b"):
        ids = sorted(i for t, i, _ in leaves if t == tree)
        assert {(r["doc_id"], r["position"], r["n"]) for r in got if r["tree"] == tree} == {(i, p, 300) for p, i in enumerate(ids)}
