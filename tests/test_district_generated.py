"""District tagging against Python's re module on generated commune texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ormeau.functions.districts import district_of

ORDINAL = re.compile(r"([0-9]{1,2})\s*[eE]")
BARE = re.compile(r"\b([0-9]{1,2})\b")


def expected(commune: str):
    for pattern in (ORDINAL, BARE):
        m = pattern.search(commune)
        if m and 1 <= int(m.group(1)) <= 20:
            return int(m.group(1))
    return None


def generated_communes(n: int, seed: int = 11) -> list[str]:
    """Made-up commune texts built from pieces of real-looking ones."""
    rng = random.Random(seed)
    pieces = ["PARIS", "Paris", "paris", "ARRDT", "BOIS", "DE", "BOULOGNE", "e", "E", "ER", "eme", "ème", "è", "é",
              "-", "/", "75016", "750", "0", "00", "007", "abc", "x1", "1x", "_3", "3_"]
    seps = [" ", "", "  ", " ", "\t", " "]
    out = []
    for _ in range(n):
        k = rng.randint(1, 5)
        words = [str(rng.randint(0, 130)) if rng.random() < 0.45 else rng.choice(pieces) for _ in range(k)]
        text = ""
        for w in words:
            text += w + rng.choice(seps)
        out.append(text)
    return out


def test_district_rule_matches_python_re(spark):
    communes = generated_communes(3000)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(communes)], "i int, c string")
    got = {r.i: r.d for r in df.select("i", district_of(F.col("c")).alias("d")).collect()}
    bad = [(c, got[i], expected(c)) for i, c in enumerate(communes) if got[i] != expected(c)]
    assert not bad, bad[:5]
    assert len({v for v in got.values() if v is not None}) == 20
