"""Number grammar and word normalization against plain-Python statements of
the rules, on generated inputs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ormeau.functions.numbers import parse_decimal
from ormeau.plans import words

DECIMAL = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity)", re.ASCII | re.IGNORECASE)


def expected_decimal(text: str):
    return float(text) if DECIMAL.fullmatch(text) else None


def generated_numbers(n: int, seed: int = 3) -> list[str]:
    """Made-up height and girth texts: valid forms and the usual dirt."""
    rng = random.Random(seed)
    dirt = ["n/a", "NaN", "nan", "12,5", "", "1d", "1f", "0x1p3", "1_0", "١٢", "１２", "--1", "1e", "e5", ".", "+.", "inf",
            "-Infinity", "INF", "infinit", "1e400", "5.", ".5", "+0", "-0.0"]
    out = []
    for _ in range(n):
        if rng.random() < 0.3:
            out.append(rng.choice(dirt))
            continue
        s = rng.choice(["", "+", "-"]) + str(rng.randint(0, 10 ** rng.randint(0, 6)))
        if rng.random() < 0.4:
            s += "." + str(rng.randint(0, 999))
        if rng.random() < 0.2:
            s += rng.choice(["e", "E"]) + rng.choice(["", "+", "-"]) + str(rng.randint(0, 30))
        out.append(s)
    return out


def test_decimal_grammar_matches_python_float(spark):
    texts = generated_numbers(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = expected_decimal(t)
        if want is None or got[i] is None:
            assert got[i] == want, t
        elif math.isinf(want):
            assert got[i] == want, t
        else:
            assert math.isclose(got[i], want, rel_tol=1e-15, abs_tol=0.0), t


def expected_normalized(lines: list[str]) -> Counter:
    counts = Counter()
    for line in lines:
        for piece in line.split():
            chars = list(piece)
            while chars and not chars[0].isalnum():
                chars.pop(0)
            while chars and not chars[-1].isalnum():
                chars.pop()
            if chars:
                counts["".join(chars).lower()] += 1
    return counts


def generated_lines(n: int, seed: int = 5) -> list[str]:
    """Made-up lines of invented words with accents, punctuation and odd spacing."""
    rng = random.Random(seed)
    stems = ["mot", "Mot", "MOT", "été", "Été", "ça", "l'eau", "film-noir", "naïve", "œuvre", "x2", "2024"]
    wraps = [("", ""), ("« ", " »"), ("", ","), ("", "."), ("(", ")"), ("\"", "\""), ("", "!?"), ("-", "-")]
    gaps = [" ", "  ", "\t", " ", " — ", " "]
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 8)):
            a, b = rng.choice(wraps)
            parts.append(a + rng.choice(stems) + b)
        out.append(rng.choice(["", " "]) + rng.choice(gaps).join(parts) + rng.choice(["", " ", "\t"]))
    return out


def test_normalized_words_match_python(spark):
    lines = generated_lines(1500)
    df = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(lines)],
                               "line_id bigint, file_name string, line_no bigint, line string")
    got = {r.word: r["count"] for r in words.word_count_normalized(df).collect()}
    assert got == dict(expected_normalized(lines))


def test_tokens_match_python_split(spark):
    lines = generated_lines(800, seed=9) + ["a\r\nb", "c\rd\ne", ""]
    df = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(lines)],
                               "line_id bigint, file_name string, line_no bigint, line string")
    want = Counter(tok for line in lines for tok in re.split(r" |\r\n|\r|\n", line))
    assert {r.word: r["count"] for r in words.word_count(df).collect()} == dict(want)
