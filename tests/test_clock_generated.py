"""The clock converters against a plain-Python statement of their rules, on
thousands of generated readings (signs, Unicode spaces, full-width and
non-ASCII digits, very long digit runs, missing and extra parts)."""

from __future__ import annotations

import random
import re

from ormeau.plans import clock

INT_TEXT = re.compile(r"[+-]?[0-9]+", re.ASCII)
LO, HI = -(2**63), 2**63 - 1


def is_int(p: str) -> bool:
    return INT_TEXT.fullmatch(p) is not None


def fits(v: int) -> bool:
    return LO <= v <= HI


def strict(hms):
    if hms is None:
        return None, "format"
    parts = [p.strip() for p in hms.strip().split(":")]
    if len(parts) != 3:
        return None, "format"
    if not all(is_int(p) for p in parts):
        return None, "not_integer"
    h, m, s = (int(p) for p in parts)
    if not 0 <= h <= 23:
        return None, "hour"
    if not 0 <= m <= 59:
        return None, "minute"
    if not 0 <= s <= 59:
        return None, "second"
    return 3600 * h + 60 * m + s, "ok"


def weighted(values):
    # Only the result has to fit in 64 bits.
    total = sum(v * w for v, w in zip(values, (3600, 60, 1)))
    if not fits(total):
        return None
    return total


def indexed(hms):
    if hms is None:
        return None
    parts = [p.strip() for p in hms.split(":")]
    if len(parts) < 3 or not all(is_int(p) for p in parts[:3]):
        return None
    values = [int(p) for p in parts[:3]]
    return weighted(values) if all(fits(v) for v in values) else None


def zipped(hms):
    if hms is None:
        return None
    parts = [p.strip() for p in hms.split(":")]
    if not all(is_int(p) and fits(int(p)) for p in parts):
        return None
    return weighted([int(p) for p in parts[:3]])


def generated_readings(n: int, seed: int = 7) -> list:
    """Made-up readings for this test, half near the valid form, half noisy."""
    rng = random.Random(seed)
    spaces = [" ", "\t", " ", "　", " ", ""]
    oddities = ["x", "8.5", "1_0", "８", "٣", "", "+", "-", "0" * 25 + "7", "9" * 19, "9223372036854775807"]

    def number():
        r = rng.random()
        if r < 0.6:
            return str(rng.randint(0, 99)).zfill(rng.choice([1, 2, 3]))
        if r < 0.75:
            return rng.choice(["+", "-"]) + str(rng.randint(0, 99))
        if r < 0.9:
            return str(rng.randint(0, 10 ** rng.randint(3, 19)))
        return rng.choice(oddities)

    out = []
    for _ in range(n):
        if rng.random() < 0.03:
            out.append(None)
            continue
        k = rng.choice([1, 2, 3, 3, 3, 3, 4, 5])
        parts = [rng.choice(spaces) + number() + rng.choice(spaces) for _ in range(k)]
        out.append(rng.choice(spaces) + ":".join(parts) + rng.choice(spaces))
    return out


def test_converters_follow_the_rules(spark):
    readings = generated_readings(4000)
    df = spark.createDataFrame([(i, "ST", h) for i, h in enumerate(readings)], "reading_id bigint, station string, hms string")
    strict_got = {r.reading_id: (r.seconds, r.status) for r in clock.validate_clock_readings(df).collect()}
    indexed_got = {r.reading_id: r.seconds for r in clock.clock_seconds_indexed(df).collect()}
    zipped_got = {r.reading_id: r.seconds for r in clock.clock_seconds_zipped(df).collect()}
    bad = [
        (h, strict_got[i], strict(h), indexed_got[i], indexed(h), zipped_got[i], zipped(h))
        for i, h in enumerate(readings)
        if strict_got[i] != strict(h) or indexed_got[i] != indexed(h) or zipped_got[i] != zipped(h)
    ]
    assert not bad, bad[:5]
    assert {s for _, s in strict_got.values()} == {"format", "not_integer", "hour", "minute", "second", "ok"}
