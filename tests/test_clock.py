"""The three clock converters on the published and hand-made readings."""

from __future__ import annotations

import pytest

from ormeau.plans import clock

# Made-up readings for these tests: (input, strict seconds or status, indexed, zipped).
CASES = [
    ("8:19:22", 29962, 29962, 29962),
    ("0:0:0", 0, 0, 0),
    ("1:0:0", 3600, 3600, 3600),
    ("0:1:0", 60, 60, 60),
    ("0:0:1", 1, 1, 1),
    ("23:59:59", 86399, 86399, 86399),
    ("12:30:45", 45045, 45045, 45045),
    ("+8: 19 :22", 29962, 29962, 29962),
    ("8:19", "format", None, 29940),
    ("1:2:3:4", "format", 3723, 3723),
    ("1:2:3:x", "format", 3723, None),
    ("25:xx:0", "not_integer", None, None),
    ("25:61:61", "hour", 93721, 93721),
    ("-1:0:0", "hour", -3600, -3600),
    ("0:60:60", "minute", 3660, 3660),
    ("0:0:60", "second", 60, 60),
    ("5", "format", None, 18000),
    ("", "format", None, None),
    (None, "format", None, None),
    ("08h19m22s", "format", None, None),
    ("1_0:0:0", "not_integer", None, None),
    ("８:19:22", "not_integer", None, None),
    ("8.5:0:0", "not_integer", None, None),
    ("000000000000000000000000000008:0:0", 28800, 28800, 28800),
    ("123456789012345678901234567890:0:0", "hour", None, None),
    ("9223372036854775807:0:0", "hour", None, None),
    ("  07:21:28 　", 26488, 26488, 26488),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(i, "ST-1", c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "reading_id bigint, station string, hms string")


def test_strict(readings):
    got = {r.reading_id: r for r in clock.validate_clock_readings(readings).collect()}
    for i, (hms, want, _, _) in enumerate(CASES):
        if isinstance(want, str):
            assert (got[i].status, got[i].seconds) == (want, None), hms
        else:
            assert (got[i].status, got[i].seconds) == ("ok", want), hms


def test_indexed(readings):
    got = {r.reading_id: r.seconds for r in clock.clock_seconds_indexed(readings).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_zipped(readings):
    got = {r.reading_id: r.seconds for r in clock.clock_seconds_zipped(readings).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_valid_times_agree_across_converters(spark):
    times = spark.range(0, 86400).selectExpr(
        "id AS reading_id", "'ST' AS station",
        "concat_ws(':', cast(id div 3600 AS string), cast((id div 60) % 60 AS string), cast(id % 60 AS string)) AS hms",
    )
    assert clock.clock_converter_comparison(times).count() == 0
    assert clock.validate_clock_readings(times).where("seconds != reading_id OR status != 'ok'").count() == 0


def test_status_counts_sum_to_readings(readings):
    total = sum(r.n_readings for r in clock.clock_status_counts(readings).collect())
    assert total == len(CASES)


def test_table_level_converters_keep_other_columns(spark):
    df = spark.createDataFrame([("a", "8:19"), ("b", "1:2:3")], "k string, t string")
    assert [tuple(r) for r in clock.validate_clock_times(df, "t").orderBy("k").collect()] == [
        ("a", "8:19", None, "format"), ("b", "1:2:3", 3723, "ok")]
    assert [r.seconds for r in clock.clock_to_seconds(df, "t", "zipped").orderBy("k").collect()] == [29940, 3723]
    assert [r.seconds for r in clock.clock_to_seconds(df, "t", "indexed").orderBy("k").collect()] == [None, 3723]
