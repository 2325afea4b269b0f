"""Clock-time conversion: 'h:m:s' text to seconds after midnight.

Three behaviours share one integer grammar (optional sign, ASCII digits,
surrounding Unicode whitespace ignored):

* strict    -- exactly three parts, hour 0-23, minute and second 0-59; a
               failing reading gets the first failing check as its status;
* indexed   -- the first three parts, extra parts ignored, no range checks;
* zipped    -- every part must parse, the first three are weighted
               3600/60/1, fewer parts simply contribute less.

``with_clock_values`` computes all three in stacked projections: the split
and the stripped parts are computed once and reused, since Spark keeps
projections apart when merging them would repeat costly expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ormeau.functions.numbers import INTEGER_PATTERN, is_integer_text
from ormeau.functions.strings import WHITESPACE, strip_ws

# Status values of strict validation, in the order the checks are applied.
STATUSES = ("format", "not_integer", "hour", "minute", "second", "ok")

# Weights of the hour, minute and second parts.
WEIGHTS = (3600, 60, 1)

OUTPUTS = ("clock_status", "strict_seconds", "indexed_seconds", "zipped_seconds")


def with_clock_values(df: DataFrame, hms: str = "hms") -> DataFrame:
    """Add clock_status, strict_seconds, indexed_seconds and zipped_seconds."""
    split = df.withColumn("_parts", F.split(F.col(hms), ":", -1))
    parts = split.select(
        "*",
        F.size("_parts").alias("_n"),
        *[strip_ws(F.get(F.col("_parts"), F.lit(i))).alias(f"_p{i}") for i in range(3)],
        F.forall(
            "_parts",
            lambda p: F.coalesce(F.btrim(p, F.lit(WHITESPACE)).rlike(INTEGER_PATTERN), F.lit(False))
            & F.btrim(p, F.lit(WHITESPACE)).try_cast("bigint").isNotNull(),
        ).alias("_all_int"),
    )
    values = parts.select(
        "*",
        *[is_integer_text(F.col(f"_p{i}")).alias(f"_ok{i}") for i in range(3)],
        *[F.col(f"_p{i}").try_cast("bigint").alias(f"_v{i}") for i in range(3)],
        *[F.col(f"_p{i}").try_cast("decimal(38,0)").alias(f"_d{i}") for i in range(3)],
    )

    def in_range(i: int, hi: int):
        return F.coalesce(F.col(f"_d{i}").between(0, hi), F.lit(False))

    status = (
        F.when(F.col(hms).isNull() | (F.col("_n") != 3), F.lit("format"))
        .when(~(F.col("_ok0") & F.col("_ok1") & F.col("_ok2")), F.lit("not_integer"))
        .when(~in_range(0, 23), F.lit("hour"))
        .when(~in_range(1, 59), F.lit("minute"))
        .when(~in_range(2, 59), F.lit("second"))
        .otherwise(F.lit("ok"))
    )
    # Parts are 64-bit numbers; only the sum, not each step towards it, has to be one too.
    v = [F.when(F.col(f"_ok{i}"), F.col(f"_v{i}")) for i in range(3)]
    terms = [v[i].cast("decimal(20,0)") * F.lit(WEIGHTS[i]).cast("decimal(4,0)") for i in range(3)]
    indexed = F.when(F.col("_n") >= 3, (terms[0] + terms[1] + terms[2]).try_cast("bigint"))
    zipped_sum = (
        F.when(F.col("_n") >= 3, terms[0] + terms[1] + terms[2]).when(F.col("_n") == 2, terms[0] + terms[1]).otherwise(terms[0])
    ).try_cast("bigint")
    zipped = F.when(F.col(hms).isNotNull() & F.col("_all_int"), zipped_sum)
    converted = values.select("*", status.alias("clock_status"), indexed.alias("indexed_seconds"),
                           zipped.alias("zipped_seconds"))
    strict = F.when(F.col("clock_status") == "ok", F.col("indexed_seconds"))
    helpers = ["_parts", "_n", "_all_int"] + [f"{p}{i}" for p in ("_p", "_ok", "_v", "_d") for i in range(3)]
    return converted.withColumn("strict_seconds", strict).drop(*helpers)
