"""Word frequency jobs over ``text_lines`` (line_id, file_name, line_no, line).

A token is a piece of a line split at every single space (U+0020) and every
line break; empty pieces count, and tokens compare exactly (case, accents,
punctuation and tabs kept).  The normalized variant folds case and strips
surrounding punctuation instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.functions.strings import WHITESPACE, split_tokens
from ormeau.operators.ranking import top_k
from ormeau.plans import duckdb_sql
from ormeau.sources.tables import read_table

# Runs of any Unicode whitespace character (Python's str.isspace() set).
WHITESPACE_RUN = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
# Leading or trailing characters that are neither letters nor digits.
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (column ``word``), with ``keep`` columns carried along."""
    return lines.select(*keep, F.explode(split_tokens(F.col("line"))).alias("word"))


def word_frequencies(df: DataFrame, text: str = "line", min_count: int | None = None) -> DataFrame:
    """Occurrences of each token of column ``text`` (word, count), optionally
    keeping tokens seen at least ``min_count`` times."""
    counts = df.select(F.explode(split_tokens(F.col(text))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts if min_count is None else counts.where(F.col("count") >= min_count)


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token; counts sum to the token total.

    Map-side partial aggregation collapses frequent tokens (the empty token,
    stop words) before the shuffle.
    """
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_min_count(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Word count keeping tokens seen at least ``min_count`` times."""
    return word_count(lines).where(F.col("count") >= min_count)


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Token occurrences per (file_name, word)."""
    return tokens(lines, ("file_name",)).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by code point order."""
    ranked = top_k(word_count(lines), [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rk").cast("int"), "word", "count").orderBy("rk")


# A piece with at least one letter or digit keeps a non-empty word.
HAS_ALNUM = r"[\p{L}\p{N}]"


def normalized_words(lines: DataFrame) -> DataFrame:
    """Lower-cased words: lines split at whitespace runs, surrounding
    non-alphanumeric characters removed, empty pieces dropped.

    Pieces without a letter or digit are dropped before normalizing (they
    are exactly the ones that would become empty), so the filter tests the
    raw piece and each kept piece is normalized once.  Each letter is lowered
    by itself: a final capital sigma becomes a plain one, and a dotted capital I
    gets no combining dot.
    """
    pieces = lines.select(F.explode(F.split(F.col("line"), WHITESPACE_RUN, -1)).alias("piece"))
    return pieces.where(F.col("piece").rlike(HAS_ALNUM)).select(
        F.lower(F.translate(F.regexp_replace("piece", EDGE_PUNCTUATION, ""), "\u03a3\u0130", "\u03c3i")).alias("word")
    )


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Counts of normalized words ('Mot,' and 'mot' are one word)."""
    return normalized_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens (relative standard deviation
    ``rsd``) and the exact token total, in one mergeable aggregate."""
    return tokens(lines).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_top_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Tokens holding at least ``support`` of all tokens, with estimated counts.

    One frequent-items sketch per task, merged at the end, follows ``10 / support``
    tokens at a time, however many there are.  A count is then off by less than a
    quarter of ``support * total``.  Tokens are reported from three quarters of the
    support on: none that reaches it is missed, and none below half of it appears.
    """
    most, followed = math.ceil(4 / (3 * support)), math.ceil(10 / support)
    sketch = tokens(lines).agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(followed)).alias("top"), F.count(F.lit(1)).alias("total"))
    return sketch.select("total", F.inline("top").alias("word", "est_count")).where(
        F.col("est_count") >= 0.75 * support * F.col("total")).select("word", "est_count")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "text_lines"))


def word_count_min_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_min_count(read_table(spark, data_dir, "text_lines"))


def word_count_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_by_file(read_table(spark, data_dir, "text_lines"))


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(read_table(spark, data_dir, "text_lines"))


def word_count_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_normalized(read_table(spark, data_dir, "text_lines"))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, data_dir, "text_lines"))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(read_table(spark, data_dir, "text_lines"))


# DuckDB statements of what the jobs above return, over a view ``text_lines``.
_TOKENS = duckdb_sql.tokens()

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word"

WORD_COUNT_MIN_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word HAVING count(*) >= 5"

WORD_COUNT_BY_FILE_SQL = f"SELECT file_name, word, count(*) AS count FROM {_TOKENS} GROUP BY file_name, word"

TOP_WORDS_SQL = f"""SELECT rk::INTEGER AS rk, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rk
  FROM (SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word)) WHERE rk <= 100 ORDER BY rk"""

WORD_COUNT_NORMALIZED_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT lower(regexp_replace(piece, '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g')) AS word
  FROM (SELECT unnest(regexp_split_to_array(line, '{duckdb_sql.WS_CLASS}+')) AS piece FROM text_lines))
WHERE word <> '' GROUP BY word"""
