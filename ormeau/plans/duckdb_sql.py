"""Building blocks for the DuckDB SQL that states, independently of Spark,
what each job returns.  The jobs' tests run that SQL over the same tables
(registered as views named after them) and compare results.

DuckDB's regular expressions are RE2: ``\\s`` and ``\\b`` are ASCII-only
there, so Unicode whitespace and word boundaries are spelled out.
"""

from __future__ import annotations

from ormeau.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ormeau.functions.strings import WHITESPACE

# A SQL string literal holding every Unicode whitespace character.
WS = "'" + WHITESPACE + "'"
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"
WORD_CHAR = r"[\pL\pM\p{Nd}_]"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def decimal(expr: str) -> str:
    """Double value of stripped text by the decimal grammar, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def integer_text(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{INTEGER_PATTERN}'), false)"


def district(commune: str) -> str:
    """District 1..20 from the first ordinal match, else the first bare number."""
    ordinal = f"regexp_extract({commune}, '([0-9]{{1,2}}){WS_CLASS}*[eE]', 1)"
    bare = f"regexp_extract({commune}, '(?:^|[^\\pL\\pM\\p{{Nd}}_])([0-9]{{1,2}})(?:$|[^\\pL\\pM\\p{{Nd}}_])', 1)"
    a = f"TRY_CAST(NULLIF({ordinal}, '') AS INTEGER)"
    b = f"TRY_CAST(NULLIF({bare}, '') AS INTEGER)"
    return f"(CASE WHEN {a} BETWEEN 1 AND 20 THEN {a} WHEN {b} BETWEEN 1 AND 20 THEN {b} END)"


def tree_records() -> str:
    """Parsed non-header tree lines, as a subquery."""
    f = "string_split(line, ';')"

    def fld(i: int) -> str:
        return strip(f"{f}[{i + 1}]")

    return f"""(SELECT line_id, file_name, line_no, line, len({f})::INTEGER AS n_fields,
        {fld(0)} AS gps, {fld(3)} AS commune, {fld(6)} AS address,
        {decimal(fld(7))} AS circumference, {decimal(fld(8))} AS height,
        {fld(8)} AS height_text, {fld(11)} AS genus, {fld(12)} AS species, {fld(14)} AS remarkable,
        {district(fld(3))} AS district
      FROM tree_lines WHERE line_no <> 1)"""


def tokens() -> str:
    """One row per word-count token, with its file, as a subquery."""
    return """(SELECT file_name, unnest(regexp_split_to_array(line, ' |\\r\\n|\\r|\\n')) AS word FROM text_lines)"""


def user_means() -> str:
    return "(SELECT user_id, avg(rating) AS user_mean FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)"


def residuals(source: str = "ratings") -> str:
    return f"""(SELECT r.*, r.rating - m.user_mean AS resid FROM {source} r
      JOIN (SELECT user_id, avg(rating) AS user_mean FROM {source} WHERE user_id IS NOT NULL GROUP BY user_id) m
      USING (user_id))"""


def film_stats(source: str = "ratings") -> str:
    return f"""(SELECT movie_id, n, resid_std, prop_pos, 1 - 2 * abs(prop_pos - 0.5) AS balance,
        resid_std * (1 - 2 * abs(prop_pos - 0.5)) AS controversy, mean_resid, min_resid, max_resid
      FROM (SELECT movie_id, count(*) AS n, stddev_samp(resid) AS resid_std,
              avg(CASE WHEN resid > 0 THEN 1.0 ELSE 0.0 END) AS prop_pos, avg(resid) AS mean_resid,
              min(resid) AS min_resid, max(resid) AS max_resid
            FROM {residuals(source)} WHERE movie_id IS NOT NULL GROUP BY movie_id))"""


def scores(min_n: int = 30, t: float = 0.75, source: str = "ratings") -> str:
    return f"""(SELECT * FROM {film_stats(source)}
      WHERE n >= {min_n} AND min_resid < -{t} AND max_resid > {t} AND resid_std IS NOT NULL)"""


def membership(keep_genreless: bool = True) -> str:
    """(movie_id, title, genre) per distinct genre; with ``keep_genreless`` a
    film with NULL genres has one row with a NULL genre, else none."""
    sql = """(SELECT movie_id, title, g.genre FROM (SELECT DISTINCT movie_id, title, genres FROM movies) c
      LEFT JOIN LATERAL (SELECT DISTINCT unnest(string_split(c.genres, '|')) AS genre) g ON true"""
    return sql + (")" if keep_genreless else " WHERE c.genres IS NOT NULL)")


def current() -> str:
    return """(SELECT user_id, movie_id,
        max_by(rating, (rated_at, ingested_at, rating)) AS rating,
        max(rated_at) AS rated_at,
        max_by(ingested_at, (rated_at, ingested_at, rating)) AS ingested_at,
        count(*) AS n_versions
      FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
      GROUP BY user_id, movie_id)"""


def clock_parts(expr: str = "hms") -> str:
    return f"string_split({strip(expr)}, ':')"
