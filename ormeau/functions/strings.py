"""String helpers: whitespace stripping, tokenizing and positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts: the characters a
# Python-style strip() removes.  Spark's trim() only removes U+0020.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Word-count tokens: one literal space, or one line break of any convention.
TOKEN_SEPARATOR = r" |\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_tokens(c: Column | str) -> Column:
    """Split text at every single space and every line break.

    Empty pieces are kept, so an empty line gives one empty token and a
    doubled space gives an empty token between the two words.
    """
    return F.split(_col(c), TOKEN_SEPARATOR, -1)


def split_fields(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited line at every separator, with no quoting rules."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def field(fields: Column | str, i: int) -> Column:
    """Zero-based field ``i`` stripped of Unicode whitespace; NULL past the end."""
    return strip_ws(F.get(_col(fields), F.lit(i)))
