"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from ormeau.functions.strings import (
    WHITESPACE,
    strip_ws,
    split_tokens,
    split_fields,
    field,
)
from ormeau.functions.numbers import (
    parse_decimal,
    parse_integer,
    is_integer_text,
    is_decimal_text,
)
from ormeau.functions.districts import district_of
from ormeau.functions.formatting import float_text
from ormeau.functions.clock import with_clock_values

__all__ = [
    "WHITESPACE",
    "strip_ws",
    "split_tokens",
    "split_fields",
    "field",
    "parse_decimal",
    "parse_integer",
    "is_integer_text",
    "is_decimal_text",
    "district_of",
    "float_text",
    "with_clock_values",
]
