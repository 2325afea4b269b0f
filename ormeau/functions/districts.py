"""Paris district (arrondissement) detection in free-text commune fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one- or two-digit number followed by an optional space run and 'e'/'E'
# ('16E', '1ER', '4 e'); digits are ASCII, \s is Unicode whitespace.
ORDINAL_PATTERN = r"(?U)([0-9]{1,2})\s*[eE]"
# A stand-alone one- or two-digit number ('Paris 7'), with Unicode word bounds.
BARE_NUMBER_PATTERN = r"(?U)\b([0-9]{1,2})\b"


# Texts a one- or two-digit match may take for districts 1..20 ('7', '07', '20').
DISTRICT_TEXTS = {**{str(n): n for n in range(1, 21)}, **{f"{n:02d}": n for n in range(1, 10)}}


def _district_lookup() -> Column:
    return F.create_map(*[x for k, v in DISTRICT_TEXTS.items() for x in (F.lit(k), F.lit(v))])


def district_of(commune: Column) -> Column:
    """District 1 to 20 named in ``commune``, else NULL.

    Only the first match of each pattern is considered: the ordinal form
    first, then a bare number; a match outside 1..20 falls through.  The
    matched text is looked up in a literal map, so each pattern's regular
    expression runs once per evaluation.
    """
    lookup = _district_lookup()
    return F.coalesce(
        F.try_element_at(lookup, F.regexp_extract(commune, ORDINAL_PATTERN, 1)),
        F.try_element_at(lookup, F.regexp_extract(commune, BARE_NUMBER_PATTERN, 1)),
    ).cast("int")
