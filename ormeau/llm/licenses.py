"""Finding licence notices in documents with ordered signature rules.

Texts are reduced to lower-case words separated by single spaces.  A few
anchor words ("license", "cc", "gpl", ...) decide where anything is looked
for at all; around each anchor, only rules whose keyword stands nearby are
matched.  A rule marks its anchor with "@", so every occurrence of the anchor
yields its own match.  Overlapping matches are then resolved: a match inside
another one goes, and of two that overlap partly the one with the higher
priority stays.

Everything is a Spark SQL expression over one row; no row is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table, text_or_empty

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words around which rules are tried, and how many words to each side.
ANCHORS = ("license", "licence", "licenses", "licences", "licensed", "cc", "gpl", "lgpl", "agpl", "spdx",
           "cc0", "apache", "mpl", "bsd", "unlicense", "hereby", "redistribution", "unencumbered", "altered",
           "gplv2", "gplv3", "lgplv2", "lgplv3", "agplv3")
REACH = 14


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches lower-case words with "@" before the anchor word;
    ``keyword`` has words, separated by spaces, of which every match has one."""

    label: str
    keyword: str
    pattern: str
    priority: int


# Phrases that always count, whatever else overlaps them.
PHRASES = (
    Rule("mit", "mit", "under the mit @license", 100),
    Rule("apache-2", "apache", "apache @license version 2", 100),
    Rule("cc-by-nc", "nc", "@cc by nc", 100),
)

CC_BY = "(?:creative commons|cc) attribution"
CC_VERSION = "(?: [0-9] [0-9])?(?: international| unported| generic)?"

# label, keyword, the name as it is written before "license", its SPDX identifier as words
NAMED_LICENSES = (
    ("mit", "mit expat", "mit(?: x11)?|expat", "mit"),
    ("mit-0", "attribution", "mit no attribution", "mit 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?= @licen[cs]e (?:version )?1 1)", "apache 1 1"),
    ("apache-2", "apache", "apache(?: software)?", "apache 2 0"),
    ("bsd-2-clause", "2", "(?:simplified |freebsd )?bsd 2 clause|2 clause bsd", "bsd 2 clause"),
    ("bsd-3-clause", "3", "(?:new |revised )?bsd 3 clause|3 clause bsd", "bsd 3 clause"),
    ("bsd-4-clause", "4", "(?:original )?bsd 4 clause|4 clause bsd", "bsd 4 clause"),
    ("bsd", "bsd", "(?:new |revised |simplified |original )?bsd", "0bsd"),
    ("isc", "isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("boost-1", "boost", "boost(?: software)?", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("mpl-1.1", "mozilla", "mozilla public(?= @licen[cs]e (?:version )?1 1)", "mpl 1 1"),
    ("mpl-2", "mozilla", "mozilla public", "mpl 2 0"),
    ("epl-1", "eclipse", "eclipse public(?= @licen[cs]e (?:version )?1)", "epl 1 0"),
    ("epl-2", "eclipse", "eclipse public", "epl 2 0"),
    ("eupl", "union", "european union public", "eupl 1 2"),
    ("cddl", "development", "common development and distribution", "cddl 1 0"),
    ("cpl", "common", "common public", "cpl 1 0"),
    ("ipl", "ibm", "ibm public", "ipl 1 0"),
    ("artistic-1", "artistic", "artistic(?= @licen[cs]e (?:version )?1)", "artistic 1 0"),
    ("artistic-2", "artistic", "(?:the|perl) artistic|artistic(?= @licen[cs]e (?:version )?2)", "artistic 2 0"),
    ("python", "python", "python(?: software foundation)?", "psf 2 0"),
    ("php", "php", "php", "php 3 01"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("w3c", "w3c", "w3c(?: software)?", "w3c"),
    ("ms-pl", "microsoft", "microsoft public", "ms pl"),
    ("ms-rl", "reciprocal", "microsoft reciprocal", "ms rl"),
    ("ofl", "font", "(?:sil )?open font", "ofl 1 1"),
    ("odbl", "database", "open (?:data commons open )?database", "odbl 1 0"),
    ("odc-by", "commons", "open data commons attribution", "odc by 1 0"),
    ("osl-3", "software", "open software", "osl 3 0"),
    ("afl-3", "academic", "academic free", "afl 3 0"),
    ("ecl-2", "educational", "educational community", "ecl 2 0"),
    ("fdl", "documentation", "gnu free documentation", "gfdl 1 3"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public(?= @licen[cs]e (?:version |v)?2)", "lgpl 2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public(?= @licen[cs]e (?:version |v)?3)", "lgpl 3 0"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public", "lgpl"),
    ("lgpl-2", "library", "(?:gnu )?library general public", "lgpl 2 0"),
    ("agpl-3", "affero", "(?:gnu )?affero general public", "agpl 3 0"),
    ("gpl-2", "general", "(?:gnu )?general public(?= @licen[cs]e (?:version |v)?2)", "gpl 2 0"),
    ("gpl-3", "general", "(?:gnu )?general public(?= @licen[cs]e (?:version |v)?3)", "gpl 3 0"),
    ("gpl", "general", "(?:gnu )?general public", "gpl"),
    ("cc0", "zero cc0", "(?:(?:creative commons|cc) zero|cc0)(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by", "attribution", f"{CC_BY}{CC_VERSION}", "cc by 4 0"),
    ("cc-by-sa", "sharealike share", f"{CC_BY} share ?alike{CC_VERSION}", "cc by sa 4 0"),
    ("cc-by-nc", "noncommercial non", f"{CC_BY} non ?commercial{CC_VERSION}", "cc by nc 4 0"),
    ("cc-by-nd", "noderivatives noderivs no", f"{CC_BY} no ?deriv(?:ative)?s{CC_VERSION}", "cc by nd 4 0"),
    ("cc-by-nc-sa", "sharealike share", f"{CC_BY} non ?commercial share ?alike{CC_VERSION}", "cc by nc sa 4 0"),
    ("cc-by-nc-nd", "noncommercial non", f"{CC_BY} non ?commercial no ?deriv(?:ative)?s{CC_VERSION}", "cc by nc nd 4 0"),
)

# How a notice goes on around a licence name: keyword (None: the licence's own), pattern, priority.
NOTICE_FORMS = (
    (None, "(?:licensed|released|distributed|published|available|provided|used) (?:only )?under (?:the )?(?:terms of )?(?:an? |the )?(?:{name}) @licen[cs]e", 90),
    (None, "(?:subject to|covered by|governed by|see) (?:the )?(?:terms of )?(?:the )?(?:{name}) @licen[cs]e", 80),
    (None, "(?:{name}) @licen[cs]e(?: (?:version |v)?[0-9]+(?: [0-9]+)?)?(?: or (?:any )?later(?: version)?)?", 70),
    (None, "@licen[cs]e (?:name |type |is )?(?:the )?(?:{name})", 50),
    (None, "@licensed under (?:the )?(?:terms of )?(?:an? |the )?(?:{name})(?: (?:version |v)?[0-9]+(?: [0-9]+)?)?", 60),
    ("spdx", "@spdx license identifier {spdx}", 95),
)

SHORT_NAMES = (
    Rule("cc-by-nc-sa", "sa", "@cc by nc sa(?: [0-9] [0-9])?", 85),
    Rule("cc0", "cc0", "@cc0(?: 1 0)?(?: universal)?", 75),
    Rule("apache-2", "2 v2 0", "@apache (?:(?:version )?v?2 0|version v?2|v2)", 75),
    Rule("mpl-2", "mpl", "@mpl (?:version |v)?2(?: 0)?", 75),
    Rule("mpl-1.1", "mpl", "@mpl (?:version |v)?1 1", 75),
    Rule("bsd-2-clause", "2", "@bsd 2 clause|2 clause @bsd", 75),
    Rule("bsd-3-clause", "3", "@bsd 3 clause|3 clause @bsd", 75),
    Rule("bsd-4-clause", "4", "@bsd 4 clause|4 clause @bsd", 75),
    Rule("unlicense", "unlicense", "the @unlicense", 70),
    Rule("cc-by-nc-nd", "nd", "@cc by nc nd(?: [0-9] [0-9])?", 85),
    Rule("cc-by-nc", "nc", "@cc by nc(?: [0-9] [0-9])?", 80),
    Rule("cc-by-sa", "sa", "@cc by sa(?: [0-9] [0-9])?", 80),
    Rule("cc-by-nd", "nd", "@cc by nd(?: [0-9] [0-9])?", 80),
    Rule("cc-by", "by", "@cc by [0-9] [0-9]", 60),
    Rule("cc-by", "by", "(?:licen[cs]e|(?:available|licen[cs]ed|published|released|shared) (?:as|under)(?: an?| the)?) @cc by", 60),
    Rule("gpl-2", "gpl", "(?:gnu )?@gpl (?:version |v)?2(?: 0)?(?: only| or later)?", 75),
    Rule("gpl-3", "gpl", "(?:gnu )?@gpl (?:version |v)?3(?: 0)?(?: only| or later)?", 75),
    Rule("gpl", "gpl", "(?:gnu )?@gpl", 40),
    Rule("lgpl", "lgpl", "(?:gnu )?@lgpl(?: (?:version |v)?[23](?: [01])?)?", 75),
    *[Rule(f"{name}-{version}", f"{name}v{version}", f"@{name}v{version}(?: [01])?(?: only| or (?:any )?later(?: version)?)?", 75)
      for name, version in (("gpl", 2), ("gpl", 3), ("lgpl", 2), ("lgpl", 3), ("agpl", 3))],
    *[Rule(label, name, f"{name} @licensed", 70) for label, name in (("mit", "mit"), ("apache-2", "apache"), ("bsd", "bsd"))],
    Rule("agpl-3", "agpl", "(?:gnu )?@agpl(?: (?:version |v)?3(?: 0)?)?", 75),
)


# Sentences of the licences' own texts, which often stand without the licence's name.
BODY_TEXTS = (
    Rule("mit", "granted", "permission is @hereby granted free of charge to any person obtaining a copy", 90),
    Rule("boost-1", "granted", "permission is @hereby granted free of charge to any person or organization obtaining", 90),
    Rule("isc", "fee", "for any purpose with or without fee is @hereby granted", 90),
    Rule("bsd", "binary", "@redistribution and use in source and binary forms with or without modification", 90),
    Rule("unlicense", "public", "this is free and @unencumbered software released into the public domain", 90),
    Rule("zlib", "source", "@altered source versions must be plainly marked as such", 90),
)


# Names that are everyday words, or those of other things, say nothing after the word "license".
EVERYDAY_NAMES = frozenset(("artistic-1", "artistic-2", "php", "python", "ruby"))


def signature_rules() -> list[Rule]:
    """Every rule, in order: the fixed phrases, then each notice form of each licence."""
    rules = [*PHRASES, *SHORT_NAMES, *BODY_TEXTS]
    for label, keyword, name, spdx in NAMED_LICENSES:
        for form_keyword, form, priority in NOTICE_FORMS:
            if label in EVERYDAY_NAMES and form.startswith("@licen[cs]e"):
                continue
            pattern = form.format(name=name, spdx=spdx)
            rules.append(Rule(label, form_keyword or keyword, pattern, priority))
    return rules


def _rules_column(rules: list[Rule]) -> Column:
    return F.array(*[
        F.struct(
            F.lit(n).alias("rule"), F.lit(r.label).alias("label"), F.lit(keyword).alias("keyword"),
            F.lit(rf"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"), F.lit(r.priority).alias("priority"))
        for n, r in enumerate(rules) for keyword in r.keyword.split()
    ])


def _matches_at(words: Column, at: Column, rules: Column) -> Column:
    """Matches of every rule that takes the anchor at the 0-based index ``at``."""
    first = F.greatest(at - REACH, F.lit(0))
    before = F.slice(words, first + 1, at - first)
    after = F.slice(words, at + 1, F.lit(REACH + 1))
    around = F.concat_ws(" ", before, F.concat(F.lit("@"), F.array_join(after, " ")))
    nearby = F.filter(rules, lambda r: F.array_contains(before, r["keyword"]) | F.array_contains(after, r["keyword"]))
    found = F.transform(nearby, lambda r: F.struct(F.regexp_substr(around, r["pattern"]).alias("match"), r.alias("by")))

    def span(m: Column) -> Column:
        start = at - (F.size(F.split(F.substring_index(m["match"], "@", 1), " ")) - 1)
        end = start + F.size(F.split(m["match"], " "))
        return F.struct(
            start.cast("long").alias("start"), (-end).cast("long").alias("minus_end"), (-m["by"]["priority"]).alias("minus_priority"),
            m["by"]["rule"].alias("rule"), m["by"]["label"].alias("label"))

    return F.transform(F.filter(found, lambda m: m["match"].isNotNull()), span)


def _resolved(matches: Column) -> Column:
    """Sorted matches without those that lie in another one or overlap a stronger one."""
    empty = F.filter(matches, lambda m: F.lit(False))

    def step(kept: Column, m: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (m["start"] >= -last["minus_end"])
        inside = m["minus_end"] >= last["minus_end"]
        weaker = m["minus_priority"] >= last["minus_priority"]
        return (
            F.when(apart, F.concat(kept, F.array(m)))
            .when(inside | weaker, kept)
            .otherwise(F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(m)))
        )

    return F.aggregate(matches, empty, step)


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with its licence notices.

    Columns: the id, ``n_words``, ``phrases`` (every place of a fixed phrase)
    and ``notices`` (what is left of all matches once overlaps are resolved),
    both arrays of (start, minus_end, minus_priority, rule, label) in word
    positions from 0.  A null or empty text has no words and empty arrays;
    other input columns are ignored.
    """
    rules = _rules_column(signature_rules())
    spaced = documents.select(
        F.col(id_column).alias("doc_id"),
        F.btrim(F.regexp_replace(text_or_empty(text_column), SEPARATORS, " "), F.lit(" ")).alias("spaced"),
    )
    gate = "(?i)(?<![^ ])(?:" + "|".join(ANCHORS) + ")(?![^ ])"
    words = spaced.select(
        "doc_id",
        F.when(F.col("spaced") == "", F.lit(0))
        .otherwise(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.when(F.col("spaced").rlike(gate), F.split(F.translate("spaced", UPPER, LOWER), " "))
        .otherwise(F.array().cast("array<string>")).alias("words"),
    )
    anchors = F.array(*[F.lit(a) for a in ANCHORS])
    places = F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains(anchors, w), i)), lambda i: i.isNotNull())
    placed = words.select("doc_id", "n_words", "words", places.alias("places"))
    matched = placed.select(
        "doc_id", "n_words",
        F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda i: _matches_at(F.col("words"), i, rules)))))
        .alias("matches"))
    return matched.select(
        "doc_id", "n_words",
        F.filter("matches", lambda m: m["rule"] < len(PHRASES)).alias("phrases"),
        _resolved(F.col("matches")).alias("notices"))


def license_summary(scanned: DataFrame) -> DataFrame:
    """Counts, extreme positions and labels of each scanned document.

    ``score`` is the priority of the strongest notice as a share of 100, 0
    without any.  Positions are null where no fixed phrase was found.
    """
    starts = F.transform("phrases", lambda m: m["start"])
    fixed = F.array_distinct(F.transform("phrases", lambda m: m["label"]))
    every = F.array_union(fixed, F.transform("notices", lambda m: m["label"]))
    strongest = F.array_max(F.transform(F.concat("phrases", "notices"), lambda m: -m["minus_priority"]))
    return scanned.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(fixed), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce(strongest / 100, F.lit(0.0)).cast("double").alias("score"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return license_summary(scan_licenses(read_text_table(spark, data_dir, "documents")))
