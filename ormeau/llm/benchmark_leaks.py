"""Benchmark items that documents contain, also with other numbers and names.

Texts become templates: numbers, units after a number, and capitalised words
inside a sentence are replaced by typed placeholders.  Runs of five template
words of the documents are hash-joined with those of the benchmark.  A word
that opens a sentence may be a name or not, so such runs are joined both ways.  A
document has an item if it holds enough of the item's runs and fills its
slots consistently, so that one value of the item always stands for one value
of the document.  Both are checked for each occurrence by itself: a document may
hold an item several times, each time with other values.

Before the join, each document's runs are looked up in a fixed-size map of
the benchmark's hashes, so only likely matches leave their row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table, text_or_empty
from ormeau.sources.sinks import stored

RUN_WORDS = 5
MIN_SHARE = 0.8
MIN_AGREEMENT = 0.8
MAP_SIZE = 1 << 20

UNITS = tuple("""
mm cm m km mg g kg t ml cl l ms s min h percent inch inches foot feet yard yards mile miles ounce ounces pound pounds ton tons
second seconds minute minutes hour hours day days week weeks month months year years meter meters metre metres kilometer kilometers
kilometre kilometres gram grams kilogram kilograms liter liters litre litres degree degrees dollar dollars cent cents euro euros
watt watts volt volts mph kmh
""".split())

NAME = "\x01"  # stands before a capitalised word that doesn't open a sentence
OPENING = NAME * 2  # stands before one that does, and may be a name


def _template_words(text: Column) -> Column:
    """Lower-case words, with ``NAME`` before names and ``OPENING`` before other capitalised words."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{Nd},;:]\s)(?=\p{Lu}\p{Ll})", NAME)
    named = F.regexp_replace(named, r"(?<![\p{L}\p{M}\p{N}\x01])(?=\p{Lu}\p{Ll})", OPENING)
    plain = F.btrim(F.lower(F.regexp_replace(named, r"[^\p{L}\p{M}\p{N}\x01]+", " ")), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")  # a text without words splits into one empty string


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _template(word: Column, before: Column) -> Column:
    """The placeholder of a name, number or unit, else the word."""
    return (
        F.when(word.startswith(OPENING), F.ltrim(word, F.lit(NAME)))
        .when(word.startswith(NAME), F.lit("<name>"))
        .when(_is_number(word), F.lit("<number>"))
        .when(_is_number(before) & word.isin(*UNITS), F.lit("<unit>"))
        .otherwise(word))


def _runs(texts: DataFrame, id_column: str) -> DataFrame:
    """Each text's words, their templates, and the hash of the run that starts at each word.

    A run of placeholders alone says nothing, so it has the hash of its values.
    Whether a run's first word is a name depends on what stands before the
    run, so that word counts as written.  In ``open_templates`` and
    ``open_runs``, every capitalised word counts as a name, wherever it stands.
    """
    words = texts.select(F.col(id_column).cast("long").alias(id_column), _template_words(text_or_empty()).alias("words"))
    templates = words.select(id_column, "words", F.transform(
        "words", lambda w, i: _template(w, F.coalesce(F.get("words", i - 1), F.lit("")))).alias("templates"))
    templates = templates.select("*", F.zip_with(
        "words", "templates", lambda w, t: F.when(w.startswith(NAME), F.lit("<name>")).otherwise(t)).alias("open_templates"))
    first = F.slice("words", F.lit(1), F.greatest(F.size("words") - (RUN_WORDS - 1), F.lit(0)))

    def hashed(column: str, name: Column | None) -> Column:
        def run(w: Column, i: Column) -> Column:
            as_written = F.when(_is_number(w), F.lit("<number>")).otherwise(F.ltrim(w, F.lit(NAME)))
            start = as_written if name is None else F.when(w.startswith(NAME), name).otherwise(as_written)
            others = [F.get(column, i + k) for k in range(1, RUN_WORDS)]
            no_words = reduce(Column.__and__, [t.startswith("<") for t in (*others, start)])
            as_it_stands = F.xxhash64(F.lit("exact"), w, *[F.get("words", i + k) for k in range(1, RUN_WORDS)])
            return F.when(no_words, as_it_stands).otherwise(F.xxhash64(start, *others))
        return F.transform(first, run)

    return templates.select("*", hashed("templates", None).alias("runs"), hashed("open_templates", F.lit("<name>")).alias("open_runs"))


def _run_rows(runs: DataFrame, id_column: str, prefix: str, wanted=None) -> DataFrame:
    """One row per run that ``wanted`` accepts: its hash, place, words, and which of them fill slots.

    A run that has another hash with every capitalised word as a name gives a
    second row, marked ``open``; ``own`` is the first hash in both.
    """
    def found(column: str, is_open: bool) -> Column:
        rows = F.transform(column, lambda h, i: F.struct(h.alias("run"), i.alias("at"), F.lit(is_open).alias("open")))
        return F.filter(rows, lambda r: wanted(r["run"])) if wanted else rows

    both = F.concat(found("runs", False), F.filter(found("open_runs", True), lambda r: r["run"] != F.get("runs", r["at"])))
    rows = runs.select(id_column, F.explode(F.transform(both, lambda r: F.struct(
        r["run"].alias("run"), r["at"].alias("at"), r["open"].alias("open"), F.get("runs", r["at"]).alias("own"),
        F.transform(F.slice("words", r["at"] + 1, F.lit(RUN_WORDS)), lambda w: F.ltrim(w, F.lit(NAME))).alias("words"),
        F.when(r["open"], F.slice("open_templates", r["at"] + 1, F.lit(RUN_WORDS)))
        .otherwise(F.slice("templates", r["at"] + 1, F.lit(RUN_WORDS))).alias("templates")))).alias("r"))
    return rows.select(id_column, F.col("r.run").alias("run"), *[
        F.col(f"r.{c}").alias(f"{prefix}_{c}") for c in ("at", "open", "own", "words", "templates")])


def _place(run: Column) -> Column:
    return run.bitwiseAND(F.lit(MAP_SIZE - 1))


def _hash_map(items: DataFrame) -> Column:
    """A bit for each place of the map, 64 in a number: 1 if an item's run falls there.

    Plans spell out their constants, so the map is kept short.
    """
    places = np.zeros(MAP_SIZE, np.uint8)
    for row in items.select(_place(F.col("run")).alias("place")).distinct().toLocalIterator():
        places[row["place"]] = 1
    numbers = np.packbits(places, bitorder="little").view("<i8")
    return F.split(F.lit(",".join(map(str, numbers.tolist()))), ",").cast("array<long>")


def _in_map(places: Column, run: Column) -> Column:
    return F.getbit(F.get(places, F.shiftright(_place(run), 6).cast("int")), run.bitwiseAND(F.lit(63)).cast("int")) == 1


def _occurrences() -> Column:
    """The occurrences that a run may belong to, by how far it is shifted against the item.

    Runs with the same shift form one; so do those whose shifts differ by up
    to a quarter of the item, as after an added word (two rows of overlapping
    ranges, so that no border parts them); and so do all of the document, for
    an item with something longer in between.  Each is looked at without
    and with the runs that take every capitalised word as a name.
    """
    reach = F.greatest(F.floor(F.col("n_item_runs") / 4), F.lit(1))
    starts = (F.col("shift"), F.floor(F.col("shift") / (2 * reach)), F.floor((F.col("shift") + reach) / (2 * reach)), F.lit(0))
    strict, every = [F.array(*[
        F.struct(F.lit(is_open).alias("open"), F.lit(k).alias("kind"), start.cast("long").alias("start")) for k, start in enumerate(starts)])
        for is_open in (False, True)]
    return F.when(F.col("open"), every).otherwise(F.concat(strict, every))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                    min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """(doc_id, item_id) of every benchmark item that a document contains.

    Further columns: ``n_runs`` of the item that were found, their ``share`` of
    all its runs, ``slot_agreement`` (the share of slot values that map to one
    value each) and ``verbatim`` (all slots are filled as in the item).  Items
    of fewer than five words have no run and are never found, and neither are
    rows without an id.  One occurrence that passes is enough; the figures are
    those of the best one, verbatim ones first.
    """
    items = stored(_run_rows(_runs(benchmark.where("item_id IS NOT NULL"), "item_id"), "item_id", "item"), "benchmark-runs")
    places = _hash_map(items)
    runs = _runs(documents.where("doc_id IS NOT NULL"), "doc_id")
    likely = _run_rows(runs, "doc_id", "doc", lambda h: _in_map(places, h))
    matched = stored(likely, "likely-runs").join(items, "run")
    slots = F.filter(
        F.zip_with(
            F.arrays_zip("item_words", "item_templates"), "doc_words",
            lambda i, d: F.when(i["item_templates"].startswith("<"), F.struct(i["item_words"].alias("item"), d.alias("doc")))),
        lambda s: s.isNotNull())
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_own").alias("n_item_runs"))
    aligned = matched.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"),
                              (F.col("doc_open") | F.col("item_open")).alias("open")).agg(
        F.collect_set("item_own").alias("runs"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    found = aligned.join(sizes, "item_id").select("*", F.explode(_occurrences()).alias("occurrence")).groupBy(
        "doc_id", "item_id", "n_item_runs", "occurrence").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).cast("long").alias("n_runs"),
        F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    agreement = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"]))) / F.greatest(F.size("slots"), F.lit(1))
    passed = (
        found.select(
            "doc_id", "item_id", "n_runs", (F.col("n_runs") / F.col("n_item_runs")).alias("share"),
            F.when(F.size("slots") == 0, F.lit(1.0)).otherwise(agreement).alias("slot_agreement"),
            F.forall("slots", lambda s: s["item"] == s["doc"]).alias("verbatim"))
        .where((F.col("share") >= min_share) & (F.col("slot_agreement") >= min_agreement)))
    best = passed.groupBy("doc_id", "item_id").agg(F.max(F.struct("verbatim", "share", "slot_agreement", "n_runs")).alias("best"))
    return best.select("doc_id", "item_id", *[f"best.{c}" for c in ("n_runs", "share", "slot_agreement", "verbatim")])


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaking = stored(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "leaking")
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_leaks(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
