"""Quality filtering of documents by a learned list of threshold rules.

Each document gets a few counts (words, symbols, repeated lines, repeated
phrases, ...).  From labelled documents, sequential covering learns an ordered
list of rules such as ``symbols_per_word >= 0.5 and upper_share >= 0.3``: a
rule grows one condition at a time, is pruned on labels it has not seen, and
takes the documents it covers out of the search for the next one.  The list
becomes one Spark CASE expression, so applying it needs no shuffle.

All counting runs as Spark aggregations; per step, the driver sees one row
per feature and level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table, text_or_empty
from ormeau.sources.sinks import shared_work_dir

SPACES = " \t\n\x0b\x0c\r"

# Thresholds a rule may test, per feature.
LEVELS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0),
    "marks_per_word": (0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0),
    "upper_share": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "digit_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.4),
    "word_length": (2.0, 3.0, 4.0, 6.0, 8.0, 10.0, 15.0, 25.0),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "repeated_word_share": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "words": (60.0, 80.0, 120.0, 200.0, 500.0, 2000.0),
}


def document_statistics(documents: DataFrame, keep: list[Column]) -> DataFrame:
    """Counts of each document, beside the ``keep`` columns.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the text.  A null text counts as empty.
    """
    text = F.col("text")
    base = documents.select(*keep, text_or_empty().alias("text"))
    trimmed = F.btrim(text, F.lit(SPACES))
    before = [c for c in base.columns if c != "text"]
    split = base.select(
        *before,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit("[0-9]")).cast("long").alias("n_digits"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
    )
    rest = [c for c in split.columns if c not in ("words", "lines")]
    # A window is the upper bits of its hash with its place in the lower bits, so
    # that plain numbers can be sorted; the place gets as many bits as it needs.
    last_start = F.greatest(F.size("words") - 2, F.lit(0))
    places = F.lit(2).cast("double") ** F.length(F.bin(F.size("words")))
    placed = split.select("*", places.cast("long").alias("places"))
    windows = F.transform(
        F.slice("words", F.lit(1), last_start),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(-F.col("places")).bitwiseOR(i.cast("long")))
    counted = placed.select(
        *rest, "places",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("sorted"),
    )
    rest = [c for c in counted.columns if c not in ("sorted", "places")]
    # In sorted order, a repeated window has an equal one just before or after it.
    repeated = F.transform("sorted", lambda w, i: F.when(
        w.bitwiseXOR(F.get("sorted", i + 1)).between(0, F.col("places") - 1)
        | w.bitwiseXOR(F.get("sorted", i - 1)).between(0, F.col("places") - 1),
        w.bitwiseAND(F.col("places") - 1)))
    starts = counted.select(*rest, F.sort_array(F.array_compact(repeated)).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.get("starts", i + 1) - at, F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    # Read through inline(), the counts are made once per row; filters on them
    # would otherwise move down and repeat the work above for every reference.
    counts = [c for c in rest if c not in before] + ["n_repeat_words"]
    return starts.select(*rest, covered.alias("n_repeat_words")).select(*before, F.inline(F.array(F.struct(*counts))))


def features() -> dict[str, Column]:
    """The features of ``LEVELS`` as expressions over document statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "digit_share": F.col("n_digits") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / words,
        "duplicate_line_share": F.col("n_dup_lines") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if ``below``."""

    feature: str
    level: int
    below: bool

    def on_levels(self) -> Column:
        return F.col(self.feature) < self.level if self.below else F.col(self.feature) >= self.level

    def on_values(self, values: dict[str, Column]) -> Column:
        threshold = LEVELS[self.feature][self.level - 1]
        return values[self.feature] < threshold if self.below else values[self.feature] >= threshold

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {LEVELS[self.feature][self.level - 1]}"


Rule = tuple[Condition, ...]


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _labelled_cells(documents: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """Labelled documents that don't fail outright, counted by their feature levels.

    If there are more labels than ``max_documents``, a share of the documents
    chosen by a hash of their id is used.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
    statistics = document_statistics(documents.where(chosen), [F.col("doc_id")])
    level = {name: reduce(lambda a, b: a + b, [(value >= t).cast("int") for t in LEVELS[name]]) for name, value in features().items()}
    levels = statistics.where(~base_failed()).select("doc_id", *[c.alias(name) for name, c in level.items()])
    return (
        levels.join(known, "doc_id")
        .groupBy(*LEVELS, (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("unseen"))
        .agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good"))
    )


def _best_condition(cells: DataFrame, bad: int, good: int) -> Condition | None:
    """The condition with the largest information gain for bad documents."""
    by_level = (
        cells.select("bad", "good", F.explode(F.array(*[
            F.struct(F.lit(name).alias("feature"), F.col(name).alias("level")) for name in LEVELS])).alias("at"))
        .groupBy("at.feature", "at.level").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
    )
    counts = {(r["feature"], r["level"]): (r["bad"], r["good"]) for r in by_level}
    before = math.log2(bad / (bad + good))
    gains: dict[Condition, float] = {}
    for name, thresholds in LEVELS.items():
        for level in range(1, len(thresholds) + 1):
            low = [sum(counts.get((name, k), (0, 0))[side] for k in range(level)) for side in (0, 1)]
            for below, (p, n) in ((True, low), (False, [bad - low[0], good - low[1]])):
                gains[Condition(name, level, below)] = p * (math.log2(p / (p + n)) - before) if p else 0.0
    best = max(gains, key=gains.get)
    if gains[best] <= 1e-9:
        return None
    # Of neighbouring thresholds that do equally well, the middle one leaves most room to both sides.
    equal = [c for c, gain in gains.items() if (c.feature, c.below) == (best.feature, best.below) and gain >= gains[best] - 1e-9]
    return equal[len(equal) // 2]


def _totals(cells: DataFrame, where: list[Column]) -> list[tuple[int, int]]:
    """(bad, good) documents under each condition of ``where``."""
    row = cells.agg(*[
        F.coalesce(F.sum(F.when(w, F.col(side))), F.lit(0)).alias(f"{side}_{k}")
        for k, w in enumerate(where) for side in ("bad", "good")]).first()
    return [(row[f"bad_{k}"], row[f"good_{k}"]) for k in range(len(where))]


def learn_rejection_rules(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000,
                          max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.9,
                          min_covered: int = 5) -> list[Rule]:
    """An ordered list of rules that find documents labelled 0.

    ``labels`` has doc_id and quality (1 good, 0 bad).  At most about
    ``max_documents`` labelled documents are used.  A rule is kept if, on the
    third of the labels that only pruning sees, at least ``min_precision`` of
    what it covers is bad.  Without labels of both kinds the list is empty.
    """
    shared_work_dir(documents.sparkSession)
    cells = _labelled_cells(documents, labels, max_documents).checkpoint()
    rules: list[Rule] = []
    left = cells
    for _ in range(max_rules):
        rule: Rule = ()
        grown = left.where(~F.col("unseen"))
        bad, good = _totals(grown, [F.lit(True)])[0]
        while bad >= min_covered and good and len(rule) < max_conditions:
            condition = _best_condition(grown, bad, good)
            if condition is None:
                break
            rule += (condition,)
            grown = grown.where(condition.on_levels())
            bad, good = _totals(grown, [F.lit(True)])[0]
        if not rule:
            break
        # Of the rule and its shorter beginnings, the best on unseen labels.
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        held = _totals(left.where(F.col("unseen")), [_all([c.on_levels() for c in r]) for r in starts])
        value, _, rule, covered = max(
            ((p - n) / max(1, p + n), -len(r), r, (p, n)) for r, (p, n) in zip(starts, held))
        if covered[0] < 1 or covered[0] < min_precision * sum(covered):
            break
        rules.append(rule)
        left = left.where(~_all([c.on_levels() for c in rule]))
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that covers a document, else 0."""
    values = features()
    number = F.lit(0)
    for k in range(len(rules), 0, -1):
        number = F.when(_all([c.on_values(values) for c in rules[k - 1]]), F.lit(k)).otherwise(number)
    return number


def base_failed() -> Column:
    """Too short to judge, or more than half repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, whether it fails outright, and whether it is kept."""
    judged = document_statistics(documents, [F.col("doc_id")])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (rejected_by(rules) == 0)).alias("kept"))


def keep_good_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    judged = document_statistics(documents, [F.struct("*").alias("document")])
    return judged.where(~base_failed() & (rejected_by(rules) == 0)).select("document.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_text_table(spark, data_dir, "documents")
    return judge_documents(documents, learn_rejection_rules(documents, read_text_table(spark, data_dir, "labels")))
