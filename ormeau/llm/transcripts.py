"""Roles and canonical turns of chat transcripts.

Recorded roles may be missing, spelled differently or wrong, and one record
may hold several speakers' lines.  Records are cut at lines that begin with a
speaker marker ("User:", "Assistant:", ...).  A hidden Markov model over the
markers and simple features of the lines then recovers the most likely
sequence of roles (Viterbi), and each turn is rendered in one fixed format.

The model's probabilities are counted from the turns whose speaker is marked.
A long conversation is decoded in blocks: each block first yields its best
score for every pair of entry and exit roles, these small tables are chained
per conversation, and then every block is decoded by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ormeau.llm.tables import read_text_table
from ormeau.sources.sinks import stored

ROLES = ("system", "user", "assistant")

# Names under which speakers are recorded, in records and at the start of lines.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "developer"),
    "user": ("user", "human", "customer", "prompter", "you", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "gpt", "model", "agent", "answer", "a"),
}
_NAMES = "|".join(sorted((n for names in SPEAKERS.values() for n in names), key=len, reverse=True))
LINE_MARKER = rf"(?i)^\s*(?:#+\s*|\*\*|\[|<)?({_NAMES})(?:\*\*|\]|>)?\s*:(?:\*\*)?\s*"

BLOCK_TURNS = 512
LENGTHS = (8, 32, 128)
FEATURES = ("marker", "opening", "asks", "length", "lines")


def _role_named(name: Column) -> Column:
    name = F.lower(F.btrim(name))
    found = F.lit(None).cast("string")
    for role, names in SPEAKERS.items():
        found = F.when(name.isin(*names), F.lit(role)).otherwise(found)
    return found


def transcript_parts(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every record cut at its speaker markers, with the features of each part.

    Records that are equal in all columns count once.
    """
    records = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    pieces = records.select(
        "conv_id", "turn", "role", F.xxhash64("role", "text").alias("tie"),
        F.posexplode(F.split("text", rf"\n(?=(?:{LINE_MARKER.replace('^', '')}))")).alias("part", "piece"))
    marker = F.regexp_extract("piece", LINE_MARKER, 1)
    text = F.btrim(F.regexp_replace("piece", LINE_MARKER, ""))
    named = F.coalesce(_role_named(marker), F.when(F.col("part") == 0, _role_named(F.col("role"))))
    n_words = F.size(F.split(text, r"\s+"))
    return pieces.select(
        "conv_id", "turn", "tie", "part", text.alias("text"), F.col("role").alias("recorded_role"),
        F.floor(F.coalesce("turn", F.lit(-1)) / block_turns).alias("block"),
        F.coalesce(named, F.lit("none")).alias("marker"),
        ((F.coalesce("turn", F.lit(-1)) <= 0) & (F.col("part") == 0)).cast("int").alias("opening"),
        text.endswith("?").cast("int").alias("asks"),
        sum((n_words > n).cast("int") for n in LENGTHS).alias("length"),
        F.least(F.size(F.split(text, "\n")), F.lit(4)).alias("lines"))


def learn_transcript_model(parts: DataFrame, marker_trust: float = 0.98) -> dict:
    """Log probabilities of first roles, role changes and features, from marked parts.

    A marker is taken to name the true speaker with probability
    ``marker_trust``.  Counts start at 1, so an empty table gives even odds.
    """
    marked = parts.where(F.col("marker") != "none")
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "tie", "part")
    changes = marked.select(F.lag("marker").over(order).alias("before"), "marker").groupBy("before", "marker").count().collect()
    n = len(ROLES)
    change, first = np.ones((n, n)), np.ones(n)
    for r in changes:
        if r["before"] is None:
            first[ROLES.index(r["marker"])] += r["count"]
        else:
            change[ROLES.index(r["before"]), ROLES.index(r["marker"])] += r["count"]
    seen = marked.select("marker", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in FEATURES[1:]])).alias("at"))
    feature = {f: np.ones((8, n)) for f in FEATURES[1:]}
    for r in seen.groupBy("marker", "at.feature", "at.value").count().collect():
        feature[r["feature"]][r["value"], ROLES.index(r["marker"])] += r["count"]
    model = {f: np.log(c / c.sum(0)) for f, c in feature.items()}
    trust = np.full((n, n), (1 - marker_trust) / (n - 1))
    np.fill_diagonal(trust, marker_trust)
    return model | {"marker": np.log(np.vstack([trust, np.ones(n)])), "first": np.log(first / first.sum()),
                    "change": np.log(change / change.sum(1, keepdims=True))}


def _emissions(rows: pd.DataFrame, model: dict) -> np.ndarray:
    marker = rows["marker"].map({r: k for k, r in enumerate((*ROLES, "none"))}).to_numpy()
    return model["marker"][marker] + sum(model[f][rows[f].to_numpy(int)] for f in FEATURES[1:])


def block_scores(emissions: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Best log probability of a block for each role before it and each role at its end."""
    scores = change + emissions[0]
    for e in emissions[1:]:
        scores = (scores[:, :, None] + change).max(1) + e
    return scores


def best_roles(emissions: np.ndarray, change: np.ndarray, before: np.ndarray, after: int | None) -> np.ndarray:
    """The most likely roles given log scores of the first role and, if set, the last role."""
    score, back = before + emissions[0], []
    for e in emissions[1:]:
        step = score[:, None] + change
        back.append(step.argmax(0))
        score = step.max(0) + e
    path = [int(score.argmax()) if after is None else after]
    for b in reversed(back):
        path.append(int(b[path[-1]]))
    return np.array(path[::-1])


def recover_roles(parts: DataFrame, model: dict) -> DataFrame:
    """``parts`` with the most likely role of each, whole conversations considered."""
    order = ["turn", "tie", "part"]

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, na_position="first")
        return pd.DataFrame({"conv_id": [key[0]], "block": [key[1]], "scores": [block_scores(_emissions(rows, model), model["change"]).ravel().tolist()]})

    def chain(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        """The roles at the edges of each block on the best path through all of them."""
        blocks = blocks.sort_values("block")
        tables = [np.reshape(s, (len(ROLES), len(ROLES))) for s in blocks["scores"]]
        # The first block has no role before it: any row of its table, with first-role odds in place of changes.
        total, back = None, []
        for k, table in enumerate(tables):
            if k == 0:
                total = blocks["opened"].iloc[0]
                total = np.asarray(total, float)
            else:
                step = total[:, None] + table
                back.append(step.argmax(0))
                total = step.max(0)
        last = [int(total.argmax())]
        for b in reversed(back):
            last.append(int(b[last[-1]]))
        last = last[::-1]
        return pd.DataFrame({"conv_id": key[0], "block": blocks["block"], "role_before": [-1, *last[:-1]], "last_role": last})

    def opened(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        result = score(key, rows)
        emissions = _emissions(rows.sort_values(order, na_position="first"), model)
        total = model["first"] + emissions[0]
        for e in emissions[1:]:
            total = (total[:, None] + model["change"]).max(0) + e
        return result.assign(opened=[total.tolist()])

    def decode(key: tuple, rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, na_position="first")
        before, last = int(edges["role_before"].iloc[0]), int(edges["last_role"].iloc[0])
        start = model["first"] if before < 0 else model["change"][before]
        path = best_roles(_emissions(rows, model), model["change"], start, last)
        return rows[["conv_id", "turn", "part", "recorded_role", "text"]].assign(role=[ROLES[r] for r in path])

    features = parts.select("conv_id", "block", *order, *FEATURES)
    scores = features.groupBy("conv_id", "block").applyInPandas(opened, "conv_id long, block long, scores array<double>, opened array<double>")
    edges = scores.groupBy("conv_id").applyInPandas(chain, "conv_id long, block long, role_before int, last_role int")
    return parts.groupBy("conv_id", "block").cogroup(edges.groupBy("conv_id", "block")).applyInPandas(
        decode, "conv_id long, turn long, part int, recorded_role string, text string, role string")


def format_transcripts(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, part, recorded_role, role, text, rendered.

    ``part`` numbers the speakers found inside one record.  Null texts count
    as empty; records without a conversation id are read as one conversation.
    """
    parts = stored(transcript_parts(conversations), "transcript-parts")
    turns = recover_roles(parts, learn_transcript_model(parts))
    rendered = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n<|end|>"))
    return turns.select("conv_id", "turn", "part", "recorded_role", "role", "text", rendered.alias("rendered"))


def chat_format_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_transcripts(read_text_table(spark, data_dir, "conversations"))
