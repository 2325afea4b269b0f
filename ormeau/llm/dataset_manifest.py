"""A hash tree over all documents, to prove that a copy of the dataset is unchanged.

Every document is a leaf.  The leaves of a source, in order of doc_id, are
hashed together in runs of three until one digest is left, the source's
subroot; the subroots, in order of their source, give the root in the same way.

A leaf's place is found without sorting documents: the ids of each source form
a bitmap, stored as its non-empty 64-bit words with running counts beside
them, and a document's place is the count before its word plus the bits set
before its own.  Places are then grouped in blocks that a task can reduce by
six levels at a time, each node being addressed by its slot in the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ormeau.llm.positions import numbered
from ormeau.sources.sinks import stored

RUN = 3
SPANS = tuple(RUN**level for level in range(6))  # leaves below a node of each level in a block
BLOCK = RUN * SPANS[-1]

WORD_BITS = 6
DIRECTORY_BITS = 20
NO_ID = -(1 << 57) - 1  # stands before the words of all ids


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def document_digest(text: Column) -> Column:
    """The leaf of a document whose text is ``text``: a digest of its five fields, each with its length."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return digest(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text))


def _with_counts_before(counts: DataFrame, directories: int = 2) -> DataFrame:
    """``counts`` (tree, key, n) with ``before``: the sum of n over smaller keys of the tree.

    Running sums cover 2**DIRECTORY_BITS keys at most; what lies before them
    comes from a directory of coarser keys.
    """
    if not directories:
        order = Window.partitionBy("tree").orderBy("key")
    else:
        counts = counts.withColumn("coarse", F.shiftright("key", DIRECTORY_BITS))
        order = Window.partitionBy("tree", "coarse").orderBy("key")
    running = counts.withColumn("before", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    if not directories:
        return running
    directory = _with_counts_before(
        counts.groupBy("tree", F.col("coarse").alias("key")).agg(F.sum("n").alias("n")), directories - 1)
    directory = directory.select(F.col("tree").alias("_tree"), F.col("key").alias("_key"), F.col("before").alias("_before"))
    joined = running.join(directory, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("coarse") == F.col("_key")))
    return joined.withColumn("before", F.col("before") + F.col("_before")).drop("coarse", "_tree", "_key", "_before")


def leaf_positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, doc_id, digest, ...) with ``position`` from 0 in their tree and ``n``, its size.

    Leaves without an id come first, and leaves that share an id follow each
    other in order of their digest.
    """
    word = F.coalesce(F.shiftright("doc_id", WORD_BITS), F.lit(NO_ID))
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    bitmaps = leaves.groupBy("tree", word.alias("key")).agg(
        F.coalesce(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)), F.lit(0)).alias("bits"), F.count("*").alias("n"))
    bitmaps = stored(bitmaps, "id-bitmaps")
    sizes = bitmaps.groupBy(F.col("tree").alias("_tree")).agg(F.sum("n").alias("_n"))
    indexed = _with_counts_before(bitmaps).join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        F.col("tree").alias("_tree"), "key", "bits", "before", F.col("_n").alias("n"), (F.col("n") != F.bit_count("bits")).alias("shared"))
    indexed = stored(indexed, "id-index")
    placed = leaves.join(indexed, leaves["tree"].eqNullSafe(F.col("_tree")) & (word == F.col("key")))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    columns = [leaves[c] for c in leaves.columns]
    ranked = placed.where("NOT shared").select(
        *columns, "n", (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("position"))
    if indexed.where("shared").isEmpty():
        return ranked
    # Only words in which an id occurs twice, or none at all, need their few leaves put in order.
    order = Window.partitionBy("tree", "key").orderBy("doc_id", "digest")
    return ranked.union(placed.where("shared").select(*columns, "n", (F.col("before") + F.row_number().over(order) - 1).alias("position")))


def _levels() -> Column:
    """The digests of every level of a block, its own nodes first; levels above a tree's last node repeat it."""
    def reduced(levels: Column, span: Column) -> Column:
        nodes = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
        hashed = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), ""), 256))
        return F.concat(levels, F.array(F.when(F.col("n") > span, hashed).otherwise(nodes)))

    own = F.transform("slots", lambda s: s["digest"])
    return F.aggregate(F.array(*[F.lit(s) for s in SPANS]), F.array(own), reduced)


def tree_blocks(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each round of reducing ``nodes`` (tree, position, n, digest, entry).

    A block has its ``slots`` (slot, digest, entry), its ``levels`` of digests and
    its own digest ``top``.  In the last round every tree is one block.
    """
    rounds = []
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
            F.first("n").alias("n"),
            F.array_sort(F.collect_list(F.struct((F.col("position") % BLOCK).cast("int").alias("slot"), "digest", "entry"))).alias("slots"))
        blocks = blocks.select("*", _levels().alias("levels"))
        blocks = stored(blocks.select("*", F.element_at(F.element_at("levels", -1), 1).alias("top")), "tree-blocks")
        rounds.append(blocks)
        if not blocks.agg(F.max("block")).first()[0]:
            return rounds
        nodes = blocks.select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"),
            F.lit(None).cast("int").alias("entry"))


def _steps(slot: Column) -> Column:
    """What stands before and after a slot's node in its run, on each level of the block."""
    def beside(span: Column, level: Column) -> Column:
        nodes, at = F.get("levels", level), F.floor(slot / span).cast("int")
        inside = at % RUN
        return F.struct(
            F.array_join(F.slice(nodes, at - inside + 1, inside), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, RUN - 1 - inside), "").alias("after"))

    return F.transform(F.filter(F.array(*[F.lit(s) for s in SPANS]), lambda span: span < F.col("n")), beside)


def tree_paths(rounds: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """(tree, entry, digest, root, steps) of every node that went into ``tree_blocks``.

    ``steps`` has the digests beside the path to the root.  With ``above``
    (tree, root, steps), the path goes on from each tree's top.
    """
    paths = above
    for blocks in reversed(rounds):
        if paths is None:
            opened = blocks.select("*", F.col("top").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("above"))
        else:
            same = F.col("tree").eqNullSafe(F.col("_tree"))
            if "slot" in paths.columns:
                same &= F.col("block") == F.col("slot")
            opened = blocks.join(paths.withColumnsRenamed({"tree": "_tree", "steps": "above"}).drop("digest", "entry"), same).drop("slot")
        slots = opened.select("tree", "block", "n", "levels", "root", "above", F.explode("slots").alias("s"))
        paths = slots.select(
            "tree", (F.col("block") * BLOCK + F.col("s.slot")).alias("slot"), "s.digest", "s.entry", "root",
            F.concat(_steps(F.col("s.slot")), "above").alias("steps"))
    return paths.drop("slot")


def dataset_manifest(documents: DataFrame, received_text: str = "text") -> DataFrame:
    """One row per document, with its leaf, its proof and whether the proof holds.

    Columns: doc_id, leaf, ``subroot`` of its source, ``root``,
    ``proof_sha256`` (a digest of all digests beside the path), ``folded_root`` and
    ``verified``.  ``received_text`` names the column with each text as a copy of
    the dataset has it; the root that follows from it and the proof
    is ``folded_root``, which differs from ``root`` if anything was changed.

    Nulls in any field are part of the leaf.  Rows that share a doc_id, or
    have none, are leaves of their own, in order of their digest.  An empty
    table has no root and gives no rows.
    """
    leaves = documents.select(
        F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        document_digest(F.col("text")).alias("digest"), document_digest(F.col(received_text)).alias("received"))
    placed = leaf_positions(stored(leaves, "leaves")).withColumn("entry", F.struct("doc_id", "received"))
    rounds = tree_blocks(placed)
    subroots = rounds[-1].select("tree", F.col("top").alias("digest"))
    sources = numbered(subroots, [F.col("tree").asc_nulls_first()], "position")
    sources = sources.select(
        F.lit(0).alias("tree"), "position", F.lit(subroots.count()).alias("n"), "digest",
        F.struct(F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("entry"))
    above = stored(tree_paths(tree_blocks(sources)).select(
        F.col("entry.source").alias("tree"), F.struct(F.col("root").alias("all"), "entry.subroot").alias("root"), "steps"), "subroots")
    steps = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    folded = F.aggregate("steps", F.col("entry.received"), lambda d, s: digest(s["before"], d, s["after"]))
    proven = tree_paths(rounds, above).select(
        "entry.doc_id", F.col("digest").alias("leaf"), "root.subroot", F.col("root.all").alias("root"),
        F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
