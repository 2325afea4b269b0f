"""Token ids of a corpus as compressed, independently readable blocks.

``write_token_blocks`` tokenizes documents in ascending order of their id,
ends each with an end token, and writes two Parquet tables: ``blocks``, whose
rows hold whole documents' ids coded by ``range_coder``, and ``frequencies``,
the token frequencies that all blocks share.  Any task can decode any block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ormeau.llm.byte_pairs import PATTERN, tokenizer_file
from ormeau.llm.range_coder import TokenTable, decode_block, encode_block, scaled_frequencies
from ormeau.llm.tables import read_text_table, text_or_empty
from ormeau.sources.sinks import new_work_folder, stored

WORDS = regex.compile(PATTERN)
# Finds the same in texts of ASCII characters only, and faster.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
BLOCK_TOKENS = 1 << 18
_BLOCK = "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"


class WordMemory:
    """Encodes texts with a tokenizer, whose ids it remembers for each match of the split pattern.

    Byte-level tokenizers encode every match by itself, so repeated words need not
    be encoded again.  Other tokenizers get whole texts.
    """

    def __init__(self, file: bytes, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(file)
        splits = settings["pre_tokenizer"] or {}
        self.by_word = settings["normalizer"] is None and splits.get("type") == "ByteLevel" and not splits["add_prefix_space"] and (
            splits.get("use_regex", True))
        self.known: dict[str, bytes] = {}
        self.max_words = max_words

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [tokens.ids for tokens in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of the ``words``, which all start with a space and have more than that.

        Said one after the other, they are split where they meet, so one call encodes them all.
        """
        tokens = self.tokenizer.encode("".join(words), add_special_tokens=False)
        word = np.array(tokens.word_ids, np.int64)
        if not len(word) or word[-1] != len(words) - 1:  # the tokenizer splits one of them further
            return [np.array(ids, "<u4").tobytes() for ids in self._encode(words)]
        ids = np.array(tokens.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(word, np.arange(len(words)), "right")).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.array(self._encode([text])[0], np.uint32)
        words = (ASCII_WORDS if text.isascii() else WORDS).findall(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.max_words:
                self.known.clear()
                new = set(words)
            spaced = [word for word in new if word[0] == " " and not word.isspace()]
            others = list(new.difference(spaced))
            self.known.update(zip(spaced, self._encode_words(spaced)))
            self.known.update(zip(others, (np.array(ids, "<u4").tobytes() for ids in self._encode(others))))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(2)
def _encoder(file: bytes) -> WordMemory:
    return WordMemory(file)


def _token_blocks(documents: DataFrame, tokenizer_json: bytes, end_id: int, block_tokens: int) -> DataFrame:
    """Uncompressed blocks of ascending documents; ``part`` numbers the ranges of ids in order."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        doc_ids, pieces, held, start, part = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(pieces).astype("<u4").tobytes()
            values = [part], [start], [held], [doc_ids], [list(map(len, pieces))], [ids]
            types = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, types)], names=["part", "start_in_part", "n_tokens", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text, part in zip(*map(batch.column, ("doc_id", "text", "part"))):
                doc_ids.append(doc_id.as_py())
                pieces.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                held, part = held + len(pieces[-1]), part.as_py()
                if held >= block_tokens:
                    yield block()
                    doc_ids, pieces, held, start = [], [], 0, start + held
        if pieces:
            yield block()

    # Equal ids are dealt by their text, so that no id can fill a range by itself.
    ordered = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(blocks, _BLOCK)


def _token_counts(blocks: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                totals = np.pad(totals, (0, max(0, len(found) - len(totals))))
                totals[:len(found)] += found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(totals[used])], names=["token", "n"])

    return blocks.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _token_table(frequencies: DataFrame) -> TokenTable:
    """The shared table; its rows are bounded by the vocabulary."""
    rows = frequencies.collect()
    frequency = np.zeros(max((r["token"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        frequency[r["token"]] = r["frequency"]
    return TokenTable(frequency)


def write_token_blocks(documents: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 0,
                       block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the token files of ``documents`` to the new folder ``path``.

    A null text counts as empty, so its document has only the end token.
    Rows with a null id come first.  A document is never split over blocks.
    """
    spark = documents.sparkSession
    raw = stored(_token_blocks(documents, tokenizer_json, end_id, block_tokens), "token-ids")
    counts = sorted((r["token"], r["n"]) for r in _token_counts(raw).collect())
    scaled = scaled_frequencies(np.array([n for _, n in counts], np.int64))
    spark.createDataFrame([(t, int(f)) for (t, _), f in zip(counts, scaled)], "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_token_table(spark.read.parquet(f"{path}/frequencies")).frequency)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TokenTable(table.value)
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                coded = encode_block(np.frombuffer(one.column("ids")[0].as_buffer(), "<u4"), coder)
                yield pa.RecordBatch.from_arrays([*one.columns[:-1], pa.array([coded], pa.binary())], names=one.schema.names)

    raw.mapInArrow(compress, _BLOCK).write.parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    table = spark.sparkContext.broadcast(_token_table(spark.read.parquet(f"{path}/frequencies")).frequency)
    # One row per range of ids, as many as the writing job had tasks.
    totals = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip([part for part, _ in totals], np.concatenate([[0], np.cumsum([n for _, n in totals])]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TokenTable(table.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["ids"], coder).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start_in_part"] + before[row["part"]], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_name: str = "byte_bpe_50k.json") -> DataFrame:
    """Write the documents' token files, read them back and return a digest of each document's ids."""
    path = new_work_folder(spark, "token-files")
    write_token_blocks(read_text_table(spark, data_dir, "documents"), path, tokenizer_file(tokenizer_name))
    read = read_token_blocks(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
