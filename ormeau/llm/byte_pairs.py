"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Token sequences of neighbouring stretches of a text can be joined: cut a text
anywhere, encode both sides, and only tokens near the cut can differ from
those of the whole.  So a text is halved until its parts are short, the parts
are encoded, and the results are joined up the tree.  A join re-encodes a
window around the cut that grows until both of its edges are places where the
split pattern always ends a match; from there on, tokens can't depend on what
lies beyond.  Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Places where no match of PATTERN can go on, whatever stands before or after:
# white space after something else, and the end of a run of letters or digits.
SURE_BREAK = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])")

LEAF_CHARS = 4096
WINDOW_CHARS = 32


@dataclass(frozen=True)
class Part:
    """A stretch of a text and its tokens."""

    start: int
    end: int
    ids: list[int]


class BytePairCodec:
    """Encodes and decodes texts with the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars, self.window_chars = max(1, leaf_chars), max(1, window_chars)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text)).ids

    def _encode(self, text: str, start: int, end: int) -> Part:
        if end - start <= self.leaf_chars:
            return Part(start, end, self.encoding.encode_ordinary(text[start:end]))
        middle = (start + end) // 2
        return self.join(text, self._encode(text, start, middle), self._encode(text, middle, end))

    def join(self, text: str, left: Part, right: Part) -> Part:
        """The tokens of two neighbouring parts as one part."""
        cut, reach = left.end, self.window_chars
        while True:
            low, high = max(left.start, cut - reach), min(right.end, cut + reach)
            # A break needs both its neighbours, so the search sees one character more where there is one.
            start = left.start if low == left.start else next(
                (m.start() for m in SURE_BREAK.finditer(text, low - 1, cut) if m.start() >= low), None)
            end = right.end if high == right.end else next(
                (m.start() for m in SURE_BREAK.finditer(text, cut, high + 1) if m.start() > cut), None)
            if start is not None and end is not None:
                break
            reach *= 2
        kept = len(left.ids) - self._tokens_in(reversed(left.ids), len(text[start:cut].encode()))
        passed = self._tokens_in(right.ids, len(text[cut:end].encode()))
        window = self.encoding.encode_ordinary(text[start:end])
        return Part(left.start, right.end, left.ids[:kept] + window + right.ids[passed:])

    def _tokens_in(self, ids, n_bytes: int) -> int:
        """How many of the tokens, from the first, make up ``n_bytes``."""
        count = 0
        for i in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.token_bytes[i])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names.

    It is read where the job starts and sent to the tasks, which needn't see the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per document: doc_id and ``ids``, its tokens.

    A null text counts as empty and has no tokens.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = [codec.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The reverse of ``encode_texts``: doc_id and text."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                text = [codec.decode(ids.as_py() or []).decode() for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per document: number of tokens, and SHA-256 of its ids and of its decoded bytes.

    Ids are hashed as little-endian unsigned 32-bit integers.  The digests are
    made where the tokens are, so tokens never leave their task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_job(spark: SparkSession, data_dir: str, rank_file_name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    return encoding_digests(read_text_table(spark, data_dir, "documents"), tokenizer_file(rank_file_name))
