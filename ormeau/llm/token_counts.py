"""Token counts of whole documents under a sentencepiece model.

A long text is encoded in chunks that overlap.  Two chunks are spliced at a
place in their overlap where both have a token boundary and where no piece of
the vocabulary could reach across: pieces are built by joining neighbours, so
nothing on one side of such a place changes tokens on the other.  If an
overlap has no such place, it is widened.  Memory and time then depend on the
chunks, even for a text of many million characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ormeau.llm.byte_pairs import tokenizer_file
from ormeau.llm.tables import read_text_table, text_or_empty

CHUNK_CHARS = 2048
OVERLAP_CHARS = 48
TOKEN_LIMIT = 4096


class PieceCounter:
    """Counts tokens as the model's own library would for the whole text.

    The model may replace spaces by its own mark and put one before the text,
    but not rewrite text in other ways; texts it does rewrite raise an error.
    """

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk_chars, self.overlap_chars = max(1, chunk_chars), max(1, overlap_chars)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in ids]
        # A character unknown to the vocabulary becomes its UTF-8 bytes; the first of them stands for it.
        self.lengths = np.array([
            not 0x80 <= int(p[3:5], 16) < 0xC0 if self.model.is_byte(i) else len(p) for i, p in zip(ids, pieces)], np.int64)
        self.joined = {p[k:k + 2] for i, p in zip(ids, pieces) if not self.model.is_byte(i) for k in range(len(p) - 1)}

    def _token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of a chunk ends, as positions in the text."""
        chunk = text[start:end]
        ends = np.cumsum(self.lengths[self.model.encode(chunk, return_type="numpy")]) + (start - 1)
        if len(ends) and ends[-1] != start + len(chunk):
            raise ValueError("the model rewrites texts, so its tokens can't be placed in them")
        return ends

    def _common_break(self, text: str, left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        """The last boundary of both chunks between two positions that no piece can reach across."""
        common = np.intersect1d(left[(left > after) & (left < before)], right)
        return next((int(at) for at in common[::-1] if text[at - 1:at + 1] not in self.joined), None)

    def count(self, text: str) -> int:
        text = text.replace("▁", " ")  # the model takes both for the same
        start, end, overlap = 0, self.chunk_chars, self.overlap_chars
        ends = self._token_ends(text, start, end)
        counted = passed = cut = 0  # ``passed`` tokens of the present chunk lie before ``cut`` and are counted
        while end < len(text):
            next_start = max(start, end - overlap)
            next_end = next_start + self.chunk_chars + overlap
            next_ends = self._token_ends(text, next_start, next_end)
            at = self._common_break(text, ends, next_ends, max(cut, next_start), end)
            if at is not None:
                counted += int(np.searchsorted(ends, at, "right")) - passed
                passed, cut, overlap = int(np.searchsorted(next_ends, at, "right")), at, self.overlap_chars
                start, end, ends = next_start, next_end, next_ends
            else:
                overlap *= 2
                if next_start == start:  # the next chunk holds all of this one
                    end, ends = next_end, next_ends
        return counted + len(ends) - passed


@lru_cache(2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_counts(documents: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    A null or empty text has no tokens.  Repeated rows each have their result;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(
        F.col("doc_id").cast("long"), F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), text_or_empty().alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str, model_name: str = "piece_bpe_32k.model") -> DataFrame:
    return token_counts(read_text_table(spark, data_dir, "documents"), tokenizer_file(model_name))
