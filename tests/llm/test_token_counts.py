"""Token counts in overlapping chunks against the library on whole texts.  All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from ormeau.llm.byte_pairs import tokenizer_file
from ormeau.llm.token_counts import PieceCounter, token_counts

MODEL = "piece_bpe_32k.model"
ODD_TEXTS = [
    "", " ", "  ", "\n", "a", "中", "▁", " ▁ x", "\x00\x00a", "<s> a </s><unk><0x41>", "é" * 3000, "x" * 9000, " " * 5000, "😀🏽" * 900, "中文" * 2500,
    "word " * 2000, "ab" * 4096, "�　\xa0", "\r\n\t" * 999]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=tokenizer_file(MODEL))


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 2), (64, 8), (2048, 48)])
def test_counts_equal_the_librarys(library, chunk, overlap):
    counter = PieceCounter(tokenizer_file(MODEL), chunk, overlap)
    rnd = random.Random(chunk)
    stretches = ["the ", "straße", "  ", "\n\n", "1234", "xxxxx", "中", "文字", "😀", "é", "ing", " Inter", "nation", "al", "</s>", "▁", "\x00", "==", "ffff"]
    texts = [t[:300] if chunk < 64 else t for t in ODD_TEXTS] + [
        "".join(rnd.choices(stretches, k=rnd.randrange(1, 60 * min(chunk, 40)))) for _ in range(60)]
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_every_document_has_one_row(spark, library):
    texts = [None, *ODD_TEXTS, "a b", "a b"]
    rows = spark.createDataFrame([(i // 2, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_tokens int")
    got = token_counts(rows, tokenizer_file(MODEL), 2000).collect()
    assert sorted(map(tuple, got)) == sorted(
        (i // 2, len((t or "").encode()), n := len(library.encode(t or "")), n > 2000) for i, t in enumerate(texts))
    assert token_counts(rows.limit(0), tokenizer_file(MODEL)).count() == 0
