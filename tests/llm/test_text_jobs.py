"""The text preparation jobs against brute force, round trips and held-out labels.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from ormeau.llm import (
    benchmark_leaks, byte_pairs, licenses, near_duplicates, page_text, passage_quality,
    quality_rules, range_coder, token_files, transcripts)
from ormeau.operators import components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, words string"
ODD_TEXTS = [None, "", " \n\t ", "one", "é ß 中文 😀 x", "same line of five words\nsame line of five words", "x" * 50_000, "a b " * 20_000]


def documents(spark, texts, ids=None):
    """Rows with ids from 0 and one column whose name the jobs use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, "extra") for i, t in zip(ids or range(len(texts)), texts)], DOCUMENT)


def prose(seed, n, vocabulary=4000):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


def test_licences_are_found_at_every_place_and_overlaps_resolved(spark):
    texts = ODD_TEXTS + [
        "Made by us. Released UNDER the MIT License; under the mit license.",
        "Apache License, Version 2.0 applies", "shared as CC BY-NC 4.0", "licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: BSD-3-Clause", "mit dem Hund und der License"]
    rows = {r["doc_id"]: r for r in licenses.license_summary(licenses.scan_licenses(documents(spark, texts))).collect()}
    assert len(rows) == len(texts)
    first = len(ODD_TEXTS)
    assert (rows[first]["n_base"], rows[first]["first_word"], rows[first]["last_word"]) == (2, 4, 8)
    assert [rows[first + k]["labels"] for k in range(6)] == ["mit", "apache-2", "cc-by-nc", "gpl-3", "bsd-3-clause", ""]
    assert rows[0]["n_words"] == 0 and rows[0]["first_word"] is None and rows[0]["score"] == 0


NOTICES = """
mit: Expat License
mit: Permission is hereby granted, free of charge, to any person obtaining a copy of this software
boost-1: Permission is hereby granted, free of charge, to any person or organization obtaining a copy
isc: Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
bsd: Redistribution and use in source and binary forms, with or without modification, are permitted
unlicense: This is free and unencumbered software released into the public domain.
unlicense: dedicated under the Unlicense
zlib: Altered source versions must be plainly marked as such
apache-2: Apache 2.0
apache-2: licensed under Apache 2.0
mpl-2: MPL 2.0
mpl-1.1: MPL 1.1
bsd-2-clause: BSD 2-Clause
bsd-3-clause: the 3-clause BSD
bsd-4-clause: BSD-4-Clause
cc0: CC0 1.0
cc0: CC0 1.0 Universal License
cc-by: licensed under a Creative Commons Attribution 4.0 International License
cc-by-sa: licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License
cc-by-sa: Creative Commons Attribution-Share Alike License
cc-by-nc: Attribution: Creative Commons Attribution Non-Commercial License
cc-by-nd: licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License
cc-by-nc-sa: licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License
cc-by-nc-nd: licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License
lgpl-2.1: GNU Lesser General Public License, version 2.1
agpl-3: GNU Affero General Public License
epl-2: Eclipse Public License 2.0
ofl: SIL Open Font License
""".strip().split("\n")


def test_common_notices_and_licence_texts_are_found(spark):
    labels, texts = zip(*[line.split(": ", 1) for line in NOTICES])
    rows = licenses.license_summary(licenses.scan_licenses(documents(spark, texts))).collect()
    assert [(texts[r["doc_id"]], r["labels"]) for r in sorted(rows, key=lambda r: r["doc_id"])] == list(zip(texts, labels))


def test_document_statistics_match_plain_counting(spark):
    texts = ODD_TEXTS + [prose(k, 80, 12) + "\n#a &&\n#a &&\n" for k in range(10)]
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(documents(spark, texts), []).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if counts[w] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(rows[i][1:6]) == expected


def quality_data(spark):
    good = [prose(k, 90) for k in range(150)]
    bad = [" ".join(w + "&&&" for w in prose(1000 + k, 90).split()) for k in range(60)]
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(210)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    return documents(spark, good + bad), labels


def test_learned_rules_reject_bad_documents_only(spark):
    docs, labels = quality_data(spark)
    rules = quality_rules.learn_rejection_rules(docs, labels)
    kept = quality_rules.keep_good_documents(docs, rules)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(150))
    assert quality_rules.learn_rejection_rules(docs, labels.limit(0)) == []


def test_passage_network_separates_held_out_documents(spark):
    docs, labels = quality_data(spark)
    scored = passage_quality.score_documents(docs, passage_quality.learn_passage_network(docs, labels)).collect()
    held = [r for r in scored if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(210) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r["predicted"] == (r["doc_id"] < 150) for r in held]) >= 0.95
    odd = passage_quality.score_documents(documents(spark, ODD_TEXTS), passage_quality.train_network([], np.zeros(0))).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)


def test_main_text_keeps_short_article_blocks_and_drops_the_rest():
    html = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies and that is all there is to say about it for now.</div>
    <article><h1>A &amp; B</h1><p>It.<p>The first of the long blocks is here, and it has enough of the usual words in it to count.
    <br>More</p><p>End.</p><form><p>Your mail</p></form><section class="comments"><p>Nice one, thanks for the article.</p></section></article>
    <aside>See also</aside><footer>&copy; us</footer></body></html>"""
    assert page_text.main_text(html) == (
        "A & B\n\nIt.\n\nThe first of the long blocks is here, and it has enough of the usual words in it to count. More\n\nEnd.")
    assert page_text.main_text(None) == page_text.main_text("") == ""


@pytest.mark.parametrize("attributes", ['class="has-sidebar"', 'class="single comments-open"', 'id="cookie-page"'])
def test_class_words_of_the_whole_page_do_not_hide_it(attributes):
    text = "The first of the long blocks is here, and it has enough of the usual words in it to count."
    assert page_text.main_text(f"<body><div {attributes}><main><p>{text}</p></main></div></body>") == text
    for tag in ("html", "body", "main", "article"):
        assert page_text.main_text(f"<{tag} {attributes}><p>{text}</p><div class=comments><p>{text}</p></div></{tag}>") == text


def test_tree_encoding_equals_encoding_the_whole_text(spark):
    codec = byte_pairs.BytePairCodec(byte_pairs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pieces = ["a", "the", " ", "  ", "\n", "'s", "'ll", "'", "12", "é", "中文", "!", "&&", "\t", " ", "😀", "\r\n"]
    rnd = random.Random(3)
    for _ in range(1500):
        codec.leaf_chars, codec.window_chars = rnd.randint(1, 9), rnd.randint(1, 4)
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 60)))
        ids = codec.encode(text)
        assert ids == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    file = byte_pairs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for r in byte_pairs.encoding_digests(documents(spark, ODD_TEXTS), file).collect():
        assert r["decoded_sha256"] == hashlib.sha256((ODD_TEXTS[r["doc_id"]] or "").encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 64, 1000, 200_001])
def test_range_coder_round_trip_and_checkpoints(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 5000)
    table = range_coder.TokenTable(range_coder.scaled_frequencies(np.bincount(ids, minlength=5001)))
    block = range_coder.encode_block(ids, table)
    assert (range_coder.decode_block(block, table) == ids).all()
    if n > 200_000:
        step = range_coder.CHECKPOINT_STEPS * range_coder.MAX_LANES
        assert (range_coder.decode_block(block, table, 1) == ids[step:]).all()
        with pytest.raises(ValueError):
            range_coder.decode_block(block[:-4] + b"\0\1\2\3", table)


def test_token_files_hold_every_document_in_order(spark, scratch):
    file = byte_pairs.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_blocks(documents(spark, ODD_TEXTS), f"{scratch}/tokens", file, block_tokens=100)
    rows = token_files.read_token_blocks(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, ODD_TEXTS, strict=True):
        ids = token_files.WordMemory(file)._encode([text or ""])[0] + [0]
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_encoded_together_get_the_ids_of_each():
    memory = token_files.WordMemory(byte_pairs.tokenizer_file("byte_bpe_50k.json"), max_words=40)
    calls, encode = [], memory._encode
    memory._encode = lambda words: calls.extend(words) or encode(words)
    texts = [prose(1, 30), "it's  a\x1ctab\t of\u00a0 中文 wörds !? 12 ' s \n", " \x1c\x1d ", "", " lone", prose(2, 60)]
    ids = [memory.encode(text).tolist() for text in texts]
    assert not [word for word in calls if word.startswith(" w")]  # these need no call of their own
    assert ids == encode(texts)


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 130)] + [(130, 100), (7, 7)]
    found = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 131)}}


def test_near_duplicates_match_brute_force(spark):
    rnd, texts = random.Random(5), list(ODD_TEXTS)
    for k in range(12):
        words = prose(k, 150).split()
        for _ in range(4):
            copy = list(words)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rnd.random() < 0.3 else "  ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "a train leaves with Maria at 60 km every 5 minutes and it meets the one of Maria after 60 km on the old line"
    changed = item.replace("60", "80").replace("Maria", "Peter").replace("5 minutes", "7 minutes")
    mixed_up = item.replace("60", "80", 1)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "two words"), (None, item)], "item_id long, text string")
    texts = ODD_TEXTS + [f"so, {item} and on", f"so, {changed} and on", prose(3, 200), item.upper(), mixed_up]
    rows = benchmark_leaks.benchmark_leaks(documents(spark, texts), benchmark, min_agreement=0.9).collect()
    first = len(ODD_TEXTS)
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in rows if r["doc_id"] != first + 3} == {(first, 1, True), (first + 1, 1, False)}
    assert benchmark_leaks.without_leaks(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_each_occurrence_of_an_item_is_checked_by_itself(spark):
    item = ("a train leaves at 60 km every 5 minutes and it meets the other one after 90 km on the old line "
            "where nobody has waited for anything since the bridge was closed")
    variants = [item.replace("60", a).replace("5 m", f"{b} m").replace("90", c) for a, b, c in (("70", "6", "80"), ("20", "3", "40"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [f"{item} {variants[0]}", f"{variants[0]} {prose(1, 300)} {variants[1]}", variants[0].replace("the old", "the very old"),
             item.replace("and it", f"{prose(2, 40)} and it")]
    rows = benchmark_leaks.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["verbatim"]) for r in rows} == {(0, True), (1, False), (2, False), (3, True)}


def test_leaks_are_found_with_other_names_that_open_sentences(spark):
    item = ("Tom has 5 apples. Tom buys 3 more apples at the market. Then he gives 2 apples to his sister. "
            "How many apples does Tom have now?")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item.replace("Tom", "Ann"), "Well, " + item, prose(1, 100)]
    rows = benchmark_leaks.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["share"], r["verbatim"]) for r in rows} == {(0, 1.0, False), (1, 1.0, True)}


def test_roles_are_recovered_across_blocks(spark):
    rows = [(1, t, ("user", "assistant")[t % 2] if t % 7 else None, "Why?" if t % 2 == 0 else "Because it is so.\nTruly.") for t in range(60)]
    rows += [(2, 0, None, "User: Hello?\nAssistant: Hi there."), (2, 0, None, "User: Hello?\nAssistant: Hi there."), (None, None, None, None)]
    spoken = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = transcripts.transcript_parts(spoken, block_turns=8)
    found = transcripts.recover_roles(parts, transcripts.learn_transcript_model(parts)).collect()
    assert all(r["role"] == ("user", "assistant")[r["turn"] % 2] for r in found if r["conv_id"] == 1)
    assert [(r["role"], r["text"]) for r in sorted(found, key=lambda r: r["part"]) if r["conv_id"] == 2] == [("user", "Hello?"), ("assistant", "Hi there.")]
    assert len(found) == 63
    assert transcripts.format_transcripts(spoken.limit(0)).count() == 0
