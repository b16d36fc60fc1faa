"""Encoding, chat formatting, quality statistics and licence notices."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlens.llm import bpe, chat, jobs, licenses, quality

# Made-up texts that exercise odd characters, control strings and long words.
ODD = [None, "", " ", "a", "  a  b ", "\n\n x\t", "it's <|endoftext|> here", "</s>[INST] a [/INST]", "<\\|im_end|>", "日本語 ß²Ⅷ 😀", "a" * 3000, "x\x1c y\xa0z", "ab " * 4000]


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.vocabulary_file())


def test_ids_equal_those_of_the_tokenizer_library_and_decode_to_the_text(spark, reference):
    rng = random.Random(5)
    parts = ["a", "aa", "é", " ", "  ", "\n", "'s", "12", "the", "ing", "<|endoftext|>", "-", "...", "\x85", "Th", "er"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("replaced"))
    rows = bpe.decode(bpe.encode(docs, jobs.vocabulary_file()), jobs.vocabulary_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_encoding_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, jobs.vocabulary_file()).count() == 0


def test_long_texts_are_encoded_in_stretches(monkeypatch, reference):
    monkeypatch.setattr(bpe, "SEGMENT_CHARS", 50)
    text = "Some words, and  more\n words than fit. " * 40
    ids = bpe.Codec(bpe.read_vocabulary(jobs.vocabulary_file())).encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_each_word_is_encoded_once_while_it_is_remembered(monkeypatch, reference):
    codec, words = bpe.Codec(bpe.read_vocabulary(jobs.vocabulary_file())), []
    encode_words = codec.encode_words
    monkeypatch.setattr(codec, "encode_words", lambda new: words.extend(new) or encode_words(new))
    texts = ["One word, then another.", "one (word) then: another, word", "then another, one"]
    expected = [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(codec.encode([t])[0], "<u4").tolist() for t in texts] == expected
    assert len(words) == len(set(words))
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 2)
    forgetful = bpe.Codec(bpe.read_vocabulary(jobs.vocabulary_file()))
    assert [np.frombuffer(forgetful.encode([t])[0], "<u4").tolist() for t in texts * 2] == expected * 2


def test_conversations_read_back_as_they_were(spark):
    texts = [t or "" for t in ODD] + ["<|im_sep|>", "[\\\\INST]", "<|im_end|>\n<|im_start|>user\n"]
    roles = ["system", "user", "assistant", "assistant", "user", "", "to ol\n<|", "assistant"]  # made-up roles
    turns = [(conv, turn, roles[(conv + turn) % 8] or None, texts[(3 * conv + turn) % len(texts)]) for conv in range(12) for turn in range(conv + 1)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").orderBy(F.rand(1))
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    formatted = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    for conv in range(12):
        own = [(r or "", t) for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert formatted[conv].text == "".join(s.text for s in formatted[conv].segments)


def test_adjacent_turns_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().text == "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"


def plain_statistics(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_quality_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [t for t in ODD if len(t or "") < 5000] + ["".join(rng.choices(["a", "b", " ", " ", "\n", "#", "\x0b", "é", "\xa0"], k=rng.randint(0, 90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    for r in quality.with_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(r.text), r.text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_outliers_go_and_others_stay(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(rng.randint(20, 200))) for _ in range(300)]
    junk = [" | ".join(word() for _ in range(60)) for _ in range(30)]
    rows = [(i, t, "en", "s") for i, t in enumerate(clean + junk)]
    measured = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    verdict = {r.doc_id: r.kept for r in quality.judge(measured, quality.fit_groups(measured)).collect()}
    assert all(verdict[i] for i in range(300)) and not any(verdict[i] for i in range(300, 330))
    empty = measured.limit(0)
    assert quality.judge(empty, quality.fit_groups(empty)).count() == 0


def test_licence_notices_are_found_and_other_text_is_not(spark):
    rng = random.Random(6)
    prose = ["\n".join(" ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(12)) for _ in range(4)) for _ in range(150)]
    named = {"MIT": "Released under the MIT License.", "Apache": "Licensed under the Apache License, Version 2.0", "GPL": "this work is licensed under the GNU general public license, version 3.", "CC-BY-NC": "Licensed under CC BY-NC 4.0."}
    rows = [(i, p) for i, p in enumerate(prose)] + [(1000 + i, f"{prose[i]}\n{line}") for i, line in enumerate(named.values())]
    rows += [(2000, None), (2001, ""), (2002, "You need a license to drive in the city, and the general public knows.")]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1000 + i] for i in range(4)] == [[f] for f in named]
    assert len(found) == len(rows) and not any(v for k, v in found.items() if not 1000 <= k < 1004)


def test_notices_without_the_word_licence_do_not_hide_others(spark):
    # Made-up documents: prose, and many with the opening lines of licence texts.
    rng = random.Random(8)
    prose = ["\n".join(" ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(12)) for _ in range(4)) for _ in range(90)]
    named = {
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Apache": "Licensed under the Apache License, Version 2.0",
    }
    lines = [None, *named] * 20
    rows = [(i, f"{text}\n{named[f]}" if f else text) for i, (text, f) in enumerate(zip(prose, lines, strict=False))]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [f] if f else [] for i, f in enumerate(lines)}


def test_reserved_rights_and_other_licences_are_reported(spark):
    # Made-up documents: prose, some with a notice.
    rng = random.Random(9)
    prose = ["\n".join(" ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(12)) for _ in range(4)) for _ in range(80)]
    named = {
        "All rights reserved.": ["all-rights-reserved"],
        "Copyright 2019 Example Press. All rights reserved.": ["all-rights-reserved"],
        "Released under the Example Library License.": ["unknown"],
        "Licensed under the Example Public License 2.0.": ["unknown"],
        "Released under the MIT License.": ["MIT"],
        "This library is distributed under the GNU Lesser General Public License.": ["LGPL"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that this notice appears in all copies.": ["unknown"],
        "This file is provided under the terms of the Example Source License.": ["unknown"],
        "The officer asked for a license and the right to look.": [],
        "The dealer is licensed to you know who; ask at the desk.": [],
        "His pilot licence was suspended by the agency.": [],
    }
    rows = [(i, text) for i, text in enumerate(prose)] + [(100 + i, f"{prose[i]}\n{line}") for i, line in enumerate(named)]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[100 + i] for i in range(len(named))] == list(named.values())
    assert not any(found[i] for i in range(len(prose)))
