"""Operators on documents, against brute force, round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeward.llm import (decontaminate, exact_dedup, language, licenses, packing, queries, simhash, token_store, tokens,
                          toxicity)
from lakeward.operators.components import connected_components
from lakeward.session import run_dir, stored

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
DOCS = "doc_id long, text string, score string, row long"
ODD = [(1, None, "x", 1), (2, "", "x", 2), (3, " \t\n", "x", 3), (4, "One  two\nthree.", "x", 4), (5, "one two three.", "x", 5),
       (6, "One two three.", "x", 6), (6, "One two three.", "x", 6), (None, "no id", "x", 7),
       (8, "long text " * 40_000, "x", 8), (9, "long text " * 40_000, "x", 9), (10, "12 34 !!", "x", 10)]


def tokenizer_path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like results."""
    return spark.createDataFrame(ODD, DOCS)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_encode_like_whole_texts(name):
    encode, pick = tokens.PieceEncoder(tokenizer_path(name), remember=500).encode, random.Random(1)
    parts = ["a", "It", "'s", " ", "  ", "\n", " \n", "\x1c", "é", "é", "12", "...", ",", "\xa0", "\t", " word", " ÀÉß", "漢字",
             "　", "<|endoftext|>", "I'll", "###", "word'", "'", "x" * 120]
    library = tokens.PieceEncoder(tokenizer_path(name)).tokenizer
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_packed_pieces_rebuild_documents_without_gaps(spark, odd):
    path = tokenizer_path("word_bpe_49k.json")
    packed = packing.pack_documents(odd, path, capacity=64)
    rows, encode = packed.collect(), tokens.PieceEncoder(path).encode
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].add((r.start, r.ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in ODD:
        whole = encode(text or "") + struct.pack("<I", 1)
        assert b"".join(ids for _, ids, _ in sorted(by_doc[doc_id])) == whole
        assert {n for *_, n in by_doc[doc_id]} == {len(whole) // 4}
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.sequences(packed).where(F.length("ids") != 4 * F.col("length")).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.token_pieces(odd, path, capacity=100)


def test_packing_cuts_few_documents():
    """Sequences are full but for the last few, and documents that fit in one are mostly whole."""
    pick = random.Random(7)
    for lengths in ([pick.randint(1, 900) for _ in range(3000)], [683] * 100, [1] * 5000, [5000, 2048, 2047, 1], [], [100_000]):
        docs = [(i, bytes(pick.randrange(256) for _ in range(4)) * n) for i, n in enumerate(lengths)]
        found = list(packing.fill(iter(docs), 2048))
        sizes = [sum(p.length for p in sequence) for sequence in found]
        assert all(n == 2048 for n in sizes[:-11]) and all(n & (n - 1) == 0 for n in sizes) and sum(sizes) == sum(lengths)
        pieces = defaultdict(list)
        for p in itertools.chain(*found):
            pieces[p.doc_id].append((p.start, p.ids))
            assert len(p.ids) == 4 * p.length
        assert all(b"".join(ids for _, ids in sorted(pieces[i])) == ids for i, ids in docs)
        assert sum(len(own) for own in pieces.values()) <= len(docs) + len(found)


def test_packing_report_stores_the_ids(spark, odd, tmp_path, monkeypatch):
    path, kept = tokenizer_path("word_bpe_49k.json"), {}
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(packing, "stored", lambda df, name: stored(df, kept.setdefault(name, df.columns) and name))
    rows = queries.packed_documents(spark, str(tmp_path)).where("doc_id = 4").orderBy("start").collect()
    ids = tokens.PieceEncoder(path).encode("One  two\nthree.") + struct.pack("<I", 1)
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) for r in rows]
    assert "ids" in kept["token-pieces"]


def test_token_store_round_trip(spark, odd):
    path, folder = tokenizer_path("byte_bpe_50k.json"), run_dir(spark, "test-tokens")
    token_store.write_tokens(odd, folder, path)
    rows = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    encode = tokens.PieceEncoder(path).encode
    assert Counter((r.doc_id, r.ids) for r in rows) == Counter((i, encode(t or "") + bytes(4)) for i, t, *_ in ODD)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(i for i, *_ in ODD if i is not None)


def test_reading_chosen_documents_expands_only_them(spark, odd):
    path, folder = tokenizer_path("byte_bpe_50k.json"), run_dir(spark, "test-tokens")
    token_store.write_tokens(odd, folder, path, shard_tokens=1000)
    encode = tokens.PieceEncoder(path).encode
    whole = {i: encode(t or "") + bytes(4) for i, t, *_ in ODD}
    asked = [(1, None, None), (4, 1, 2), (8, 70_001, 5), (8, 70_001, 5), (9, 79_990, 10**9), (9, 10**9, 3), (10, 2, 0), (77, 0, 1), (None, 0, 1)]
    found = token_store.read_parts(spark, folder, spark.createDataFrame(asked, "doc_id long, first long, n_tokens long")).collect()
    want = {(i, a or 0, whole[i][4 * (a or 0):][:len(whole[i]) if n is None else 4 * n]) for i, a, n in asked if i in whole and i}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_stretches_match_the_whole_expansion():
    pick = np.random.default_rng(8)
    ids = pick.integers(0, 3, 3000).astype("<u4")
    symbols, _, rules, first = token_store.repair(ids, np.arange(3000) == 2999, least=4)
    sizes = token_store.rule_sizes(rules, first)
    assert len(rules) and (sizes == np.diff(token_store.expansions(rules, first)[1])).all()
    for start, end in [(0, 3000), (0, 0), (2999, 4000), (5000, 6000), *np.sort(pick.integers(0, 3000, (200, 2))).tolist()]:
        assert (token_store.stretch(symbols, first, rules, sizes, start, end) == ids[start:end]).all()


def test_repair_expands_to_its_input():
    pick = np.random.default_rng(2)
    for n, kinds in ((1, 1), (50, 1), (5000, 3), (20_000, 40)):
        ids = pick.integers(0, kinds, n).astype("<u4")
        last = pick.random(n) < 0.01
        last[-1] = True
        symbols, ends, rules, first = token_store.repair(ids, last, least=4)
        back, lengths = token_store.expand(symbols, first, *token_store.expansions(rules, first))
        assert (back == ids).all() and len(symbols) <= n
        assert (np.cumsum(lengths)[ends] - 1 == np.flatnonzero(last)).all()


@pytest.mark.parametrize("block_bytes", [4, 16384])
def test_copies_match_normalised_texts(spark, odd, block_bytes):
    docs = odd if block_bytes > 4 else odd.where("length(text) < 99 or text is null")
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = Counter((i, min((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids)
    got = exact_dedup.find_copies(docs, block_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def simple_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd):
    got = simhash.fingerprints(odd.where("length(text) < 99 or text is null")).collect()
    texts = {i: t or "" for i, t, *_ in ODD}
    assert all(r.fingerprint % 2**64 == simple_fingerprint(texts[r.doc_id]) for r in got)


@pytest.mark.parametrize("cell_rows", [20_000, 50])
def test_linked_fingerprints_match_brute_force(spark, monkeypatch, cell_rows):
    """Chains and dense clusters around a few centres, also with cells that are cut into tiles."""
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    pick, prints = random.Random(3), set()
    for _ in range(6):
        centre = pick.getrandbits(64)
        for _ in range(120):
            one = centre
            for _ in range(pick.choice((1, 2, 3, 5, 8, 12))):
                one ^= 1 << pick.randrange(64)
            prints.add(one)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def top(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                root[top(a)] = top(b)
    df = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {r.node % 2**64: r.component for r in connected_components(simhash.links(df, 4)).collect()}
    groups = lambda label: {frozenset(p for p in prints if label(p) == x) for x in {label(p) for p in prints}}
    assert groups(lambda p: found.get(p, ("alone", p))) == groups(top)


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    empty = {r.component_id for r in rows if r.doc_id in (1, 2, 3)}
    assert empty == {1} and {r.component_id for r in rows if r.doc_id in (8, 9)} == {8}
    assert simhash.near_duplicates(odd.limit(0)).isEmpty()


def test_edit_distance_matches_table():
    pick = random.Random(4)
    for _ in range(1500):
        a, b = ([pick.choice("abcd") for _ in range(pick.randint(1, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert decontaminate.distances(a, b) == row[1:]


def test_benchmark_passages_with_edits(spark, odd):
    words = [f"word{i}" for i in range(40)]
    item, pad = " ".join(words[:20]), "unrelated filler text " * 30
    edited = words[:20]
    edited[3], edited[11] = "other", "changed"
    del edited[16]
    docs = spark.createDataFrame([(1, pad + item.upper() + ", " + pad), (2, pad + " ".join(edited) + " " + pad), (3, pad),
                                  (4, " ".join(words[:9])), (5, None), (6, item + " between " + item)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (10, " ".join(words[20:]))], "item_id long, text string")
    for chars in (10, 10**6):
        got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.edits)
               for r in decontaminate.find_passages(docs, bench, block_chars=chars).collect()}
        assert got == {(1, 7, 90, 20, 0), (2, 7, 90, 19, 3), (6, 7, 0, 20, 0), (6, 7, 21, 20, 0)}
    assert decontaminate.find_passages(odd, bench).isEmpty()


def test_short_and_unspaced_benchmark_items(spark):
    chinese, thai = "水在标准大气压下的沸点是多少摄氏度", "น้ำเดือดที่อุณหภูมิเท่าไร"
    docs = spark.createDataFrame([(1, "They asked: who wrote Hamlet? Nobody knew."), (2, "Who really wrote Hamlet?"),
                                  (3, f"问题：{chinese}？答案"), (4, f"问题：{chinese.replace('标准', '正常')}？"), (5, f"ถาม{thai}ครับ"),
                                  (6, "水"), (7, "who wrote hamlet who wrote hamlet")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, chinese), (3, thai), (4, "?!")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.edits) for r in decontaminate.find_passages(docs, bench).collect())
    assert got == [(1, 1, 2, 0), (3, 2, 2, 0), (4, 2, 2, 2), (5, 3, 3, 0), (7, 1, 0, 0), (7, 1, 3, 0)]


def test_language_of_held_out_rows(spark, odd):
    letters, pick = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}, random.Random(5)
    text = lambda lang: " ".join("".join(pick.choice(letters[lang]) for _ in range(5)) for _ in range(12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language.fit(spark.createDataFrame(rows[:60] + [(999, "x", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame(rows[60:], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify(test, model).collect()} == {i: x for i, _, x in rows[60:]}
    found = language.identify(odd, model).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 10} and len(found) == len(ODD)
    assert language.identify(odd, language.fit(test.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_texts_are_not_unknown_for_want_of_a_model(spark, odd):
    for lang in (None, "und"):
        model = language.fit(spark.createDataFrame([(1, "some text", lang)], "doc_id long, text string, lang string"))
        found = language.identify(odd, model).collect()
        assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 10}
        assert {r.doc_id for r in found if r.lang_pred is None} == {4, 5, 6, None, 8, 9}


def test_codewords_differ():
    for n in (2, 3, 5, 12, 40):
        codes = language.codewords(n)
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, codes.shape[1] // 5)


def test_toxicity_lexicon(spark, odd):
    pick, common = random.Random(6), [f"w{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    rows = []
    for i in range(400):  # "grumbo" stands for an insult
        words = [pick.choice(common) for _ in range(pick.randint(5, 300))]
        if i % 8 == 0:
            words[2] = pick.choice(("grumbo", "Grumbos", "grumboish"))
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert list(lexicon.weights) == ["grumbo"]
    lexicon.exceptions.append("grumbo pie")
    new = spark.createDataFrame([(1, "you grumb0 there"), (2, "a gruмbo"), (3, "some grumbo pie"), (4, "ungrumbo"), (5, None)],
                                "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.3 for r in toxicity.score(new, lexicon).collect()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert toxicity.score(odd, lexicon).where("score >= 0.3").isEmpty()
    assert toxicity.fit(df.limit(0).select("doc_id", "text"), df.select("doc_id", "toxic")).weights == {}


def test_licence_notices(spark, odd):
    texts = {1: "CC-BY cc by cc\nBY. All rights reserved", 2: "GNU Lesser General Public License, version 2.1 or later",
             3: "Licensed under the MIT License.", 4: "occ by ccs", 5: "licensed under CC BY-NC 4.0", 6: "", 7: "É cc by"}
    rows = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    places = lambda i: sorted((b.label, b.first, b.last) for b in rows[i].base)
    assert places(1) == [("cc-by", 0, 1), ("cc-by", 2, 3), ("cc-by", 4, 5), ("reserved", 6, 8)] and rows[1].n_words == 9
    assert places(2) == [("gpl", 2, 4)] and {d.label for d in rows[2].detections} == {"lgpl"}
    assert [(d.label, d.first, d.last) for d in rows[3].detections] == [("mit", 0, 4)]
    assert not rows[4].base and not rows[4].detections and not rows[6].base and rows[6].n_words == 0
    assert {d.label for d in rows[5].detections} == {"cc-by-nc"} and places(7) == [("cc-by", 1, 2)]
    assert licenses.scan(odd).count() == len(ODD) and len(licenses.signature_rules()) > 200


def test_base_phrases_match_brute_force(spark):
    """Places of the general phrases in texts of several blocks, across their borders too."""
    pick = random.Random(9)
    parts = ["cc", "by", "CC-BY", "general", "public", "license", "General Public\nLicense", "all", "rights", "reserved", "é", "x1", "mit license"]
    texts = [" ".join(pick.choice(parts) for _ in range(n)) for n in (1, 5, 399, 400, 401, 900, 3000) for _ in range(4)] + [
        "y " * i + "all rights reserved" for i in range(395, 403)]
    want = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want.append((len(words), sorted((label, i, i + len(phrase.split()) - 1) for phrase, label in licenses.BASE.items()
                                        for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())))
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, sorted(tuple(b) for b in r.base)) for r in rows} == dict(enumerate(want))


def test_texts_with_thousands_of_notices(spark):
    docs = spark.createDataFrame([(1, "MIT License\n" * 16_000), (2, "")], "doc_id long, text string")
    rows = licenses.scan(docs).orderBy("doc_id").collect()
    assert [(d.label, d.first, d.last) for d in rows[0].detections if d.label == "mit"] == [("mit", 2 * i, 2 * i + 1) for i in range(16_000)]
    assert licenses.scan(docs.limit(0)).isEmpty()


def test_real_notice_wording(spark):
    notices = [
        ("// SPDX-License-Identifier: MIT", {"mit"}), ("# SPDX-License-Identifier: Apache-2.0", {"apache"}),
        ("/* SPDX-License-Identifier: GPL-3.0-only */", {"gpl"}), ("SPDX-License-Identifier: (MIT OR Apache-2.0)", {"mit", "apache"}),
        ("SPDX-License-Identifier: ISC. Written with care and mit Liebe", {"isc"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation"
         " files (the \"Software\"), to deal", {"mit"}),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", {"bsd"}),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", {"isc"}),
        ("you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License", {"lgpl"}),
        ("This project is GPLv3.", {"gpl"}), ("License: LGPL-2.1", {"lgpl"}), ("He studied at MIT and likes permission slips.", set())]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections} for r in licenses.scan(docs).collect()}
    assert found == {i: labels for i, (_, labels) in enumerate(notices)}


def test_only_letters_make_a_language():
    model = language.LanguageModel([], np.ones((0, 1)), np.zeros((language.BUCKETS, 1)))
    assert [model.predict(t)[0] for t in ("² ½ ① 12", "", None, "_", "² a", "漢")] == ["und"] * 4 + [None] * 2


def test_encoder_keeps_frequent_words_in_bounded_memory():
    encode = tokens.PieceEncoder(tokenizer_path("byte_bpe_50k.json"), remember=100)
    asked = []
    word = encode._word
    encode._word = lambda *a: asked.append(a[0]) or word(*a)
    letters = "abcdefghij"
    for i in range(1000):  # made-up words
        encode.encode(f"the often w{letters[i // 100]}{letters[i // 10 % 10]}{letters[i % 10]}")
        assert len(encode) + len(encode.before_last) <= 210
    assert asked.count("often") == 1
