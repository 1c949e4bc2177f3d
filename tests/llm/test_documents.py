"""Operators on whole documents against plain Python versions; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from quarry.llm import components, decontaminate, licenses, near_duplicates, personal_data, quality, substrings, toxicity, urls

RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]
BASE = RNG.choices(WORDS, k=300)


def _texts() -> list[str | None]:
    edited = [[*BASE[:at], "changed", *BASE[at + 1 :]] for at in (40, 150, 299)]
    shared = [[*RNG.choices(WORDS, k=30), *BASE[100:160], *RNG.choices(WORDS, k=30)] for _ in range(5)]
    fresh = [RNG.choices(WORDS, k=n) for n in (0, 1, 5, 34, 35, 400)]
    texts = [" ".join(ws) for ws in [BASE, BASE, *edited, *shared, *fresh, ["again"] * 90]]
    return [*texts, None, "", "x" * 100_000, "Line one\nLine one\n\tA-B c%%"]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)


def test_repeated_passages_are_removed_everywhere(docs):
    split = [(text or "").split() for text in TEXTS]
    seen: dict[tuple, int] = {}
    for ws in split:
        for at in range(len(ws) - 34):
            seen[tuple(ws[at : at + 35])] = seen.get(tuple(ws[at : at + 35]), 0) + 1
    for row in substrings.remove_repeats(docs).collect():
        ws = split[row.doc_id]
        gone = {at + k for at in range(len(ws) - 34) if seen[tuple(ws[at : at + 35])] > 1 for k in range(35)}
        assert row.n_words == len(ws) and row.words == [w for k, w in enumerate(ws) if k not in gone]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs):
    def fingerprint(text: str | None) -> int:
        ws = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(ws[i : i + 4]), 42) for i in range(max(1, len(ws) - 3))] if ws else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    bits = [fingerprint(text) for text in TEXTS]
    group = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            group[i] = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4)
    found = near_duplicates.near_duplicates(docs).collect()
    assert {row.doc_id: (row.bits % (1 << 64), row.component_id) for row in found} == dict(enumerate(zip(bits, group)))
    assert near_duplicates.one_of_each(docs).count() == len(set(group))
    assert near_duplicates.one_of_each(docs.limit(0)).columns == docs.columns


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    one, two, three = (" ".join(RNG.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, three)], key=str)


def test_fingerprints_within_four_bits_share_an_anchor():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 63, 2000).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in one], np.uint64)
    assert all(set(a) & set(b) for a, b in zip(near_duplicates.anchors(one).tolist(), near_duplicates.anchors(one ^ flips).tolist()))


def test_large_anchor_groups_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 20)
    values = [(i, int(i ^ i >> 1) << 20) for i in range(512)]  # neighbours differ in one bit
    links = near_duplicates.fingerprint_links(spark.createDataFrame(values, "id long, bits long"))
    assert {row.component for row in components.connected_components(links).collect()} == {0}


@pytest.mark.parametrize("shift", [0, 32])
def test_common_anchors_lose_no_link(spark, monkeypatch, shift):
    monkeypatch.setattr(near_duplicates, "PIECE", 50)
    rng = np.random.default_rng(4)
    # One half is the same everywhere but for a bit or two, so all share anchors; the other half holds pairs up to four bits apart.
    seeds = rng.integers(0, 1 << 31, 150).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(31, n % 5, replace=False)) for n in range(150)], np.uint64)
    values = np.unique(np.concatenate((seeds, seeds ^ flips)) << np.uint64(shift) ^ np.uint64(3 << 33 - shift))
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    group = list(range(len(values)))
    for _ in range(4):
        for a, b in near.tolist():
            group[a] = group[b] = min(group[a], group[b])
    rows = list(enumerate(values.view(np.int64).tolist()))
    links = near_duplicates.fingerprint_links(spark.createDataFrame(rows, "id long, bits long"))
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == group and len(found) > 200


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_longest_matches_name_item_and_places():
    ws = [w.encode() for w in WORDS]
    needles = decontaminate.Needles([("a", ws[:40]), ("b", ws[20:60]), ("short", ws[5:8]), ("none", [])])
    text = b" ".join([b"other", *ws[3:45], b"other", *ws[:9]])
    (n_words, matches), (none, empty) = needles.search([text, b""])
    found = {(m["item"], m["first"], m["end"], m["item_first"]) for m in matches}
    assert found == {("a", 1, 38, 3), ("b", 18, 43, 0), ("short", 3, 6, 0), ("short", 49, 52, 0)}
    assert (n_words, none, empty) == (53, 0, [])


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages(spark, docs, block_bytes):
    items = [("b1", " ".join(BASE[95:140]).upper()), ("b2", "Line, one!"), ("b3", None), ("b4", "w1 w1 w1 nowhere"), ("b5", " ".join(BASE[120:170]))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        ws = word.findall((text or "").lower())
        for at in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[at : at + 10]), set()).add(item)
    blocks = decontaminate.share_benchmark(spark.createDataFrame(items, "item_id string, text string"), block_bytes)
    assert (len(blocks) > 1) == (block_bytes == 200)
    found = decontaminate.find_passages(docs, blocks).select("doc_id", "n_words", decontaminate.covered("matches").alias("hit"), "items").collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ws, hit, names = word.findall((TEXTS[row.doc_id] or "").lower()), set(), set()
        for window, ids in windows.items():
            for at in range(len(ws) - len(window) + 1):
                if tuple(ws[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= ids
        assert (row.n_words, row.hit, sorted(row["items"])) == (len(ws), len(hit), sorted(names))
    clean = {row.doc_id for row in found if not row.hit}
    assert {row.doc_id for row in decontaminate.without_passages(docs, blocks).collect()} == clean


def test_quality_counts_and_line_labels(docs):
    good = [(quality.document_lines(" ".join(RNG.choices(WORDS, k=30)).encode())[2], 1) for _ in range(30)]
    junk = [(quality.document_lines(b"BUY## NOW$$ HERE%% || NOW$$ ##\n" * 4)[2], 0) for _ in range(30)]
    model = quality.train_line_model(good + junk)
    assert all(all(model.content(lines)) for lines, _ in good) and not any(any(model.content(lines)) for lines, _ in junk)
    rows = {row.doc_id: row for row in quality.assess(docs, model).collect()}
    last = rows[len(TEXTS) - 1]
    assert (last.n_words, last.n_symbols, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (6, 2, 1, 0, True)
    assert rows[0].kept and rows[16].n_repeat_words == 90 and not rows[16].kept
    assert {row.doc_id for row in quality.kept_documents(docs, model).collect()} == {i for i, row in rows.items() if row.kept}
    assert quality.train_line_model([]).content(good[0][0]) == [True]


def test_personal_data(spark):
    # Made-up addresses and numbers, some of them failing their check.
    texts = {
        0: "é mail a.b+c@x.example.com or @x, 10.0.0.255 and 1.2.3.256.",
        1: "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-9999",
        2: "IBAN GB82 WEST 1234 5698 7654 32, ssn 078-05-1120, code 078-05-1120" + " " * 50,
        3: None,
        4: "1 " * 30_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {
        row.doc_id: [(personal_data.KINDS[s.kind].name, (texts[row.doc_id] or "")[s.start : s.end]) for s in row.spans]
        for row in personal_data.find_personal_data(docs).collect()
    }
    assert found[0] == [("email", "a.b+c@x.example.com"), ("ip", "10.0.0.255")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[2] and ("ssn", "078-05-1120") in found[2]
    assert found[3] == found[4] == []
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "é mail <EMAIL> or @x, <IP> and 1.2.3.256." and masked[3] is None and masked[4] == texts[4]
    assert masked[1] == "card <CARD>, not 4111 1111 1111 1112; <PHONE>"
    assert masked[2] == "IBAN <IBAN>, ssn <SSN>, code 078-05-1120" + " " * 50


def test_only_texts_with_a_match_are_cut_up(spark):
    # Made-up texts: marks without a match, no text at all, and rows that come twice or have no id.
    rows = [(1, "a @ b. + -"), (2, ""), (3, None), (None, "to x@y.org"), (4, "to x@y.org"), (4, "to x@y.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = [(row.doc_id, [(s.start, s.end) for s in row.spans]) for row in found.collect()]
    assert sorted(spans, key=str) == [(1, []), (2, []), (3, []), (4, [(3, 10)]), (4, [(3, 10)]), (None, [(3, 10)])]
    assert [row.text for row in personal_data.mask_personal_data(docs).collect()] == ["a @ b. + -", "", None, *["to <EMAIL>"] * 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    tested = re.findall(r"if \(\(Contains\(text#\d+, .?\) AND RLIKE\(text", plan)
    assert len(tested) == plan.count("split(text") == len(personal_data.KINDS)


def test_account_numbers_before_other_capitals_and_amounts(spark):
    # Made-up sentences around published sample numbers.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "DE89370400440532013000", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"Pay to {number} {after}" for number, after in zip(numbers, ["BIC COBADEFFXXX", "EUR 50", "100", "NOK 7", "OK"])]
    docs = spark.createDataFrame([*enumerate(texts), (9, "Pay to DE88370400440532013000 EUR 50")], "doc_id long, text string")
    iban = [kind.name for kind in personal_data.KINDS].index("iban")
    found = {row.doc_id: [(s.start, s.end) for s in row.spans if s.kind == iban] for row in personal_data.find_personal_data(docs).collect()}
    assert found == {**{i: [(7, 7 + len(number))] for i, number in enumerate(numbers)}, 9: []}
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "Pay to <IBAN> BIC COBADEFFXXX" and masked[1] == "Pay to <IBAN> EUR 50"


def test_toxicity_on_held_out_spellings():
    words = ["".join(RNG.choices("abcdefghilmnorstuy", k=RNG.randint(2, 8))) for _ in range(4000)]

    def text(label: int) -> bytes:
        ws = RNG.choices(words, k=60)
        return " ".join([*ws[:30], RNG.choice(["nastyish", "nastyful", "nastying"]), *ws[30:]] if label else ws).encode()

    model = toxicity.train_toxicity([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(2000)])
    scores = model.scores([text(0), b"one two nastyness three", b"", text(0)])
    assert scores[1] >= toxicity.THRESHOLD > max(scores[[0, 2, 3]])
    assert toxicity.train_toxicity([]).scores([b"", b"a"]).tolist() == [0.5, 0.5]


def test_licence_notices(docs):
    text = b"Code.\nReleased under the MIT License.\nA driving licence is needed.\nLicensed under CC BY-NC 4.0."
    assert [(n["license"], n["line"]) for n in licenses.notices_in(text)] == [("MIT", 1), ("CC-BY-NC-4.0", 3)]
    assert all(row.notices == [] for row in licenses.scan_licenses(docs).collect())


def test_licence_notices_inside_long_lines_and_over_several():
    # Made-up prose around customary notices.
    prose = " ".join(RNG.choices(WORDS, k=100))
    inside = f"{prose}\n{prose} Released under the MIT License. {prose}".encode()
    assert [(n["license"], n["line"]) for n in licenses.notices_in(inside)] == [("MIT", 1)]
    header = b"""#!/bin/sh
# Copyright (c) 2020 Somebody
#
# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software and associated documentation files (the
# "Software"), to deal in the Software without restriction.
"""
    apache = b"""/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""
    found = licenses.notices_in(header + apache)
    assert [(n["license"], n["line"], n["differences"]) for n in found] == [("MIT", 3, []), ("Apache-2.0", 7, [])]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Licensed under the MIT License", ["MIT"]),
        ("Released under the MIT License", ["MIT"]),
        ("This library is distributed under the terms of the MIT licence, see below.", ["MIT"]),
        ("Licensed under MIT.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
        ("All code here is available under the Apache 2.0 license.", ["Apache-2.0"]),
        ("Made available under the terms of the Apache Software License 2.0", ["Apache-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("You may copy it under the GPLv3.", ["GPL-3.0"]),
        ("It is free software under the GNU General Public License v2", ["GPL-2.0"]),
        ("Text is available under CC-BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("Foo is free software; you can redistribute it and/or modify\n it under the terms of the GNU General Public License as published by\n"
         " the Free Software Foundation; either version 2 of the License, or any later version.", ["GPL-2.0"]),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
         "License as published by the Free Software Foundation; either version 2.1 of the License", ["LGPL-2.1"]),
        ("Licensed under the Mozilla Public License, version 2.0.", ["MPL-2.0"]),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed\n"
         " * with this file, You can obtain one at https://mozilla.org/MPL/2.0/. */", ["MPL-2.0"]),
        ("Released under the ISC License", ["ISC"]),
        ("Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the\n"
         "above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This data is released under CC0 1.0 Universal.", ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.\nAnyone is free to copy, modify, publish, use it.", ["Unlicense"]),
        ("This file is not licensed under the MIT License.", []),
        ("It was never released under the Apache License, Version 2.0", []),
        ("A warranty is not given. Licensed under the MIT License.", ["MIT"]),
        ("Licensed under CC BY-NC-SA 4.0.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("She studied at MIT and has a driving licence.", []),
        ("The MIT License is short.", []),
    ],
)
def test_licence_notices_in_other_words(text, names):
    assert [n["license"] for n in licenses.notices_in(text.encode())] == names


def test_url_rules(spark):
    known = ["http://a.net/x", "https://B.Example.NET/en/1?q#f", "http://example.com/de/a", "http://example.com/dex", "http://x.org/fr/", "no url", None, "http://b.net", "http://notexample.com/de/"]
    rows = [(i, url) for i, url in enumerate(known + [f"http://h{i}.example.org/{i % 7}/p" for i in range(500)])]
    found = {row.page_id: (row.host, row.rule, row.verdict) for row in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), urls.URL_RULES).collect()}
    assert [found[i] for i in range(len(known))] == [
        ("a.net", "net/", "block"),
        ("b.example.net", "example.net/en/", "allow"),
        ("example.com", "example.com/de/", "block"),
        ("example.com", None, "allow"),
        ("x.org", "org/fr/", "allow"),
        ("", None, "allow"),
        ("", None, "allow"),
        ("b.net", None, "allow"),
        ("notexample.com", None, "allow"),
    ]
    assert {found[i][1:] for i in range(len(known), len(rows))} == {(None, "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    keys = urls.key_hashes([f"k{i}" for i in range(20_000)])
    listed, others = keys[:3000], keys[3000:]
    frame = spark.createDataFrame([tuple(row) for row in others.view(np.int64).tolist()], "a long, b long")
    cascade = urls.build_cascade(listed, frame, len(others))
    assert len(cascade.levels) > 1 and cascade.contains(listed).all() and not cascade.contains(others).any()
