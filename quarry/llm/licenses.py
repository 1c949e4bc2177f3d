"""Finding licence notices in documents by conditional compression.

A block of text that repeats a licence's wording compresses much better when
the licence is known.  Candidate blocks are runs of words about as long as a
notice, wherever one of the notice's longer words stands; line breaks, comment
marks, punctuation and letter case do not matter.  A block is compressed with and
without the notice as a raw zstandard dictionary and must save enough; where
several notices fit, the one that takes most bytes off wins.  Its wording is then
compared word by word.  Short notices must name the licence and its version but
may word the rest otherwise.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property, lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_slices
from quarry.sources.tables import read_table

# The GNU licences: short name, the word before "General Public License", and version.
_GNU = [("GPL", "", "3.0"), ("GPL", "", "2.0"), ("LGPL", "Lesser ", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Library ", "2.0"), ("AGPL", "Affero ", "3.0")]
# Names of licences in short notices, by SPDX identifier; words in brackets may be missing.
NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache [License] [Version] 2.0"),
    *(
        (f"{short}-{version}", f"[GNU] {name}{version}")
        for short, kind, version in _GNU
        for name in (f"{kind}General Public [License] [version] ", f"{short} [version] ", f"{short} [v]")
    ),
    ("BSD-3-Clause", "BSD 3 Clause [License]"),
    ("BSD-3-Clause", "3 Clause BSD [License]"),
    ("BSD-2-Clause", "BSD 2 Clause [License]"),
    ("BSD-2-Clause", "2 Clause BSD [License]"),
    ("MPL-2.0", "Mozilla Public License [version] [v] 2.0"),
    ("MPL-2.0", "MPL [version] [v] 2.0"),
    ("ISC", "ISC License"),
    ("CC0-1.0", "CC0 [version] 1.0 [Universal]"),
    ("CC0-1.0", "Creative Commons Zero [v] 1.0 [Universal]"),
    ("Unlicense", "Unlicense"),
    *((f"CC-{short}-4.0", f"CC {short} 4.0") for short in ("BY", "BY-NC", "BY-SA")),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 [International] [License]"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 [International] [License]"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 [International] [License]"),
]
# The last two name a further licence right after another notice.
PHRASES = ("[Licensed] under [the] {}", "[Released] under [the] [terms] [of] [the] {}", "or [the] {}", "and [the] {}")

_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
_BSD_2 = f"""{_BSD} the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

# Longer texts; where several fit, the longest counts.
TEXTS = [
    ("MIT", _MIT),
    ("MIT", f"""{_MIT} (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software."""),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"""{_APACHE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-1.0-or-later", _GPL.format("")),  # without a version, any published one may be chosen
    *(
        (f"{short}-{version}", f"{_GPL.format(kind)}{end} version {version}")
        for short, kind, version in _GNU
        for end in ("", " as published by the Free Software Foundation, either")
    ),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""),
]
TEXTS += [
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish"),
]
NOTICES = [
    *((name, phrase.format(text)) for name, text in NAMES for phrase in PHRASES),
    ("MIT", "Licensed under MIT"),
    ("MIT", "Released under MIT"),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NAMES + TEXTS})),
    *TEXTS,
]
CUES = (b"licens", b"permission", b"free software", b"redistribution", b"gpl", b"general public", b"apache", b"creative commons", b"cc by", b"cc-by", b"cc0", b"mozilla", b"mpl", b"public domain", b"neighboring rights")
MIN_SAVING = 0.25
# Short forms are compressed as what they stand for, since a few letters cannot be made shorter.
SPELLED_OUT = {
    b"gpl": b"gnu general public license",
    b"lgpl": b"gnu lesser general public license",
    b"agpl": b"gnu affero general public license",
    b"mpl": b"mozilla public license",
    b"cc": b"creative commons",
}
MAX_DIFFERENCE = 0.1  # of a longer text's words
SHORT = 15  # shorter notices must have all words outside brackets
MAX_BETWEEN = 2  # other words inside a short notice
# Words that turn a notice into that of another licence.
OTHER = {"lesser", "affero", "nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike"}
# Words that, up to three words before a notice in its sentence, deny it.
DENIALS = {b"not", b"never", b"cannot", b"isn", b"wasn", b"aren"}
ANCHOR_CHARS = 7  # words from this length on show where a notice may stand

# A run of letters, or a number without its closing ".0"; "v3" is two words, and so is "GPLv3" before its "3".
_WORD = re.compile(rb"([a-z\x80-\xff]+?(?=v?[0-9])|[a-z\x80-\xff]+|[0-9]+(?:\.[1-9][0-9]*)*)(?:\.0+(?![0-9]))*")

FOUND = pa.struct([("license", pa.string()), ("line", pa.int64()), ("saving", pa.float64()), ("differences", pa.list_(pa.string()))])
FOUND_TYPE = "array<struct<license: string, line: bigint, saving: double, differences: array<string>>>"


def _lowered(text: bytes) -> bytes:
    return text.lower().replace(b"licenc", b"licens")


def _spelled_out(words: list[bytes]) -> bytes:
    return b" ".join(SPELLED_OUT.get(word, word) for word in words)


@dataclass(frozen=True)
class Notice:
    """A customary notice of a licence and what it takes to recognise it."""

    license: str
    text: str

    @cached_property
    def words(self) -> list[bytes]:
        return _WORD.findall(_lowered(self.text.encode()))

    @cached_property
    def known(self) -> frozenset[bytes]:
        return frozenset(self.words)

    @cached_property
    def needed(self) -> frozenset[bytes]:
        """Words that may not be missing: a short notice's own, a longer text's version and kind of licence."""
        if len(self.words) < SHORT:
            return frozenset(_WORD.findall(_lowered(re.sub(r"\[.*?\]", "", self.text).encode())))
        return frozenset(word for before, word in zip(self.words, self.words[1:]) if before == b"version" or word.decode() in OTHER)

    @cached_property
    def anchors(self) -> list[tuple[bytes, int]]:
        if len(self.words) < SHORT:
            longest = max((word for word in self.words if word in self.needed and word != b"under"), key=len)
            return [(longest, self.words.index(longest))]
        return [(word, at) for at, word in enumerate(self.words) if len(word) >= ANCHOR_CHARS]

    @cached_property
    def missing(self) -> int:
        """How many words may be missing."""
        return len(self.words) if len(self.words) < SHORT else int(MAX_DIFFERENCE * len(self.words))

    @cached_property
    def room(self) -> int:
        """How many words before and after its expected place a notice may reach."""
        return 1 + min(self.missing, MAX_BETWEEN if len(self.words) < SHORT else self.missing)

    @cached_property
    def compressor(self) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(_spelled_out(self.words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=known, **PLAIN)

    def confirms(self, differences: list[str]) -> bool:
        lacking = {word[1:].encode() for word in differences if word[0] == "-"}
        between = [word[1:] for word in differences if word[0] == "+"]
        if lacking & self.needed or OTHER.intersection(between):
            return False
        return len(between) <= MAX_BETWEEN if len(self.words) < SHORT else len(differences) <= self.missing


PLAIN = {"write_content_size": False, "level": 19}
FRAME_BYTES = len(zstandard.ZstdCompressor(**PLAIN).compress(b""))  # in every result, whatever the text


@lru_cache(maxsize=1)
def _notices() -> tuple[zstandard.ZstdCompressor, list[Notice], frozenset[bytes]]:
    """A compressor that knows nothing, the notices, and all words that anchor one."""
    notices = [Notice(*notice) for notice in NOTICES]
    return zstandard.ZstdCompressor(**PLAIN), notices, frozenset(word for notice in notices for word, _ in notice.anchors)


def compare_wording(words: list[bytes], notice: list[bytes], needed: frozenset[bytes]) -> tuple[int, int, list[str]]:
    """Where in ``words`` a notice stands, the words of it that are lacking (``-word``), and those put between (``+word``)."""
    steps = SequenceMatcher(None, words, notice, autojunk=False)
    same = [block for block in steps.get_matching_blocks() if block.size]

    def stray(block, gap: int) -> bool:
        return gap > block.size and needed.isdisjoint(notice[block.b : block.b + block.size])

    # A few equal words further away from the rest than they are many do not belong to the notice.
    while len(same) > 1 and stray(same[0], same[1].a - same[0].a - same[0].size):
        del same[0]
    while len(same) > 1 and stray(same[-1], same[-1].a - same[-2].a - same[-2].size):
        del same[-1]
    if not same:
        return 0, 0, [f"-{word.decode(errors='replace')}" for word in notice]
    differences, a, b = [], same[0].a, 0
    for block in [*same, None]:
        next_a, next_b = (block.a, block.b) if block else (a, len(notice))
        differences += [f"-{word.decode(errors='replace')}" for word in notice[b:next_b]] + [f"+{word.decode(errors='replace')}" for word in words[a:next_a]]
        if block:
            a, b = block.a + block.size, block.b + block.size
    return same[0].a, a, differences


def _places(words: list[bytes], notice: Notice, anchors: dict[bytes, list[int]], alone: zstandard.ZstdCompressor) -> list[tuple]:
    """First and last word, share and number of bytes saved, and wording differences of every place where a notice is confirmed."""
    found, done, room = [], 0, notice.room
    for start in sorted({at - offset for word, offset in notice.anchors for at in anchors.get(word, ())}):
        first = max(done, start - room)
        block = words[first : max(first, start + len(notice.words) + room)]
        if not notice.needed.issubset(block) or len(notice.known.difference(block)) > notice.missing:
            continue
        a, b, differences = compare_wording(block, notice.words, notice.needed)
        if notice.confirms(differences):
            # The block may have begun early and cut the notice's end off.
            whole = words[first + a : first + a + len(notice.words) + room]
            again = compare_wording(whole, notice.words, notice.needed)
            if len(again[2]) < len(differences) and notice.confirms(again[2]):
                first, block, (a, b, differences) = first + a, whole, again
            text = _spelled_out(block[a:b])
            plain, known = len(alone.compress(text)) - FRAME_BYTES, len(notice.compressor.compress(text)) - FRAME_BYTES
            if plain - known >= MIN_SAVING * plain:
                done = first + b
                found.append((first + a, done, 1 - known / plain, plain - known, differences))
    return found


def notices_in(text: bytes) -> list[dict]:
    """Confirmed notices of a text, by the line on which they begin; of overlapping ones, the one that saves most bytes."""
    lowered = _lowered(text)
    if not any(cue in lowered for cue in CUES):
        return []
    alone, notices, anchor_words = _notices()
    spots = [(match[1], match.start()) for match in _WORD.finditer(lowered)]
    words = [word for word, _ in spots]
    anchors = defaultdict(list)
    for at, word in enumerate(words):
        if word in anchor_words:
            anchors[word].append(at)
    places = [(a, b, notice.license, *rest) for notice in notices for a, b, *rest in _places(words, notice, anchors, alone)]
    kept: list[tuple] = []
    for place in sorted(places, key=lambda place: place[:2]):
        if words[place[0]] in (b"or", b"and") and (not kept or not 0 <= place[0] - kept[-1][1] <= MAX_BETWEEN):
            continue
        if not kept or place[0] >= kept[-1][1]:
            kept.append(place)
        elif place[4] > kept[-1][4]:
            kept[-1] = place
    found, line, read = [], 0, 0
    for a, _, name, saving, _, differences in kept:
        before = max(0, a - 3)
        if any(words[at] in DENIALS and b"." not in lowered[spots[at][1] : spots[a][1]] for at in range(before, a)):
            continue
        line, read = line + lowered.count(b"\n", read, spots[a][1]), spots[a][1]
        found.append(dict(zip(FOUND.names, (name, line, saving, differences))))
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``notices`` (licence, number of its first line, saving, wording differences) of every document.

    Documents without a notice, null and empty texts have an empty list.
    Repeated rows are scanned each time; only ``doc_id`` and ``text`` are read.
    """

    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([notices_in(text) for part in text_slices(texts) for text in part], pa.list_(FOUND))

    return docs.select("doc_id", scan("text").alias("notices"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document of the documents table."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
