"""Phrase counts and collocations against a plain version; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import phrases

RNG = random.Random(2)
WORDS = ["Zé", "of", "The", "new", "york", "b\x1cc", "\0", "x"]


def _text() -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(RNG.randint(0, 60)))


DOCS = [(RNG.choice(["en", "en", "en", "de", None]), _text()) for _ in range(300)] + [("en", None), ("fr", ""), ("en", "new york city " * 400), ("de", "! !")]


def plain_counts(docs: list[tuple]) -> dict[str, Counter]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            ws = re.findall(r"[^\x20\x09]+", piece)
            counts.setdefault(lang or "und", Counter()).update(" ".join(ws[i : i + k]) for k in range(1, 5) for i in range(len(ws) - k + 1))
    return counts


def plain_collocations(counts: Counter, min_count: int) -> dict[str, tuple]:
    found = {}
    frequent = {tuple(p.split(" ")): n for p, n in counts.items() if n >= min_count and " " in p}
    for ws, a in frequent.items():
        inside = [n for longer, n in frequent.items() if len(longer) > len(ws) and any(longer[i : i + len(ws)] == ws for i in range(len(longer)))]
        if all(100 * n < 80 * a for n in inside):
            parts = [(counts[" ".join(ws[:k])], counts[" ".join(ws[k:])]) for k in range(1, len(ws))]
            found[" ".join(ws)] = min((2_000_000 * a // (l + r), k, a, l, r) for k, (l, r) in enumerate(parts))
    return found


@pytest.mark.parametrize(("shard_words", "range_entries"), [(1 << 21, 1 << 22), (150, 64)])
def test_counts_and_collocations(spark, monkeypatch, shard_words, range_entries):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "RANGE_ENTRIES", range_entries)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in DOCS], "lang string, text string, n_words int").repartition(3)
    shards = phrases.index_shards(docs)
    expected = plain_counts(DOCS)
    assert {row.lang: row.n for row in shards.groupBy("lang").agg({"n_words": "sum"}).toDF("lang", "n").collect()} == {
        lang: sum(n for phrase, n in counts.items() if " " not in phrase) for lang, counts in expected.items()
    }
    found = phrases.frequent_phrases(shards, min_count=5)
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == {(lang, p): n for lang, c in expected.items() for p, n in c.items() if n >= 5}
    strong = phrases.collocations(found).collect()
    assert {(r.lang, r.phrase): (r.score, r.a, r.l, r.r) for r in strong} == {
        (lang, p): (v[0], *v[2:]) for lang, counts in expected.items() for p, v in plain_collocations(counts, 5).items()
    }


def test_frequent_phrases_are_written_once_however_many_shards(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 20)
    rows = [("en", "one two three four five six seven eight " * 3)] * 40
    docs, made = spark.createDataFrame(rows, "lang string, text string").repartition(4), []
    shards = phrases.index_shards(docs)
    assert shards.count() == 40
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *args: made.append(plain(*args)) or made[-1])
    found = {row.phrase: row.n for row in phrases.frequent_phrases(shards).collect()}
    assert found == {phrase: n for phrase, n in plain_counts(rows)["en"].items() if n >= 30}
    assert made[-1].count() == len(found)


def test_words_that_are_language_codes(spark):
    rows = [(lang, f"{word} " * (40 + 10 * i + j)) for i, lang in enumerate(("en", "de", None)) for j, word in enumerate(("en", "de", "und"))]
    found = phrases.frequent_phrases(phrases.index_shards(spark.createDataFrame(rows, "lang string, text string"))).collect()
    assert {(r.lang, r.phrase): r.n for r in found} == {(lang, p): n for lang, c in plain_counts(rows).items() for p, n in c.items() if n >= 30}


def test_few_phrases_in_many_hash_ranges(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_ENTRIES", 64)
    for word in "fe":
        shards = phrases.index_shards(spark.createDataFrame([("en", f"{word} " * 1000)], "lang string, text string"))
        found = {row.phrase: row.n for row in phrases.frequent_phrases(shards).collect()}
        assert found == {" ".join([word] * k): 1001 - k for k in range(1, 5)}


def test_scores_of_counts_near_the_largest_integer(spark):
    n = 2**62
    rows = [("en", "a", 1, n), ("en", "b", 1, n), ("en", "a b", 2, n - 1)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long")).collect()
    assert [row.score for row in found] == [2_000_000 * (n - 1) // (2 * n)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(phrases.frequent_phrases(phrases.index_shards(docs))).count() == 0


def test_index_leads_from_word_to_word():
    numbers = np.append(np.random.default_rng(1).integers(1, 4, 500), 0).astype(np.uint8)
    index = phrases.PhraseIndex.build(numbers)
    found = Counter(zip(*(column.tolist() for column in index.words_at(np.arange(501), 4))))
    assert found == Counter(tuple(np.roll(numbers, -i)[:4].tolist()) for i in range(501))
