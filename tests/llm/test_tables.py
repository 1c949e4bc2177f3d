"""The jobs over whole tables against plain Python versions, hashes included."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import decontaminate, near_duplicates, personal_data, quality, substrings, toxicity, urls
from quarry.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(spark, folder, name, *columns):
    return [tuple(row) for row in read_table(spark, folder, name).select(*columns).collect()]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _windows(words: list, length: int) -> list[tuple]:
    return [tuple(words[at : at + length]) for at in range(len(words) - length + 1)]


def _covered(windows: list[tuple], hit) -> set[int]:
    return {at + k for at, window in enumerate(windows) if hit(window) for k in range(len(window))}


def _same(found: list, expected: list) -> None:
    assert Counter(map(tuple, found)) == Counter(expected)


def test_repeated_passages(spark, folder):
    docs = [(i, _words(text)) for i, text in _rows(spark, folder, "documents", "doc_id", "text")]
    seen = Counter(window for _, words in docs for window in _windows(words, 35))
    expected = []
    for doc_id, words in docs:
        gone = _covered(_windows(words, 35), lambda window: seen[window] > 1)
        expected.append((doc_id, len(words), len(gone), _sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    _same(substrings.deduplicated_substrings(spark, folder).collect(), expected)
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_near_duplicate_groups(spark, folder):
    rows = near_duplicates.near_duplicate_groups(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(i for i, in _rows(spark, folder, "documents", "doc_id"))
    bits = {row.fingerprint: int(row.fingerprint, 16) for row in rows}
    group = {mark: min((r.doc_id for r in rows if r.fingerprint == mark and r.doc_id is not None), default=None) for mark in bits}
    links = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min((g for g in (group[a], group[b]) if g is not None), default=None)
            changed |= (group[a], group[b]) != (least, least)
            group[a] = group[b] = least
    assert all(row.component_id == group[row.fingerprint] for row in rows)


def test_benchmark_passages(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    items: dict[tuple, set] = {}
    for item, text in _rows(spark, folder, "benchmark", "item_id", "text"):
        split = words(text)
        for window in _windows(split, min(10, len(split))) if split else []:
            items.setdefault(window, set()).add(str(item))
    lengths = {len(window) for window in items}
    expected = []
    for doc_id, text in _rows(spark, folder, "documents", "doc_id", "text"):
        split = words(text)
        every = [_windows(split, length) for length in lengths]
        hit = set().union(*(_covered(windows, items.__contains__) for windows in every))
        found = sorted(set().union(*(items.get(window, ()) for windows in every for window in windows)))
        expected.append((doc_id, len(split), len(hit), len(found), _sha(",".join(found)), bool(hit)))
    _same(decontaminate.benchmark_passages(spark, folder).drop("matches").collect(), expected)
    assert any(row[-1] for row in expected)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda found, digits: 16 <= len(digits) <= 19 and _luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found, digits: 8 <= len(digits) <= 15),
}


def test_personal_data(spark, folder):
    expected = []
    for doc_id, text in _rows(spark, folder, "documents", "doc_id", "text"):
        found = {kind: [m for m in re.finditer(pattern, text or "") if check(m[0], re.sub("[^0-9]", "", m[0]))] for kind, (pattern, check) in BASE_KINDS.items()}
        listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, matches in found.items() for m in matches)
        expected.append((doc_id, *map(len, found.values()), _sha(listed)))
    _same(personal_data.personal_data(spark, folder).drop("spans").collect(), expected)


def test_quality_counts(spark, folder):
    expected = []
    for doc_id, text in _rows(spark, folder, "documents", "doc_id", "text"):
        words, lines = _words(text), [line for line in (text or "").split("\n") if _words(line)]
        seen = Counter(_windows(words, 8))
        again = len(_covered(_windows(words, 8), lambda window: seen[window] > 1))
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * again > 30 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), again, failed))
    rows = quality.quality_rules(spark, folder).collect()
    _same([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_toxicity_scores(spark, folder):
    rows = toxicity.toxic_documents(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(i for i, in _rows(spark, folder, "documents", "doc_id"))
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.doc_id is None or row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)


def test_urls(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = []
    for page_id, url in _rows(spark, folder, "pages", "page_id", "url"):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = _lower(host)
        fits = [rule for rule in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        rule = max(fits, key=len, default=None)
        expected.append((page_id, host, path, rule, rules.get(rule, "allow")))
    _same(urls.filtered_urls(spark, folder).collect(), expected)
