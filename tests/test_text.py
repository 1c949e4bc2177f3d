"""Word-frequency jobs against plain SQL, plus the fixture corpus and estimates."""

from __future__ import annotations

import os

import pytest

from quarry.operators import text as ops
from quarry.plans import text
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_by_source, text.WORD_COUNT_BY_SOURCE_SQL),
    (text.top_words_job, text.TOP_WORDS_SQL),
    (text.same_frequency_words, text.SAME_FREQUENCY_WORDS_SQL),
    (text.same_frequency_word_rows, text.SAME_FREQUENCY_WORD_ROWS_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.repeated_lines, text.REPEATED_LINES_SQL),
    (text.word_pair_count, text.WORD_PAIR_COUNT_SQL),
    (text.source_keywords, text.SOURCE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir).collect(), duck_rows(data_dir, sql))


def test_fixture_corpus(spark):
    lines = spark.createDataFrame(
        [(1, "The cat, the dog; the cat's well-known dog."), (2, ""), (3, "café -- the")], "line_id long, value string"
    )
    counts = dict(ops.word_count(lines).collect())
    assert counts == {"the": 3, "dog": 2, "--": 1, "The": 1, "caf": 1, "cat": 1, "cat's": 1, "well-known": 1}
    top = [r["word"] for r in ops.top_words(ops.word_count(lines), 3).orderBy("pos").collect()]
    assert top == ["the", "dog", "--"]
    groups = ops.same_frequency_words(ops.word_count(lines)).collect()
    assert [(g["n"], g["n_words"], g["words"]) for g in groups] == [
        (1, 6, ["--", "The", "caf", "cat", "cat's", "well-known"])
    ]


def test_word_counts_sum_to_tokens(spark, mid_dir):
    counts = text.word_count(spark, mid_dir)
    total = counts.agg({"n": "sum"}).first()[0]
    assert total == text.tokenize_lines(spark, mid_dir).count()


def test_distinct_estimate_within_bounds(spark, mid_dir):
    row = text.distinct_words_approx(spark, mid_dir).first()
    exact = duck_rows(mid_dir, f"WITH {text.WORDS_CTE} SELECT count(*), count(DISTINCT word) FROM words")[0]
    assert row["n_tokens"] == exact[0]
    assert abs(row["n_distinct"] - exact[1]) <= 0.03 * exact[1]


def test_heavy_hitters_bounds(spark, mid_dir):
    got = {r["word"]: r["n_est"] for r in text.heavy_hitter_words_approx(spark, mid_dir).collect()}
    counts = dict(duck_rows(mid_dir, text.WORD_COUNT_SQL))
    n = sum(counts.values())
    for word, c in counts.items():
        if c >= 0.005 * n:
            assert word in got
        if c < 0.004 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * n


def test_same_count_report_lists_highest_count_first(spark, small_dir):
    import glob

    from quarry.session import shared_dir

    text.top_words_job(spark, small_dir)
    folder = max(glob.glob(f"{shared_dir(spark)}/quarry/top_words_job/run-*/same_frequency"), key=os.path.getmtime)
    lines = [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8")]
    counts = [int(line.split("\t")[0]) for line in lines]
    assert counts and counts == sorted(counts, reverse=True)


def test_groups_of_one_count_come_highest_first(spark, mid_dir):
    counts = [r.n for r in text.same_frequency_words(spark, mid_dir).collect()]
    assert len(counts) > 5 and counts == sorted(counts, reverse=True)


def test_white_space_around_lines(spark):
    lines = spark.createDataFrame([(1, "a b \u2028"), (2, "\u00a0\ta b"), (3, "a\nb\n"), (4, "\u2028")], "line_id long, value string")
    assert [tuple(r) for r in ops.repeated_lines(lines).collect()] == [("a b", 2, 1)]


def test_text_file_folders(spark, tmp_path):
    for folder, content in {"source=001": "one two\r\n\rlast", "source=b%2Fc": "\u00e9 x-y\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.txt").write_bytes(content.encode())
    found = {tuple(r) for r in text.text_files_summary(spark, str(tmp_path)).collect()}
    assert found == {("001", 3, 3, 11, 7), ("b/c", 1, 1, 5, 5)}
