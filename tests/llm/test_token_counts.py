"""Token counts against one call of the tokenizer's library per text; all texts are made up for the tests."""

import os
import random

import pytest

from quarry.llm import token_counts
from quarry.llm.tokens import tokenizer_file

RNG = random.Random(4)
WORDS = ["the", "of", "Zaubereiüber", "naïve,", "it's", "<|endoftext|>", "42.", "日本語", "antidisestablish", "\n", "", "x" * 80]
TEXTS = [None, "", " ", "a\n\n\nb", "y" * 50_000, *(" ".join(RNG.choices(WORDS, k=RNG.randint(1, 60))) for _ in range(200))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.path.dirname(tokenizer_file()), name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        counts = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    else:
        from sentencepiece import SentencePieceProcessor

        counts = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode([text or "" for text in TEXTS])]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = docs.select("doc_id", token_counts.token_count("text", token_counts.share_lengths(docs, path)).alias("n_tokens")).collect()
    assert dict(found) == dict(enumerate(counts))


def test_frequent_words_are_found_over_all_tasks(spark):
    texts = [(" ".join([f"w{i}" for i in range(40) for _ in range(i + 1)] + [f"rare{k}"]),) for k in range(30)]
    docs = spark.createDataFrame(texts, "text string").repartition(9)
    assert set(token_counts.frequent_words(docs, 10)) == {f"w{i}" for i in range(30, 40)}
    assert token_counts.frequent_words(docs.limit(0), 10) == []


def test_documents_table(spark, odd_dir):
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = token_counts.count_tokens(spark, odd_dir, limit=100).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in rows) == sorted((r.doc_id or -1, len((r.text or "").encode())) for r in texts)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
