"""Scoring documents for toxicity with subword embeddings.

A word is the mean vector of its character n-grams, so a misspelled word stays
near the right one.  A passage of eight words is the mean of its
words, and a linear softmax over it tells toxic from harmless.  A document is
as toxic as its most toxic passage, in training too; vectors and softmax are
trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_slices
from quarry.sources.tables import read_table

TRAINING_DOCUMENTS = 5000  # labelled documents that the model learns from
PASSAGE_WORDS = 8
NGRAMS, BUCKET_BITS, DIMENSIONS = (3, 4, 5), 16, 8
THRESHOLD = 0.3

_FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def spaced_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased runs of letters and digits, each between single spaces, as bytes; and each text's number of them."""
    split = [text.decode(errors="replace").lower().encode().translate(_FOLD).split() for text in texts]
    joined = b" ".join([b"", *(word for words in split for word in words), b""])
    return np.frombuffer(joined, np.uint8), np.array([len(words) for words in split], np.int64)


def ngrams(joined: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram at every byte, and whether it stays within a word and its spaces."""
    wide, inner = joined.astype(np.uint32), joined != 32
    for n in NGRAMS:
        count = max(0, len(joined) - n + 1)
        code, whole = np.full(count, n, np.uint32), np.ones(count, bool)
        for i in range(n):
            code *= np.uint32(0x01000193)
            code ^= wide[i : i + count]
            if 0 < i < n - 1:
                whole &= inner[i : i + count]
        yield (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), whole


def word_means(joined: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean weight of every word's n-grams."""
    total, count = np.zeros(len(joined)), np.zeros(len(joined), np.int32)
    for bucket, whole in ngrams(joined):
        total[: len(bucket)] += weights[bucket] * whole
        count[: len(bucket)] += whole
    starts = np.flatnonzero(joined == 32)[:-1]
    return np.add.reduceat(total, starts) / np.add.reduceat(count, starts)


def passage_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start among the words of all documents, and the first passage of each document."""
    counts = -(-sizes // PASSAGE_WORDS)
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    return np.repeat(np.cumsum(sizes) - sizes, counts) + within * PASSAGE_WORDS, first


@dataclass
class ToxicityModel:
    """Each bucket's part in the difference of the two softmax outputs, and the difference of their constants."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic; that of no evidence without a word."""
        joined, sizes = spaced_words(texts)
        out = np.full(len(texts), self.bias)
        if sizes.any():
            starts, first = passage_starts(sizes[sizes > 0])
            means = np.add.reduceat(word_means(joined, self.weights), starts) / np.diff(starts, append=sizes.sum())
            out[sizes > 0] += np.maximum.reduceat(means, first)
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def train_toxicity(documents: list[tuple[bytes, int]], rounds: int = 60, rate: float = 0.05, decay: float = 2e-5, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax to (text, label) pairs; without both labels, every text scores the known label's share."""
    joined, sizes = spaced_words([text for text, _ in documents])
    labels = np.array([label for _, label in documents], np.float64)[sizes > 0]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    sizes = sizes[sizes > 0]
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in joined.tobytes().split()])
    vocabulary = np.frombuffer(b" ".join([b"", *numbers, b""]), np.uint8)
    word_at = np.cumsum(vocabulary == 32) - 1
    found = [(bucket[whole], word_at[: len(whole)][whole]) for bucket, whole in ngrams(vocabulary)]
    grams, words = map(np.concatenate, zip(*found))
    order = np.argsort(words, kind="stable")
    grams, gram_counts = grams[order], np.bincount(words)
    gram_starts = np.cumsum(gram_counts) - gram_counts
    starts, first = passage_starts(sizes)
    lengths = np.diff(starts, append=len(ids))
    owner = np.repeat(np.arange(len(sizes)), np.diff(first, append=len(starts)))

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax, bias = random.normal(0, 0.5, (DIMENSIONS, 2)), np.array([0.0, np.log(share / (1 - share))])
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    for step in range(1, rounds + 1):
        toward = softmax[:, 1] - softmax[:, 0]
        word_scores = np.add.reduceat((vectors @ toward)[grams], gram_starts) / gram_counts
        passages = np.add.reduceat(word_scores[ids], starts) / lengths
        top = np.lexsort((-passages, owner))[first]  # each document's most toxic passage
        error = (1 / (1 + np.exp(-(passages[top] + bias[1] - bias[0]))) - labels) / len(labels)
        pull = np.zeros(len(numbers))
        for i in range(PASSAGE_WORDS):
            inside = lengths[top] > i
            np.add.at(pull, ids[starts[top[inside]] + i], (error / lengths[top])[inside])
        touched = np.flatnonzero(pull)
        spans = np.concatenate([np.arange(a, a + n) for a, n in zip(gram_starts[touched], gram_counts[touched])])
        by_bucket = np.bincount(grams[spans], np.repeat(pull[touched] / gram_counts[touched], gram_counts[touched]), 1 << BUCKET_BITS)
        along = by_bucket @ vectors
        slopes = (np.outer(by_bucket, toward) + decay * vectors, np.stack((-along, along), 1), np.array([-error.sum(), error.sum()]))
        for (value, mean, square), slope in zip(state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a check sum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[tuple[bytes, int]]:
    """Texts and toxicity labels of at most ``documents`` documents that are not held out, picked by a hash of their id."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
    picked = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").select("text", "toxic")
    return [((row["text"] or "").encode(), int(row["toxic"] > 0)) for row in rows.toLocalIterator()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.3) of every document.

    Null and empty texts get the score of no evidence.  Repeated rows are scored
    each time; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [shared.value.scores(part) for part in text_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document in the documents table, learned from the labels table."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
