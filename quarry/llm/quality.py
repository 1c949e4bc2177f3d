"""Quality rules for documents: fixed counts, and the share of lines that read as content.

A linear-chain conditional random field labels each line of a document as
content or boilerplate, from the line's own make-up and its neighbours' labels.
It learns from a bounded sample of documents with a quality label, each line
taking its document's label.  A document is kept if its content lines hold at
least half of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import WordHashes, covered_by, text_slices, window_hashes
from quarry.sources.tables import read_table

TRAINING_DOCUMENTS = 3000  # labelled documents that the line model learns from
TRAINING_LINES = 50  # longer documents are cut into sequences of so many lines for training
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT, MIN_CONTENT_SHARE = 20, 30, 0.5

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
UPPER, DIGITS, MARKS = bytes(range(65, 91)), b"0123456789", b".,;:!?"
N_FEATURES = 9

_hashes = WordHashes()


def line_features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """What the line model sees of a line."""
    size, count = len(line), len(words)
    share = lambda chars: (size - len(line.translate(None, chars))) / size
    return (
        1.0,
        min(1.0, 5 * share(SYMBOLS)),
        share(UPPER),
        share(DIGITS),
        min(1.0, 5 * share(MARKS)),
        min(2.0, size / count / 10),
        min(1.0, count / 50),
        1 - len(set(words)) / count,
        float(seen),
    )


@dataclass
class LineModel:
    """A two-state chain: ``weights`` score a line as content, ``steps`` the label pairs (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def content(self, features: list[tuple[float, ...]]) -> list[bool]:
        """The most likely labels of a document's lines, by Viterbi decoding."""
        scores = (np.array(features) @ self.weights).tolist()
        (drop_drop, drop_keep), (keep_drop, keep_keep) = self.steps.tolist()
        drop, keep, back = 0.0, scores[0], []
        for score in scores[1:]:
            to_drop, to_keep = keep + keep_drop > drop + drop_drop, keep + keep_keep >= drop + drop_keep
            back.append((to_drop, to_keep))
            drop, keep = (keep + keep_drop if to_drop else drop + drop_drop), (keep + keep_keep if to_keep else drop + drop_keep) + score
        labels = [keep >= drop]
        for choices in reversed(back):
            labels.append(choices[labels[-1]])
        return labels[::-1]


def train_line_model(documents: list[tuple[list, int]], rounds: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the chain to (line features, label) pairs by gradient ascent on the conditional likelihood.

    Without examples of both labels every line counts as content.
    """
    parts = [(lines[at : at + TRAINING_LINES], label) for lines, label in documents for at in range(0, len(lines), TRAINING_LINES)]
    if len({label for _, label in parts}) < 2:
        return LineModel(np.eye(1, N_FEATURES)[0], np.zeros((2, 2)))
    parts.sort(key=lambda part: -len(part[0]))
    n, longest = len(parts), len(parts[0][0])
    x = np.zeros((longest, n, N_FEATURES))
    for i, (lines, _) in enumerate(parts):
        x[: len(lines), i] = lines
    y = np.array([label for _, label in parts])
    sizes = np.array([len(lines) for lines, _ in parts])
    live = [int((sizes > t).sum()) for t in range(longest)]
    theta, m, v = np.zeros(N_FEATURES + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        weights, steps = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        emit = np.stack((np.zeros((longest, n)), x @ weights), 2)
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = emit[0]
        for t in range(1, longest):
            k = live[t]
            ahead[t, :k] = np.logaddexp(ahead[t - 1, :k, :1] + steps[0], ahead[t - 1, :k, 1:] + steps[1]) + emit[t, :k]
        for t in range(longest - 2, -1, -1):
            k = live[t + 1]
            after = behind[t + 1, :k] + emit[t + 1, :k]
            behind[t, :k] = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        total = np.logaddexp(*(ahead + behind)[0].T)
        slope = np.zeros_like(theta)
        for t in range(longest):
            k = live[t]
            slope[:N_FEATURES] += (y[:k] - np.exp(ahead[t, :k, 1] + behind[t, :k, 1] - total[:k])) @ x[t, :k]
            if t:
                after = behind[t, :k] + emit[t, :k]
                pairs = np.exp(ahead[t - 1, :k, :, None] + steps + after[:, None, :] - total[:k, None, None]).sum(0)
                same = np.bincount(y[:k], minlength=2)
                slope[N_FEATURES:] += (np.diag(same) - pairs).ravel()
        slope = slope / n - decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def document_lines(text: bytes) -> tuple[list[bytes], list[int], list[tuple[float, ...]]]:
    """The lines with a word, their word counts and their features."""
    lines, sizes, features, seen = [], [], [], set()
    for line in text.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            lines.append(line)
            seen.add(line)
    return lines, sizes, features


def labelled_lines(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[tuple[list, int]]:
    """Line features and quality label of at most ``documents`` labelled documents, picked by a hash of their id."""
    picked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(documents)

    @F.arrow_udf("array<array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([document_lines(text)[2] for part in text_slices(texts) for text in part], pa.list_(pa.list_(pa.float64())))

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", features("text").alias("lines"))
    return [(row["lines"], int(row["quality"] > 0)) for row in rows.toLocalIterator() if row["lines"]]


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(texts: list[bytes], model: LineModel) -> list[tuple]:
    """COUNTS and the share of words in content lines, for each text."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    hashes = _hashes.of([word for words in split for word in words])
    del split
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    keys = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(np.arange(len(keys)) + REPEAT_WINDOW <= ends[owner[: len(keys)]])
    keys = keys[starts] + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    repeated = covered_by(starts[order[np.union1d(again, again + 1)]], REPEAT_WINDOW, len(hashes))
    n_repeat = np.bincount(owner[repeated], minlength=len(texts)).tolist()

    rows = []
    for text, n_words, n_repeated in zip(texts, sizes.tolist(), n_repeat):
        lines, counts, features = document_lines(text)
        content = sum(n for n, kept in zip(counts, model.content(features)) if kept) / n_words if lines else 0.0
        chars = len(text.translate(None, SPACES).decode(errors="replace"))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        rows.append((n_words, chars, n_symbols, len(lines) - len(set(lines)), n_repeated, content))
    return rows


def assess(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts, ``content_share``, ``base_failed`` and ``kept`` of every document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in runs of
    eight that the text repeats.  Null and empty texts have no words and fail.
    Repeated rows are judged each time; only ``doc_id`` and ``text`` are read.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNTS) + ", content_share: double"

    @F.arrow_udf(f"struct<{fields}>")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            rows = [row for part in text_slices(texts) for row in measure(part, model)]
            values = zip(*rows) if rows else [()] * (len(COUNTS) + 1)
            yield pa.StructArray.from_arrays([pa.array(v, pa.int64() if name in COUNTS else pa.float64()) for name, v in zip([*COUNTS, ""], values)], [*COUNTS, "content_share"])

    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    judged = docs.select("doc_id", judge("text").alias("_judged")).select("doc_id", "_judged.*")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))


def kept_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` less those that ``assess`` would not keep; all columns stay as they are."""

    @F.arrow_udf("boolean")
    def keep(texts: pa.Array) -> pa.Array:
        rows = [row for part in text_slices(texts) for row in measure(part, model)]
        return pa.array([n >= MIN_WORDS and 100 * again <= MAX_REPEAT_PERCENT * n and share >= MIN_CONTENT_SHARE for n, _, _, _, again, share in rows], pa.bool_())

    return docs.where(keep("text"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document of the documents table, with a line model trained on the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    return assess(docs, train_line_model(labelled_lines(docs, read_table(spark, sf_dir, "labels"))))
