"""Token counts of whole texts, looked up word by word.

A first pass over the texts finds the most frequent words with bounded sketches,
and their token counts go to every executor as one small table.  In the second
pass each task adds up a text's pieces: frequent ones from that table, the
others from its process's cache, which encodes what it has not met.  Words are
never shuffled.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import CACHED_CHARS, encoder, tokenizer_file, white_space_chunks
from quarry.sources.tables import read_table

FREQUENT_WORDS = 20_000  # in the shared table, each with and without a space before it
TRACKED_WORDS = 1 << 16  # followed by a sketch
SKETCH_GROUPS = 64  # tasks' sketches are merged in so many groups, then the groups
LIMIT_TOKENS = 1024


@functools.lru_cache(maxsize=1)
def whole_text_counter(file: bytes) -> Callable[[str], int]:
    """Counts a text's tokens in one call of the library that the tokenizer file is for."""
    if file[:1] == b"{":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(file.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=file)
    return lambda text: len(processor.encode(text))


def special_strings(file: bytes) -> list[str] | None:
    """Strings that a byte-level tokenizer turns into one id each; None for a tokenizer of another kind."""
    if file[:1] != b"{":
        return None
    settings = json.loads(file)
    if settings["normalizer"] or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"]:
        return None
    return [token["content"] for token in settings["added_tokens"]]


class TokenLengths(dict):
    """Token counts by piece of text: filled with the frequent pieces, the rest comes from the process's encoder."""

    def __init__(self, file: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self._whole = whole_text_counter(file)
        self._special = special_strings(file)
        self._encoder = None if self._special is None else encoder(file.decode())

    def __missing__(self, piece: str) -> int:
        return len(self._encoder[piece]) // 4

    def count(self, text: str) -> int:
        """Tokens of a whole text; one that holds a special string goes to the library as it is."""
        if self._special is None or any(string in text for string in self._special):
            return self._whole(text)
        return sum(map(self.__getitem__, white_space_chunks(text)))


def frequent_words(docs: DataFrame, number: int = FREQUENT_WORDS) -> list[str]:
    """About the ``number`` most frequent words between spaces, over all of ``docs``.

    Every task follows a fixed number of words in one sketch, and only sketches
    are merged, so nothing here grows with the number of distinct words.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, CACHED_CHARS - 1))
    tracked = F.lit(max(number, TRACKED_WORDS))
    sketches = words.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(F.call_function("approx_top_k_accumulate", "word", tracked).alias("sketch"))
    merged = F.call_function("approx_top_k_combine", "sketch", tracked)
    top = sketches.groupBy(F.lit("all")).agg(F.call_function("approx_top_k_estimate", merged, F.lit(number)).alias("top")).first()
    return [entry["item"] for entry in top["top"]] if top else []


def share_lengths(docs: DataFrame, path: str | None = None) -> Broadcast:
    """The tokenizer file and the token counts of the frequent words of ``docs``, sent to the executors."""
    with open(tokenizer_file(path), "rb") as source:
        file = source.read()
    frequent: dict[str, int] = {}
    if special_strings(file) is not None:
        lengths = TokenLengths(file, {})
        frequent = {piece: lengths[piece] for word in frequent_words(docs) for piece in white_space_chunks(word) + white_space_chunks(f" {word}")}
    return docs.sparkSession.sparkContext.broadcast((file, frequent))


def token_count(text: str | Column, shared: Broadcast) -> Column:
    """The number of tokens of a text column, as the tokenizer's own library gives it for the whole text.

    No begin, end or added special tokens are counted; a special token's string
    inside a text is one token.  Null and empty texts have none.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = TokenLengths(*shared.value)
        for texts in batches:
            yield pa.array([lengths.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)


def count_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, limit: int = LIMIT_TOKENS) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    One row per row of the documents table, repeated ones included.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_tokens", token_count("text", share_lengths(docs, tokenizer_path)))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
