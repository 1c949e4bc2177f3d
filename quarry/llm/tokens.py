"""Encoding whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from array import array
from string import punctuation

from pyspark import Broadcast
from pyspark.sql import SparkSession

END_ID = 0  # closes every document
CACHED_CHARS = 64  # longer runs without white space are encoded each time
CACHED_CHUNKS = 120_000  # in each of a process's two cache generations

# White space as Unicode defines it, which is what the tokenizer's own splitting pattern uses.
RARE_SPACES = "\t\v\f\r\x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
LONG_GAPS = [a + b + c for a in " \n" for b in " \n" for c in " \n"]
CHUNK = re.compile(f"[ \n{RARE_SPACES}]*[^ \n{RARE_SPACES}]+|[ \n{RARE_SPACES}]+")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's content (a few MB), sent to the executors, which may not see the driver's disk."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def white_space_chunks(text: str) -> list[str]:
    """Pieces that each begin with white space, cut only where a byte-level tokenizer cuts too."""
    if "\0" in text or text[-2:].isspace() or any(gap in text for gap in LONG_GAPS) or any(c in text for c in RARE_SPACES):
        return CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class Encoder(dict):
    """Text to token ids, remembering the ids of chunks met before.

    A byte-level BPE tokenizer never joins characters across the start of a run
    of white space, so a text may be cut there and the ids of its chunks joined.
    Special tokens' strings in a text are ordinary text.
    """

    def __init__(self, definition: str, cached_chunks: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        super().__init__()
        self._cached_chunks = cached_chunks
        self._older: dict[str, bytes] = {}
        self._letters = byte_letters()
        self._space = self._letters[ord(" ")]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize

    def __missing__(self, chunk: str) -> bytes:
        ids = self._older.get(chunk)
        if ids is None:
            space, word = chunk[:1] == " ", chunk.removeprefix(" ")
            if word.isalpha():  # one word: straight to the merges
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self._letters)
                ids = array("I", [token.id for token in self._merge(self._space + word if space else word)]).tobytes()
            elif (stem := word.rstrip(punctuation)).isalpha():  # a word and the marks after it
                cut = len(chunk) - len(word) + len(stem)
                ids = self[chunk[:cut]] + self[chunk[cut:]]
            else:
                ids = array("I", self._tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= CACHED_CHARS:
            if len(self) > self._cached_chunks:
                self._older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids and the end id, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, white_space_chunks(text))) + END_ID.to_bytes(4, "little")


@functools.lru_cache(maxsize=1)
def encoder(definition: str, cached_chunks: int = CACHED_CHUNKS) -> Encoder:
    """One encoder per process, kept between tasks."""
    return Encoder(definition, cached_chunks)
