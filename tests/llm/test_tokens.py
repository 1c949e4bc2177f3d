"""Encoding, token shards and packing against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import packing, wavelet
from quarry.llm.tokens import encoder, share_tokenizer, tokenizer_file

TEXTS = [None, "", "Hello  world.\n\nNew line", "a" * 5000, " it's <|endoftext|> été \U0001f600 ", "same text", "same text", "word " * 3000]


@pytest.fixture(scope="module")
def reference():
    """The ids of a text and the end id, from one call of the library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, length int")


def test_chunks_encode_like_whole_texts(reference):
    encode = encoder(open(tokenizer_file(), encoding="utf-8").read()).encode
    parts = ["a", "b's", " ", "  ", "\n", "\t", "\x1c", "\xa0", "!", "'", "1", "é", " ", "<|endoftext|>", "日", "\r\n", "\0"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encode(text) == reference(text), repr(text)


def test_wavelet_matrix_answers_from_its_file():
    ids = np.random.default_rng(0).integers(0, 300, 3000).astype("<u4")
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.values() == ids).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    for value in (0, 7, 299, 1000):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places) and matrix.count(value, 1000) == (places < 1000).sum()
        assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()


def test_shards_read_back_in_id_order(spark, docs, reference):
    shards = wavelet.write_shards(docs, share_tokenizer(spark), shard_tokens=100)
    assert shards.count() > 1
    start = 0
    for i, row in enumerate(wavelet.read_documents(shards).orderBy("doc_id").collect()):
        ids = reference(TEXTS[i])
        assert tuple(row) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    assert wavelet.read_documents(wavelet.write_shards(docs.limit(0), share_tokenizer(spark))).count() == 0


def test_pieces_fill_sequences_without_gaps(spark, docs, reference):
    pieces = packing.token_pieces(docs, share_tokenizer(spark), capacity=64, with_ids=True)
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    texts, filled = {}, {}
    for row in rows:
        assert row.offset == filled.get(row.sequence_id, 0) and zlib.crc32(row.ids) == row.ids_crc32
        filled[row.sequence_id] = row.offset + row.length
        texts.setdefault(row.doc_id, {})[row.start] = row.ids
    assert max(filled.values()) <= 64
    assert {i: b"".join(parts[at] for at in sorted(parts)) for i, parts in texts.items()} == {i: bytes(reference(t)) for i, t in enumerate(TEXTS)}
    assert packing.pack(pieces.limit(0)).count() == 0


def test_patterns_cover_the_histogram():
    histogram = {1024: 3, 700: 5, 512: 4, 300: 6, 24: 11, 1: 2000}
    patterns = packing.packing_patterns(histogram, 1024)
    assert all(sum(lengths) <= 1024 for _, lengths in patterns)
    assert {length: sum(n * lengths.count(length) for n, lengths in patterns) for length in histogram} == histogram


@pytest.mark.parametrize("histogram", [{3: 20_000}, {100: 1000}, {1: 100_000}, {1: 30_000, 2: 5, 250: 400}])
def test_similar_lengths_share_sequences(histogram):
    patterns = packing.packing_patterns(histogram, 1024)
    sequences, tokens = sum(n for n, _ in patterns), sum(length * n for length, n in histogram.items())
    assert sequences >= 20 and tokens >= 0.95 * 1024 * sequences
    assert {length: sum(n * lengths.count(length) for n, lengths in patterns) for length in histogram} == histogram


@pytest.mark.parametrize("histogram", [{513: 1000}, {700: 1000, 30: 5}, {1023: 500}, {600: 90, 500: 40, 450: 300, 7: 11}])
def test_pieces_are_cut_rather_than_leave_much_room(histogram):
    patterns = packing.fill_gaps(packing.packing_patterns(histogram, 1024), 1024)
    assert all(sum(part for part, _ in parts) <= 1024 for _, parts in patterns)
    sequences, tokens = sum(n for n, _ in patterns), sum(length * n for length, n in histogram.items())
    assert sum(n * part for n, parts in patterns for part, _ in parts) == tokens >= 0.93 * 1024 * sequences


def test_cut_pieces_hold_every_token_once(spark):
    # Made-up ids: pieces of 40 and 33 tokens in sequences of 64 leave much room unless some are cut.
    ids = {i: np.arange(i, i + (40 if i % 3 else 33), dtype="<u4").tobytes() for i in range(300)}
    rows = [(i, 0, len(piece) // 4, zlib.crc32(piece), len(piece) // 4, piece) for i, piece in ids.items()]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA + ", ids binary").repartition(5)
    packed = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    filled, found = {}, {}
    for row in packed:
        assert row.offset == filled.get(row.sequence_id, 0) and zlib.crc32(row.ids) == row.ids_crc32
        assert len(row.ids) == 4 * row.length
        filled[row.sequence_id] = row.offset + row.length
        found.setdefault(row.doc_id, {})[row.start] = row.ids
    assert {i: b"".join(parts[at] for at in sorted(parts)) for i, parts in found.items()} == ids
    assert max(filled.values()) <= 64 and sum(filled.values()) >= 0.93 * 64 * len(filled)
    without = packing.pack(pieces, 64, keep_ids=False)
    assert "ids" not in without.columns
    assert sum(r.length for r in without.collect()) == sum(filled.values())


def test_pieces_are_handed_on_in_small_batches():
    # Made-up texts, each longer than one piece; one has no text, one no id, and one comes twice.
    texts = [(i, "x" * 30) for i in range(3000)] + [(3000, None), (None, "y" * 25), (7, "x" * 30)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": text} for i, text in texts])
    schema = packing.PIECE_ARROW.append(pa.field("ids", pa.binary()))
    found = list(packing.cut_pieces([batch], lambda text: text.encode("utf-32-le") + bytes(4), 10, schema))
    assert max(b.num_rows for b in found) < packing.PIECES_AT_ONCE + 4
    rows = [(row["doc_id"], row["start"], row["length"], row["doc_tokens"]) for b in found for row in b.to_pylist()]
    assert rows == [(i, at, min(10, n - at), n) for i, text in texts for n in [len(text or "") + 1] for at in range(0, n, 10)]
