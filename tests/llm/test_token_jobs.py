import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe
from tidemark.llm.token_count import PieceCounter, count_tokens

# Made-up bits of text: white space of all kinds, special strings, rare characters.
BITS = [" ", "  ", "\n", "\t", "\r", "a", "the", "é", "▁", "<s>", "🙂", "ing", ".", "'s", "0", "\x85",
        "\x1c", "　", "\x00", "<|endoftext|>", "日本"]


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_counts_equal_the_tokenizer(vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = PieceCounter(model)
    assert counter.can_cut and counter.whole
    for text in [*odd_texts(5000), "x" * 20_000, "word " * 20_000]:
        assert counter.count(text) == len(plain.encode(text)), text[:50]


def test_counts_of_odd_rows(texts, vocabulary):
    rows = [(1, None), (2, ""), (3, "the the"), (3, "the the"), (None, "é")]
    got = sorted(map(tuple, count_tokens(texts(rows), vocabulary("piece_bpe_32k.model"), limit=1)
                     .collect()), key=str)
    assert got == [(1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, True), (3, 7, 2, True),
                   (None, 2, got[-1][2], got[-1][2] > 1)]


def test_cut_texts_encode_as_whole_ones(vocabulary, monkeypatch):
    coder = byte_bpe.encoding(vocabulary("byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(byte_bpe, "_LONG_RUN", __import__("re").compile(byte_bpe._SPACE + "{3,}"))
    for text in odd_texts(5000, seed=2):
        cut = [i for p in byte_bpe.pieces(text, 3) for i in byte_bpe.encode(p, coder)]
        assert cut == coder.encode_ordinary(text)


@pytest.mark.parametrize("letter", ["a", " ", "!"])
def test_very_long_runs(vocabulary, letter):
    coder = byte_bpe.encoding(vocabulary("byte_bpe_50k.tiktoken"))
    text = letter * 1_000_000 + "b"
    assert coder.decode_bytes(byte_bpe.encode(text, coder).tolist()) == text.encode()


def test_round_trip(texts, vocabulary):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rows = [(i, t) for i, t in enumerate(odd_texts(50))] + [(50, None), (50, None), (51, "")]
    encoded = byte_bpe.encode_texts(texts(rows), ranks)
    got = encoded.withColumn("raw", byte_bpe.decode_ids(F.col("ids"), encoded, ranks)).collect()
    assert sorted((r.doc_id, bytes(r.raw)) for r in got) == sorted(
        (i, (t or "").encode()) for i, t in rows)
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)
    assert byte_bpe.encode_texts(texts([]), ranks).count() == 0
    ids = np.frombuffer(got[0].ids, "<u4")
    assert hashlib.sha256(ids.tobytes()).digest() == hashlib.sha256(bytes(got[0].ids)).digest()
