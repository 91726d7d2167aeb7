"""Byte-level BPE encoding and decoding by a local rank file.

A long text is encoded in pieces that are cut where a run of white space
begins. No match of the split pattern goes across such a place from the left,
and none looks back from the right, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

PIECE_CHARS = 100_000  # a text is cut at the first safe place after so many

# Unicode white space. Python's \s also has the separators 1C to 1F.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_RUN_START = re.compile(f"(?<!{_SPACE}){_SPACE}")
_LONG_RUN = re.compile(f"{_SPACE}{{10000,}}")
_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per worker."""
    key = hash(ranks)
    if key not in _ENCODINGS:
        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN,
                                            mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[key]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places, each piece at least ``size`` characters but the last."""
    start = 0
    while len(text) - start > size:
        cut = _RUN_START.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_piece(text: str, coder: tiktoken.Encoding) -> list[int]:
    """Token ids, with very long runs of white space matched here.

    The pattern takes such a run but for its last character if more text
    follows. The library's matcher would run out of stack on it.
    """
    ids, start = [], 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[start:run.start()])
        ids += coder._encode_single_piece(text[run.start():end])
        start = end
    return ids + coder.encode_ordinary(text[start:])


def encode(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text as little-endian unsigned 32-bit integers."""
    return np.concatenate([np.array(_encode_piece(p, coder), dtype="<u4") for p in pieces(text)])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text.

    ``ids`` packs the ids as little-endian unsigned 32-bit integers, four bytes
    each. A null text counts as empty and has no ids; strings of special tokens
    are ordinary text. ``ranks`` is the content of a rank file; its size is that
    of the vocabulary, so it travels to the workers whole.
    """
    python_stage(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in batches:
            ids = [encode(text or "", coder) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    rows = pick(docs, "doc_id", "text")
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {key}, n_tokens bigint, ids binary")


def decode_ids(ids: Column, docs: DataFrame, ranks: bytes) -> Column:
    """The raw bytes that packed ids stand for.

    Bytes and not text: a cut list of ids may end inside a character. Null gives
    null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoding(shared.value)
        for packed in batches:
            yield packed.map(lambda x: None if x is None else coder.decode_bytes(
                np.frombuffer(x, dtype="<u4").tolist()))

    return run(ids)
