"""Token counts for a piece tokenizer, mostly without running it.

Two facts about the vocabulary make a text's count a sum over short parts. Both
are proven from the vocabulary itself when the model is loaded:

* No piece has a space after another character, so no merge crosses from a
  word into the space behind it. The same holds for line ends if no piece
  has one. Texts can be cut there.
* A piece that, encoded alone, comes back as the single token is a *whole
  token*. A part equal to one counts 1 without any merging.

Only the other parts of a text are encoded, joined to one string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage

SPACE = "▁"  # how the vocabulary writes a space

_COUNTERS: dict[int, PieceCounter] = {}


class PieceCounter:
    """Counts tokens as ``len(SentencePieceProcessor.encode(text))`` does."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        ordinary = [p for i, p in enumerate(pieces)
                    if not (self.encoder.is_control(i) or self.encoder.is_unknown(i)
                            or self.encoder.is_byte(i))]
        # A text is encoded as if a space stood before it and is otherwise left as it is.
        probe = " a  b \n c\t ﬁ "
        as_is = self.encoder.decode(self.encoder.encode(probe)) == probe
        self.can_cut = as_is and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ordinary)
        self.cut_lines = not any("\n" in p for p in ordinary)
        self.parts = re.compile("\n[^ \n]*| +[^ \n]*" if self.cut_lines else " +[^ ]*")
        # Every encoding starts with a space; alone, it is one piece or its bytes.
        self.lone = 1 if SPACE in ordinary else len(SPACE.encode())
        words = [(i, p) for i, p in enumerate(pieces) if p.startswith(SPACE) and len(p) > 1]
        alone = self.encoder.encode([p[1:].replace(SPACE, " ") for _, p in words])
        self.whole = {" " + p[1:].replace(SPACE, " ")
                      for (i, p), ids in zip(words, alone) if ids == [i]}

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty text has none."""
        if not text:
            return 0
        if not self.can_cut:
            return len(self.encoder.encode(text))
        parts = self.parts.findall(" " + text.replace(SPACE, " "))
        rest = [p for p in parts if p not in self.whole]
        direct = len(parts) - len(rest)
        if not rest:
            return direct
        if rest[0][0] == " ":  # the encoder puts this space there itself
            return direct + (len(self.encoder.encode("".join(rest)[1:])) or self.lone)
        return direct + len(self.encoder.encode("".join(rest))) - self.lone


def _counter(model: bytes) -> PieceCounter:
    key = hash(model)
    if key not in _COUNTERS:
        _COUNTERS[key] = PieceCounter(model)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    A null text counts as empty: no bytes, no tokens. Rows that repeat are
    counted each. ``model`` is the content of a model file; its size is that of
    the vocabulary, so it travels to the workers whole.
    """
    python_stage(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield texts.map(counter.count)

    text = F.coalesce("text", F.lit(""))
    return (pick(docs, "doc_id", "text")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
