"""Language identification by sparse logistic regression on character n-grams.

Texts become hashed counts of one to three characters, weighted by TF-IDF with
document frequencies of the whole corpus. A multinomial logistic regression is
trained by follow-the-regularised-leader with L1 and L2 penalties, which keeps most
weights at zero. One temperature, fitted on rows kept out of the training, makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage

BUCKETS = 1 << 15  # hashed n-grams
SAMPLE_ROWS = 8_000  # labelled texts to train on, at most; see ``fit``
CHUNK = 1 << 20  # characters hashed at once, which bounds memory on long texts
UNKNOWN = "und"

# Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001
EPOCHS = 3
CALIBRATION = 5  # every so many sampled texts, one only sets the temperature


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of a whole text, in lower case."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), CHUNK):
        hashed = codes[at:at + CHUNK + 2] * np.uint32(0x9E3779B1)
        grams = hashed
        for n in range(3):
            if n:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) \
                    + hashed[n:]
            counts += np.bincount(grams[:CHUNK] >> np.uint32(17), minlength=BUCKETS)
    return counts


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The used buckets of a text and their TF-IDF weights, of length 1 together."""
    counts = ngram_counts(text)
    used = np.flatnonzero(counts)
    weights = (1 + np.log(counts[used])) * idf[used]
    return used, weights / max(np.sqrt(weights @ weights), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp / exp.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights (bucket by class) after follow-the-regularised-leader over ``rows``."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    target = np.eye(classes)
    for _ in range(EPOCHS):
        for (used, x), label in zip(rows, labels):
            w = weights(used)
            gradient = x[:, None] * (_softmax(x @ w) - target[label])
            grown = n[used] + gradient ** 2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(n[used])) / ALPHA * w
            n[used] = grown
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 10, 120)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in grid]
    return float(grid[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and TF-IDF weighted scores per hashed n-gram (already calibrated)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        used, x = _vector(text, self.idf)
        chances = _softmax(x @ self.weights[used])
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs, and last the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen[:-1] += ngram_counts(text) > 0
                seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    sums = np.zeros(BUCKETS + 1, np.int64)
    for row in (docs.select("text").mapInArrow(run, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        sums[row["bucket"]] = row["n"]
    return sums


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Document frequencies cover all these rows. The regression learns from at most
    about ``sample_rows`` of them, an equal share for each language, chosen by the
    hash of their text; beyond that, more rows hardly change it. One task trains
    it. Without any labelled row there is no language to predict.
    """
    spark = labelled.sparkSession
    python_stage(spark)
    rows = pick(labelled, "text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    seen = _document_frequencies(rows)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))

    parts = 1 << 20
    share = F.create_map(*[F.lit(x) for lang in languages for x in (
        lang, min(parts, parts * sample_rows // len(languages) // sizes[lang] + 1))])
    place = F.xxhash64("text")
    sample = (rows.filter(F.pmod(place, F.lit(parts)) < share[F.col("lang")])
              .withColumn("place", place).dropDuplicates(["place", "lang"])
              .repartition(1).sortWithinPartitions("place", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels = [], []
        for batch in batches:
            vectors += [_vector(t, idf) for t in batch.column("text").to_pylist()]
            labels += [languages.index(x) for x in batch.column("lang").to_pylist()]
        held = np.arange(len(labels)) % CALIBRATION == CALIBRATION - 1
        known = np.array(labels)
        weights = train([v for v, h in zip(vectors, held) if not h], known[~held], len(languages))
        scores = np.array([x @ weights[used] for (used, x), h in zip(vectors, held) if h])
        weights /= temperature(scores, known[held])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    packed = sample.select("text", "lang").mapInArrow(run, "weights binary").collect()[0]
    return LanguageModel(languages, idf, np.frombuffer(packed["weights"]).reshape(BUCKETS, -1))


def predicted(text: Column, docs: DataFrame, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (its probability) of a text column of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model has no language.
    """
    python_stage(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.predict(t) if t is not None and known.languages
                                else (UNKNOWN, 0.0) for t in texts], columns=["lang", "score"])

    return run(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text; see ``predicted``.

    Rows that repeat are judged each.
    """
    rows = pick(docs, "doc_id", "text")
    return (rows.select("doc_id", predicted(F.col("text"), rows, model).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score"))
