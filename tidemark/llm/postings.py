"""A positional inverted index of a corpus, and phrase search in it.

The index is a table of segments. A segment covers a few whole documents and has,
for each word in them, the ascending list of its positions.

A phrase is found as in any search engine. The word of it that the fewest segments have
names the segments that may hold it, and it is compared with no other. There the list of
the phrase's rarest word, shifted by that word's place in the phrase, proposes where the
phrase may start; the shifted lists of the other words, from rare to common, are
intersected with it.

Words are runs of letters, digits and characters outside ASCII, with A-Z in lower
case. A hash of 64 bits stands for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage, stored
from tidemark.session import shared_folder

WINDOW = 13  # words that must agree in a row
WINDOWS_PER_ROW = 50_000  # windows compared with a segment at once, which bounds a worker's memory
BROADCAST_BYTES = 32 << 20  # windows of all items up to this size are sent to all executors
SEGMENTS_PER_FILE = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        table = []
        for base in (_BASE, _UNBASE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
        _powers = table[0], table[1]
    return _powers[0][:n], _powers[1][:n]


def word_hashes(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all ``texts`` in order, and each text's number of words.

    A null text has no words. ``in_word`` says of each byte whether words may have it, after
    A-Z have become lower case.
    """
    texts = pa.array(["" if t is None else t for t in texts.to_pylist()], pa.large_string()) \
        if texts.null_count else texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    folded = _FOLD[raw]
    inside = in_word[folded]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(raw))])  # a word ends with its text
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _powers_to(len(raw))
    sums = np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up)
    hashes = (sums[ends] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * down[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, np.diff(np.searchsorted(starts, bounds))


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index every whole text of ``docs`` (``doc_id``, ``text``) and return the stored index.

    Each row is a segment: its ``doc_ids`` with their ``n_words``, the sorted
    ``terms``, how many positions each has (``counts``), and the ``positions``.
    Repeated rows are separate documents; a null or empty text has no words. The
    table is written to ``path``, by default a new folder below the checkpoint
    folder.
    """
    spark = docs.sparkSession
    python_stage(spark)
    path = path or shared_folder(spark, "postings")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n_words = word_hashes(batch.column("text"))
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            terms, counts = np.unique(hashes[order], return_counts=True)
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(ids)], ids),
                 pa.array([n_words.tolist()], pa.list_(pa.int64())),
                 *[pa.array([x.tobytes()], pa.binary())
                   for x in (terms, counts.astype(np.int32), order)]],
                ["doc_ids", "n_words", "terms", "counts", "positions"])

    rows = pick(docs, "doc_id", "text")
    key = rows.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(run, f"doc_ids array<{key}>, n_words array<bigint>, terms binary, "
                          "counts binary, positions binary")
     .withColumn("segment", F.monotonically_increasing_id())
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).parquet(path))
    return spark.read.parquet(path)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` words of ``items`` (``item_id``, ``text``): ``item_id``, ``words``.

    An item of fewer words is one run; one without words has none.
    """
    python_stage(items.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = word_hashes(batch.column("text"))
            ids = batch.column("item_id")
            for item, end in enumerate(np.cumsum(lengths)):
                own = words[end - lengths[item]:end].view(np.int64)
                if not len(own):
                    continue
                runs = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                for at in range(0, len(runs), WINDOWS_PER_ROW):
                    part = np.ascontiguousarray(runs[at:at + WINDOWS_PER_ROW])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(ids[item], len(part)),
                         pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1],
                                                  pa.array(part.ravel()))], ["item_id", "words"])

    rows = pick(items, "item_id", "text").withColumn("item_id", F.col("item_id").cast("string"))
    return rows.mapInArrow(run, "item_id string, words array<bigint>")


def term_segments(index: DataFrame) -> DataFrame:
    """Which ``segment`` has which ``term``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, terms in zip(batch.column("segment"), batch.column("terms").to_pylist()):
                found = np.frombuffer(terms, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.repeat(segment, len(found))], ["term", "segment"])

    return index.select("segment", "terms").mapInArrow(run, "term bigint, segment bigint")


def by_rarest_word(index: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``windows`` with the ``term`` that the fewest segments have, and where terms are.

    Windows with a word that no segment has are left out.
    """
    windows = stored(windows.withColumn("window", F.monotonically_increasing_id()), "windows")
    words = windows.select("window", F.explode("words").alias("term"))
    terms = stored(term_segments(index).join(words.select("term").distinct(), "term", "left_semi"), "terms")
    spread = words.join(terms.groupBy("term").agg(F.count("*").alias("n")), "term", "left")
    rarest = (spread.groupBy("window").agg(F.min_by("term", F.struct("n", "term")).alias("term"),
                                           F.bool_or(F.col("n").isNull()).alias("missing"))
              .filter(~F.col("missing")).select("window", "term"))
    return stored(windows.join(rarest, "window"), "anchored"), terms


def place_windows(windows: DataFrame, terms: DataFrame) -> DataFrame:
    """The ``windows`` for each segment that has their ``term``.

    A row has at most about ``WINDOWS_PER_ROW`` windows, so a segment may have several.
    """
    parts = windows.count() // WINDOWS_PER_ROW + 1
    return (windows.join(terms, "term")
            .groupBy("segment", F.pmod(F.xxhash64("window"), F.lit(parts)).alias("part"))
            .agg(F.collect_list(F.struct("item_id", "words")).alias("windows")).drop("part"))


def _matrix(words: list, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows as rows of hashes, and the words of each."""
    size = np.array([len(w) for w in words], np.int64)
    out = np.zeros((len(words), window), np.int64)
    out[np.arange(window) < size[:, None]] = np.concatenate(words) if len(words) else []
    return size, out.view(np.uint64)


def find_windows(segment: dict, size: np.ndarray, words: np.ndarray, slop: int = 0
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in a segment: the number of the window and its first position.

    Each word may stand up to ``slop`` places from where the phrase has it.
    """
    terms = np.frombuffer(segment["terms"], np.uint64)
    counts = np.frombuffer(segment["counts"], np.int32).astype(np.int64)
    positions = np.frombuffer(segment["positions"], np.int32).astype(np.int64)
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(size):
        return none, none
    total = len(positions)
    # One ascending list of (term, position) holds all lists.
    postings = np.repeat(np.arange(len(terms)), counts) * total + positions
    first = np.cumsum(counts) - counts
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    used = np.arange(words.shape[1]) < size[:, None]
    frequency = np.where(terms[at] == words, counts[at], 0)
    alive = np.flatnonzero((frequency > 0).sum(axis=1, where=used) == size)
    if not len(alive):
        return none, none
    at, size = at[alive], size[alive]
    by_rarity = np.argsort(np.where(used, frequency, total + 1)[alive], axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    term = at[np.arange(len(alive)), rarest]
    window = np.repeat(np.arange(len(alive)), counts[term])
    nth = np.arange(len(window)) - np.repeat(np.cumsum(counts[term]) - counts[term], counts[term])
    start = positions[first[term][window] + nth] - rarest[window]
    for k in range(1, words.shape[1]):
        place = by_rarity[window, k]
        low = start + place - slop
        base = at[window, place] * total
        found = np.searchsorted(postings, base + np.maximum(low, 0))
        hit = (found < total) & (postings[np.minimum(found, total - 1)]
                                 <= base + np.minimum(low + 2 * slop, total - 1))
        keep = hit & (low + 2 * slop >= 0) | (k >= size[window])
        window, start = window[keep], start[keep]
    ends = np.cumsum(segment["n_words"])
    begin, end = np.maximum(start, 0), np.minimum(start + size[window], total) - 1
    same = np.searchsorted(ends, begin, "right") == np.searchsorted(ends, end, "right")
    return alive[window[same]], begin[same]


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per document of the index with matches: its ``hits`` and ``items``.

    Documents are named by ``segment`` and ``nth`` (their place in it). ``hits``
    lists the covered runs of words as (start, end) within the segment, end
    exclusive. An item of fewer words than ``window`` is searched whole; one without
    an id gives hits but is not listed. A document may have several rows.

    If all windows together are small by their measured size, they are sent to the executors,
    where each segment takes those whose rarest word it has. Otherwise the windows and the
    segments that have their rarest words are joined, which shuffles the index.
    """
    windows, terms = by_rarest_word(index, item_windows(items, window))
    size = windows.agg(F.sum(64 + 8 * F.size("words"))).first()[0] or 0
    kind = "segment bigint, nth int, hits array<struct<start:bigint,end:bigint>>, items array<string>"
    if size <= BROADCAST_BYTES:
        small = windows.select("term", "item_id", "words").toPandas().sort_values("term", ignore_index=True)
        anchors, ids = small["term"].to_numpy(np.int64).view(np.uint64), small["item_id"].to_numpy()
        sent = index.sparkSession.sparkContext.broadcast((anchors, ids, *_matrix(list(small["words"]), window)))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors, ids, sizes, words = sent.value
            for batch in batches:
                for segment in batch.to_pylist():
                    here = np.isin(anchors, np.frombuffer(segment["terms"], np.uint64))
                    yield from _hits(segment, ids[here], sizes[here], words[here], slop)

        return index.mapInArrow(look, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids = np.array([w["item_id"] for w in segment["windows"]], object)
                yield from _hits(segment, ids, *_matrix([w["words"] for w in segment["windows"]], window), slop)

    return index.join(place_windows(windows, terms), "segment").mapInArrow(run, kind)


def _hits(segment: dict, ids: np.ndarray, size: np.ndarray, words: np.ndarray, slop: int) -> Iterator[pa.RecordBatch]:
    """What ``search`` returns for the windows of one segment, if any occurs."""
    found, start = find_windows(segment, size, words, slop)
    if not len(found):
        return
    total = int(np.sum(segment["n_words"]))
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + size[found], total), -1)
    covered = np.cumsum(change[:-1]) > 0
    ends = np.cumsum(segment["n_words"])
    owner = np.searchsorted(ends, start, "right")
    nths, hits, items = [], [], []
    for nth in np.unique(owner):
        low = ends[nth] - segment["n_words"][nth]
        edges = np.flatnonzero(np.diff(covered[low:ends[nth]].astype(np.int8), prepend=0, append=0)) + low
        nths.append(nth)
        hits.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        items.append(sorted(set(ids[found[owner == nth]]) - {None}))
    yield pa.RecordBatch.from_arrays(
        [pa.array([segment["segment"]] * len(nths), pa.int64()), pa.array(nths, pa.int32()),
         pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array(items, pa.list_(pa.string()))], ["segment", "nth", "hits", "items"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      slop: int = 0) -> DataFrame:
    """How much of each document stands in ``items`` as well.

    Returns for every document ``doc_id``, ``n_words``, ``n_hit`` (its words inside
    any shared window) and ``items`` (the distinct ids of items with a window in
    it, sorted). Items without an id mark words but are not listed. Null and empty
    texts have no words; rows that repeat are reported each; without items nothing is hit.
    """
    index = build_index(docs)
    found = search(index, items, window, slop).groupBy("segment", "nth").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # Runs of several rows may overlap, so each counts from where the last ended.
    covered = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("end"),
                                           F.lit(0).cast("long").alias("n")),
                          lambda s, h: F.struct(
                              F.greatest(s["end"], h["end"]).alias("end"),
                              (s["n"] + F.greatest(h["end"] - F.greatest(s["end"], h["start"]),
                                                   F.lit(0))).alias("n")))["n"]
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words"))
                        .alias("nth", "doc"))
    return (rows.join(found.withColumn("n_hit", covered).drop("hits"), ["segment", "nth"], "left")
            .select("doc.doc_ids", "doc.n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
            .withColumnRenamed("doc_ids", "doc_id"))
