"""Near copies by order MinHash, verified by banded alignment.

Texts are compared as sequences of shingles of five words. An order MinHash sketch
takes the few shingles with the least hashes and keeps them in the order of the text
(Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). Repeated
shingles are numbered, so that each occurrence can be drawn. Texts with an equal
sketch meet in a bucket. The alignment that decides takes each shingle once, so that
a line that both texts repeat many times does not make them copies.

In a bucket each text is first aligned with one text only, the bucket's hub. The hub is
the text that meets the most others over all buckets. Copies that were edited apart from
each other meet in the unedited text, which is therefore the hub where they are many;
copies that share an edit also meet in buckets of their own. This joins most groups with
work that grows with the number of texts and not with the square of a group.

Texts whose buckets still hold several classes are then compared by their rarest
shingles. If two texts are similar enough, the fifth of their shingles that comes first in
one order for all texts has a shingle in common (Chaudhuri et al., "A primitive operator
for similarity joins in data cleaning", 2006). With rare shingles first, a passage that
many texts quote brings no pairs. So every two similar texts of a bucket end in one class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage
from tidemark.llm.postings import word_hashes
from tidemark.session import shared_folder

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 24
SAMPLED = 5  # shingles in a sketch
CELLS = 2_000_000  # hashes held at once for one text
BAND = 64  # places on either side of the diagonal that an alignment may use at first
SLOT_BITS = 18  # of the table that tells rare shingles from common ones

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; of all words if there are fewer."""
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * _MIX + words[k:k + len(out)]
    return out


def distinct(items: np.ndarray) -> np.ndarray:
    """The items without repeats, in order of first occurrence."""
    return items[np.sort(np.unique(items, return_index=True)[1])]


def _occurrences(items: np.ndarray) -> np.ndarray:
    """For each item, how many equal ones stand before it."""
    order = np.argsort(items, kind="stable")
    fresh = np.flatnonzero(np.diff(items[order], prepend=~items[order[:1]]))
    out = np.empty(len(items), np.int64)
    out[order] = np.arange(len(items)) - np.repeat(fresh, np.diff(fresh, append=len(items)))
    return out


def sketches(words: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a text, each as one hash; none without words."""
    base = shingles(words)
    if not len(base):
        return np.zeros(0, np.int64)
    base = base ^ (_occurrences(base).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    taken = min(SAMPLED, len(base))
    keys = np.zeros(SKETCHES, np.uint64)
    step = max(1, CELLS // len(base))
    for at in range(0, SKETCHES, step):
        hashed = base * _SEEDS[at:at + step, None]
        hashed ^= hashed >> np.uint64(32)
        hashed *= _MIX
        least = np.argpartition(hashed, taken - 1, axis=1)[:, :taken]
        least.sort(axis=1)  # back to the order of the text
        for k in range(taken):
            part = keys[at:at + step]
            keys[at:at + step] = (part ^ (part >> np.uint64(29))) * _MIX + base[least[:, k]]
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, as a share of all: 1 for equal sequences.

    ``a`` and ``b`` hold at least one shingle. Results below ``least`` may be too
    low, as only alignments are followed that can reach it: these stay in a band
    around the diagonal.
    """
    if len(a) > len(b):
        a, b = b, a
    total = len(a) + len(b)

    def share(aligned: int) -> float:
        return aligned / (total - aligned)

    if share(len(a)) < least:
        return share(0)
    differ = np.flatnonzero(a != b[:len(a)])
    head = int(differ[0]) if len(differ) else len(a)
    a, b = a[head:], b[head:]
    differ = np.flatnonzero(a[::-1] != b[len(b) - len(a):][::-1])
    tail = int(differ[0]) if len(differ) else len(a)
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(a):
        return share(head + tail)
    # The alignment can't have more than the shingles that both have at all.
    _, coded = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a, in_b = (np.bincount(x, minlength=coded.max() + 1) for x in np.split(coded, [len(a)]))
    if share(head + tail + int(np.minimum(in_a, in_b).sum())) < least:
        return share(0)
    # Two sequences that differ in d places align within d of the diagonal. Most pairs differ
    # in few, so the band starts narrow and is doubled until it holds the best alignment.
    widest = int(total * (1 - least) / (1 + least)) + 1
    a, b = coded[:len(a)].tolist(), coded[len(a):].tolist()
    width = min(BAND, widest)
    while True:
        aligned = common_in_band(a, b, width)
        if width == widest or len(a) + len(b) - 2 * aligned <= width:
            return share(head + tail + aligned)
        width = min(2 * width, widest)


def common_in_band(a: list[int], b: list[int], width: int) -> int:
    """The longest common subsequence that strays at most ``width`` from the diagonal.

    One bit per place of the band tells where ``a`` is not aligned yet; the band moves along
    with ``b``, and bits that it leaves behind are final.
    """
    places: defaultdict[int, list[int]] = defaultdict(list)
    for i, x in enumerate(a):
        places[x].append(i)
    last = 2 * width
    every, top = (1 << (last + 1)) - 1, 1 << last
    row, aligned = every, 0
    for j, x in enumerate(b):
        match = 0
        for i in places.get(x, ()):
            if 0 <= i - j + width <= last:
                match |= 1 << (i - j + width)
        match &= row
        row = ((row + match) | (row ^ match)) & every
        aligned += not row & 1
        row = row >> 1 | top
    return aligned + last + 1 - row.bit_count()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its least connected node) of an undirected graph.

    ``links`` has ``a`` and ``b``. Alternates two steps until nothing changes: tie
    the larger neighbours of every node to its least one, then tie the smaller ones
    to it (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
            if larger else edges
        # Stored, so that Spark can split the links of a node that has very many.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).checkpoint()
        out = both.join(least, "a").filter("b > a" if larger else "b <> root") \
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not larger:
            out = out.unionByName(least.select("a", F.col("root").alias("b")))
        return out.filter("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = step(step(edges, True), False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _buckets(texts: DataFrame) -> DataFrame:
    """The texts of every bucket that has more than one."""
    buckets = texts.select("node", F.posexplode("keys").alias("sketch", "key"))
    sizes = buckets.groupBy("sketch", "key").agg(F.count("*").alias("size")).filter("size > 1")
    return buckets.join(sizes, ["sketch", "key"])


def _meetings(shared: DataFrame) -> DataFrame:
    """Each text with the hub of every bucket in which it is not alone."""
    central = shared.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = (shared.join(central, "node").groupBy("sketch", "key")
            .agg(F.max(F.struct("met", "node"))["node"].alias("hub")))
    return shared.join(hubs, ["sketch", "key"]).filter("node <> hub").select("node", "hub").distinct()


def _unsettled(shared: DataFrame, near: DataFrame) -> DataFrame:
    """The texts that share a bucket with a text of another class, with their class."""
    members = shared.join(near, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = (members.groupBy("sketch", "key").agg(F.min("root").alias("first"), F.max("root").alias("last"))
               .filter("first <> last"))
    return (members.join(several, ["sketch", "key"]).select("node", "root").distinct()
            .withColumns({"id": F.xxhash64("node"), "class": F.xxhash64("root")}))


def _rarest(texts: DataFrame) -> DataFrame:
    """The shingles by which each text must meet all similar ones: rare ones first.

    Shingles are ordered by how often their slot in a table of fixed size is used. Any
    order finds all pairs; this one finds few others.
    """
    def items(batch: pa.RecordBatch) -> list[np.ndarray]:
        words, n = word_hashes(batch.column("text"))
        return [np.unique(shingles(w)) for w in np.split(words, np.cumsum(n)[:-1])]

    def slots(shingle: np.ndarray) -> np.ndarray:
        return ((shingle * _MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for shingle in items(batch):
                np.add.at(uses, slots(shingle), 1)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["slot", "uses"])

    uses = np.zeros(1 << SLOT_BITS, np.int64)
    counted = texts.select("text").mapInArrow(count, "slot bigint, uses bigint")
    for row in counted.groupBy("slot").agg(F.sum("uses").alias("uses")).toPandas().itertuples():
        uses[row.slot] = row.uses

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = items(batch)
            taken = []
            for shingle in found:
                most = len(shingle) - int(np.ceil(SIMILARITY * len(shingle) - 1e-9)) + 1
                taken.append(shingle[np.lexsort((shingle, uses[slots(shingle)]))[:most]])
            rows = np.repeat(np.arange(len(found)), [len(t) for t in taken])
            left = np.concatenate([len(f) - np.arange(len(t)) for f, t in zip(found, taken)])
            lengths = np.array([len(f) for f in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("class").take(pa.array(rows)),
                 pa.array(lengths[rows]), pa.array(left), pa.array(np.concatenate(taken).view(np.int64))],
                ["id", "class", "length", "left", "shingle"])

    return texts.select("id", "class", "text").mapInArrow(
        first, "id bigint, class bigint, length bigint, left bigint, shingle bigint")


def _apart(rarest: DataFrame) -> DataFrame:
    """The pairs of texts that share a rare shingle but no class, if a link is possible.

    From the first shingle that both have, they can share no more than what each has
    ``left``. The shorter text must have more left than the longer one, so most shingles
    that are not rare pair nothing. Classes are paired before their texts, so that a large
    class brings no pairs of its own.
    """
    several = (rarest.groupBy("shingle").agg(F.min("class").alias("first"), F.max("class").alias("last"))
               .filter("first <> last").select("shingle"))
    longer = (rarest.join(several, "shingle").select("shingle", "class", "id", "length", "left")
              .checkpoint().toDF("shingle", "other", "other_id", "other_length", "other_left"))
    shorter = (longer.toDF("shingle", "class", "id", "length", "left")
               .filter(F.col("left") / (2 * F.col("length") - F.col("left")) >= SIMILARITY))
    ends = F.min("length").alias("least"), F.max("left").alias("most")
    other_ends = F.min("other_length").alias("other_least"), F.max("other_left").alias("other_most")
    possible = (F.least("most", "other_most") * (1 + SIMILARITY)
                >= (F.col("least") + F.col("other_least")) * SIMILARITY - 1e-6)
    classes = (shorter.groupBy("shingle", "class").agg(*ends)
               .join(longer.groupBy("shingle", "other").agg(*other_ends), "shingle")
               .filter((F.col("class") != F.col("other")) & possible).select("shingle", "class", "other"))
    common = F.least("left", "other_left")
    return (classes.checkpoint().join(shorter, ["shingle", "class"]).join(longer, ["shingle", "other"])
            .filter((F.struct("length", "id") < F.struct("other_length", "other_id"))
                    & (common / (F.col("length") + F.col("other_length") - common) >= SIMILARITY))
            .select("id", "other_id").distinct())


def _aligned(pairs: DataFrame) -> DataFrame:
    """The pairs whose texts (``text`` and ``hub_text``) are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text", "hub_text"):
                words, n = word_hashes(batch.column(name))
                sides.append([distinct(shingles(w)) for w in np.split(words, np.cumsum(n)[:-1])])
            near = [similarity(a, b) >= SIMILARITY for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text", "hub_text").mapInArrow(run, f"a {kind}, b {kind}")


def find_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``is_copy`` of every document.

    Documents with equal texts, or connected by texts of similarity 0.8 or more,
    form a class; its id is the least ``doc_id`` in it, and all others are copies.
    Texts without words are copies only of equal texts. A document whose text is
    null is a class of its own. Rows with equal ``doc_id`` and text get equal rows.
    """
    spark = docs.sparkSession
    python_stage(spark)
    rows = pick(docs, "doc_id", "text").withColumn("digest", F.md5("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = word_hashes(batch.column("text"))
            keys = [sketches(w).tolist() for w in np.split(words, np.cumsum(n)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "keys"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    sketched = rows.mapInArrow(run, f"doc_id {kind}, digest string, keys array<bigint>").checkpoint()
    # A distinct text goes by its least document and its digest.
    texts = (sketched.filter("digest is not null").groupBy("digest")
             .agg(F.min(F.struct("doc_id", "keys")).alias("least"))
             .select(F.struct("least.doc_id", "digest").alias("node"), "least.keys"))
    shared = _buckets(texts).checkpoint()
    needed = shared.select("node").distinct()
    # Stored, so that the joins below read plain shuffles, which Spark splits where a hub
    # has very many texts.
    path = shared_folder(spark, "candidates")
    (rows.withColumn("node", F.struct("doc_id", "digest")).join(needed, "node", "left_semi")
     .select("node", "text").write.parquet(path))
    bodies = spark.read.parquet(path)

    def links(pairs: DataFrame) -> DataFrame:
        sides = (pairs.checkpoint().join(bodies, "node")
                 .join(bodies.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub"))
        return _aligned(sides.withColumnsRenamed({"node": "a", "hub": "b"}))

    near = components(links(_meetings(shared)))
    left = _unsettled(shared, near).checkpoint()
    pairs = _apart(_rarest(left.join(bodies, "node")).checkpoint())
    named = (pairs.join(left.select("id", "node"), "id")
             .join(left.select(F.col("id").alias("other_id"), F.col("node").alias("hub")), "other_id"))
    near = components(near.toDF("a", "b").unionByName(links(named.select("node", "hub"))))
    near = near.select(F.col("node.digest").alias("digest"), F.col("root.doc_id").alias("near_id"))
    equal = texts.select("node.digest", F.col("node.doc_id").alias("equal_id"))
    classes = equal.join(near, "digest", "left").select(
        "digest", F.coalesce("near_id", "equal_id").alias("class_id")).checkpoint()
    return (sketched.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("is_copy", ~F.col("doc_id").eqNullSafe(F.col("class_id"))))
