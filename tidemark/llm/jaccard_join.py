"""Documents linked by the Jaccard similarity of their sets of word shingles.

The search is a T-occurrence problem: a document that is similar enough to a given one
stands in at least T of the inverted lists of its shingles. DivideSkip (Li, Lu and Lu,
"Efficient merging and filtering algorithms for approximate string searches", 2008) merges
only the short lists with a heap and probes the long ones by binary search for the
candidates that the short ones give.

The lists are kept where they are small. First, documents that share a least hash meet in
groups of bounded size, each with inverted lists of its own. That links most copies to one
another, however many there are, with one search for each that no earlier search has found.
Then the short lists of the whole corpus are joined: two similar documents must share one
of their rarest shingles, whatever the order by which rare is told. Only pairs that are
not connected yet, and that have enough shingles left behind the shared one, are probed for
the rest. So no link between components is lost.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage, stored
from tidemark.llm.near_copies import components
from tidemark.llm.postings import word_hashes

SHINGLE = 4  # words
PERCENT = 85  # shingles in common, of those that either has
MEETINGS = 3  # least hashes by which a document joins groups
GROUP_SHINGLES = 1_000_000  # shingles of one group, about; larger groups are split
SLOT_BITS = 18  # of the table that tells rare shingles from common ones

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, *range(9, 14)]] = False
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, MEETINGS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Of each text the distinct hashes of its runs of four words, sorted.

    A text of fewer words has one shingle of them all, one without words none.
    """
    words, counts = word_hashes(texts, _IN_WORD)
    sets = []
    for own in np.split(words, np.cumsum(counts)[:-1]):
        size = min(SHINGLE, len(own))
        out = np.full(max(len(own) - size + 1, 0) if size else 0, size, np.uint64)
        for k in range(size):
            out = (out ^ (out >> np.uint64(31))) * _MIX + own[k:k + len(out)]
        sets.append(np.unique(out))
    return sets


def least_common(size: int) -> int:
    """Shingles that a set of ``size`` has in common with any similar one, at least."""
    return -(-PERCENT * size // 100)


def is_similar(common, size, other_size):
    return 100 * common >= PERCENT * (size + other_size - common)


class InvertedLists:
    """Which of the given sets have a shingle, as ascending numbers."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        terms, self.lists = np.unique(np.concatenate(sets), return_inverse=True)
        # All lists in one ascending array: the number of the list, then the member.
        self.entries = np.sort(self.lists * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self.first = np.searchsorted(self.entries, np.arange(len(terms) + 1) * len(sets))

    def search(self, number: int) -> list[int]:
        """The numbers of all other sets that are similar to the set ``number``."""
        n, size = len(self.sizes), int(self.sizes[number])
        lists = self.lists[self.ends[number] - size:self.ends[number]]
        lengths = self.first[lists + 1] - self.first[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        least = least_common(size)
        # Merging an entry costs more than probing for it where lists are long.
        long = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) + 1)))
        alone = int((lengths == 1).sum())  # lists of no other set come first
        short = [(self.entries[self.first[i]:self.first[i + 1]] - i * n).tolist() for i in lists[alone:size - long]]
        found = {other: count for other, same in groupby(heapq.merge(*short))
                 if (count := sum(1 for _ in same)) >= least - long and other != number}
        if not found:
            return []
        candidates, common = np.array(list(found)), np.array(list(found.values()))
        wanted = lists[max(size - long, alone):, None] * n + candidates
        place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        common += (self.entries[place] == wanted).sum(axis=0)
        return candidates[is_similar(common, size, self.sizes[candidates])].tolist()


def _linked_in_groups(groups: DataFrame, kind: str) -> DataFrame:
    """Links that connect the similar ``members`` (``node``, ``text``) of each group.

    Members that a search has found are not searched for again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                nodes, texts = members.values.field("node"), members.values.field("text")
                sets = shingle_sets(texts)
                lists, known, links = InvertedLists(sets), set(), []
                for number in range(len(sets)):
                    if number not in known:
                        found = lists.search(number)
                        known.update(found)
                        links += [(number, other) for other in found]
                a, b = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["a", "b"])

    return groups.select("members").mapInArrow(run, f"a {kind}, b {kind}")


def _groups(sets: DataFrame, bodies: DataFrame) -> DataFrame:
    """Distinct sets that share a least hash, in groups of bounded size.

    A group that is split has its first member in every part, which ties the parts together.
    """
    keys = sets.select("node", "size", F.posexplode("keys").alias("nth", "key"))
    totals = (keys.groupBy("nth", "key").agg(F.count("*").alias("n"), F.sum("size").alias("total"),
                                             F.min("node").alias("first")).filter("n > 1")
              .withColumn("parts", F.floor(F.col("total") / GROUP_SHINGLES) + 1))
    part = F.pmod(F.xxhash64("node"), "parts")
    others = keys.join(totals, ["nth", "key"]).filter("node <> first").select("nth", "key", part.alias("part"), "node")
    firsts = totals.select("nth", "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           F.col("first").alias("node"))
    return (others.unionByName(firsts).join(bodies, "node").groupBy("nth", "key", "part")
            .agg(F.collect_list(F.struct("node", "text")).alias("members")).filter(F.size("members") > 1))


def _uses(texts: DataFrame) -> np.ndarray:
    """How many sets use each slot of a table of fixed size, to which shingles are hashed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            uses += np.bincount(_slots(np.concatenate(shingle_sets(batch.column("text")))), minlength=len(uses))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["slot", "uses"])

    uses = np.zeros(1 << SLOT_BITS, np.int64)
    counted = texts.select("text").mapInArrow(count, "slot bigint, uses bigint").groupBy("slot").agg(F.sum("uses"))
    for slot, n in counted.toPandas().itertuples(index=False):
        uses[slot] = n
    return uses


def _slots(shingles: np.ndarray) -> np.ndarray:
    return ((shingles * _MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _content(shingles: np.ndarray) -> tuple[bytes | None, int]:
    """A digest of a set, and a shorter one as a number."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
    return digest, int.from_bytes(digest[:8], "little", signed=True) if digest else 0


def _short_lists(texts: DataFrame, uses: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, one of which every similar set has among its own.

    Those that no other set has are left out. ``left`` counts the shingles of the set from
    this one on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            if not sets:
                continue
            rare = [s[np.lexsort((s, uses[_slots(s)]))[:len(s) - least_common(len(s)) + 1]] for s in sets]
            taken = [len(r) for r in rare]
            left = np.concatenate([len(s) - np.arange(n) for s, n in zip(sets, taken)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([_content(s)[1] for s in sets], taken)),
                 pa.array(np.repeat([len(s) for s in sets], taken).astype(np.int32)),
                 pa.array(left.astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64))],
                ["id", "size", "left", "shingle"])

    lists = texts.select("text").mapInArrow(run, "id bigint, size int, left int, shingle bigint")
    whole, ordered = Window.partitionBy("shingle"), Window.partitionBy("shingle").orderBy("id")
    return (lists.withColumns({"low": F.min("id").over(whole), "high": F.max("id").over(whole),
                               "before": F.lag("id").over(ordered)})
            .filter("low <> high AND (before IS NULL OR before <> id)").drop("low", "high", "before"))


def _may_link(size: Column, left: Column, other_size: Column, other_left: Column) -> Column:
    """Whether two sets may be similar if the first shingle they share has so many left."""
    common = F.least(left, other_left).cast("long")
    return 100 * common >= PERCENT * (size + other_size - common)


def _apart(lists: DataFrame) -> DataFrame:
    """Pairs of sets (``id``, ``other_id``) that share a rare shingle and may be similar.

    ``lists`` has the ``component`` of each set; pairs within one are left out. Components
    are paired before their members, so a large one brings no pairs of its own.
    """
    lists = stored(lists, "lists")
    several = (lists.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b"))
               .filter("a <> b").select("shingle"))
    lists = stored(lists.join(several, "shingle"), "lists")
    # The smaller set of a pair has all but few of its shingles in the other.
    smaller = lists.filter(_may_link(F.col("size"), F.col("left"), F.col("size"), F.col("left")))
    larger = lists.toDF(*[c if c == "shingle" else f"other_{c}" for c in lists.columns])
    ends = smaller.groupBy("shingle", "component").agg(F.min("size").alias("size"), F.max("left").alias("left"))
    other_ends = larger.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left"))
    possible = _may_link(*[F.col(c) for c in ("size", "left", "other_size", "other_left")])
    pairs = (ends.join(other_ends, "shingle").filter((F.col("component") != F.col("other_component")) & possible)
             .select("shingle", "component", "other_component").checkpoint())
    return (pairs.join(smaller, ["shingle", "component"]).join(larger, ["shingle", "other_component"])
            .filter((F.struct("size", "id") < F.struct("other_size", "other_id")) & possible)
            .select("id", "other_id").distinct())


def _probed(pairs: DataFrame, kind: str) -> DataFrame:
    """The pairs (``a`` with ``text``, ``b`` with ``other_text``) that are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other_text"))):
                place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                near.append(bool(is_similar(int((b[place] == a).sum()), len(a), len(b))))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "text", "other_text").mapInArrow(run, f"a {kind}, b {kind}")


def _hashed(rows: DataFrame) -> DataFrame:
    """``node`` of every row with the ``size``, a digest (``content``) and least hashes of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            content, ids = zip(*map(_content, sets))
            keys = [[int((h ^ (h >> np.uint64(32))).min().view(np.int64)) for h in s * _SEEDS[:, None]]
                    if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(content, pa.binary()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["node", "size", "content", "id", "keys"])

    kind = rows.schema["node"].dataType.simpleString()
    return rows.select("node", "text").mapInArrow(
        run, f"node {kind}, size bigint, content binary, id bigint, keys array<bigint>")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if they share 85 per cent or more of the shingles that either
    has; ``component_id`` is the least ``doc_id`` that links lead to. A null text and one
    without words have no shingles and no links. Rows that repeat get equal rows.
    """
    spark = docs.sparkSession
    python_stage(spark)
    rows = pick(docs, "doc_id", "text").select(F.struct("doc_id", F.md5("text").alias("digest")).alias("node"), "text")
    kind = rows.schema["node"].dataType.simpleString()
    hashed = _hashed(rows).checkpoint()
    # Equal sets go by the least document that has them.
    sets = (hashed.filter("size > 0").groupBy("content").agg(F.min(F.struct("node", "size", "id", "keys")).alias("least"))
            .select("content", "least.*").checkpoint())

    links = _linked_in_groups(_groups(sets, rows.dropDuplicates(["node"])), kind)
    near = components(links)
    members = sets.join(near, "node", "left").select(
        "node", "id", F.xxhash64(F.coalesce("root", "node")).alias("component")).checkpoint()
    lists = _short_lists(rows, _uses(rows)).join(members.select("id", "component"), "id")
    pairs = _apart(lists).join(members.select("id", F.col("node").alias("a")), "id").join(
        members.select(F.col("id").alias("other_id"), F.col("node").alias("b")), "other_id").select("a", "b").checkpoint()
    bodies = rows.dropDuplicates(["node"])
    sides = (pairs.join(bodies.toDF("a", "text"), "a").join(bodies.toDF("b", "other_text"), "b"))
    near = components(near.toDF("a", "b").unionByName(_probed(sides, kind)))

    named = sets.join(near, "node", "left").select("content", F.coalesce("root", "node")["doc_id"].alias("component_id"))
    return (hashed.join(named, "content", "left")
            .select("node.doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "node.doc_id").alias("component_id")))
