"""A prefix trie of conversations: which openings they share, and what sharing saves.

Built like a burst trie (Heinz, Zobel and Williams, "Burst tries: a fast, efficient data
structure for string keys", 2002). All conversations start in one container. A container with
too many distinct ones bursts: their common opening becomes part of the trie's head, and
each next turn gets a container of its own. Containers of bounded size remain. Each is sorted
and swept once, which makes all nodes below its head; what the containers sum up to is then
swept in the same way and makes the head.

A turn goes by a hash of its role and text, and a conversation by the hashes of its turns,
so that one opening sorts before all that go on from it. Equal conversations count as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage

CONTAINER = 20_000  # distinct conversations that a container holds before it bursts
ID_BYTES = 16  # of the hash that stands for a turn

WORDS = r"[^\x20\x09-\x0D]+"

# A path with what is known of the node at its end: members, those that end here, and what
# lies below it if that has been swept already.
ITEM = ("path binary, words array<bigint>, first bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, path binary, words array<bigint>, top boolean")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text), by ``turn`` with nulls first, then role and text.

    A null role or text becomes empty.
    """
    rows = pick(turns, "conv_id", "turn", "role", "text")
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), turn.alias("turn"))))
    return rows.groupBy("conv_id").agg(F.transform(
        in_order, lambda t: F.struct(t["turn"]["role"].alias("role"), t["turn"]["text"].alias("text"))).alias("turns"))


def _opening(path: Column | str, turns: Column) -> Column:
    """The first ``turns`` of a path."""
    return F.substring(path, F.lit(1), (turns * ID_BYTES).cast("int"))


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """One item per distinct conversation of ``conv_id`` and ``turns``.

    The ids of equal conversations are hashed in order as they stream by, however many.
    """
    ident = F.transform("turns", lambda t: F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"])))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORDS)).cast("long"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.unhex(F.array_join(ident, "")).alias("path"),
                                words.alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last is not None and row["path"] == last["path"]:
                    last["n_convs"] += 1
                    digest.update(b",")
                else:
                    if last is not None:
                        done.append({**last, "ends_sha256": digest.hexdigest()})
                    last, digest = {"path": row["path"], "words": row["words"], "first": row["conv_id"], "n_convs": 1,
                                    "n_children": 0, "n_leaves": 0, "saved_tokens": 0}, hashlib.sha256()
                digest.update(str(row["conv_id"]).encode())
            yield pa.RecordBatch.from_pylist(done, _schema(ITEM))
        if last is not None:
            yield pa.RecordBatch.from_pylist([{**last, "ends_sha256": digest.hexdigest()}], _schema(ITEM))

    return rows.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, ITEM)


def _schema(columns: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
             "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def burst(items: DataFrame, container: int = CONTAINER) -> DataFrame:
    """``items`` with ``at``, the number of turns that their container has in common.

    Null marks an item that ends in the head. A round takes all oversized containers. It skips
    the turns that all members share, so there are as many rounds as forks on a path, not turns.
    """
    items = items.withColumn("at", F.lit(0).cast("long")).checkpoint()
    while True:
        length = F.octet_length("path") / ID_BYTES
        sizes = items.filter("at IS NOT NULL").groupBy(_opening("path", F.col("at")).alias("key"), "at").agg(
            F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        shared = F.size(F.filter(F.sequence(F.lit(1), F.greatest(F.octet_length("low") / ID_BYTES, F.lit(1)).cast("int")),
                                 lambda n: _opening("low", n) == _opening("high", n)))
        full = sizes.filter(F.col("n") > container).select("key", "at", F.when(
            F.octet_length("low") > 0, shared).otherwise(0).cast("long").alias("shared")).checkpoint()
        if full.isEmpty():
            return items
        # Broadcast: a full container has over ``container`` items, so there are few.
        items = (items.withColumn("key", _opening("path", F.coalesce("at", F.lit(0))))
                 .join(F.broadcast(full), ["key", "at"], "left")
                 .withColumn("at", F.when(F.col("shared").isNull(), F.col("at"))
                             .when(length > F.col("shared"), F.col("shared") + 1))
                 .drop("key", "shared").checkpoint())


def sweep(items: DataFrame, with_paths: bool = False) -> DataFrame:
    """All nodes of each container, from its sorted ``items``.

    Nodes wait for their parent to close, as its least member may come last. So a task holds the
    nodes of one container at most. The ``top`` of a container has no parent yet; only such nodes
    have their ``path`` and ``words``, unless the paths of all are wanted.
    """
    names = [c.split()[0] for c in NODE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[dict] = []
        done: list[dict] = []

        def close(depth: int) -> None:
            """Finish all open nodes deeper than ``depth``, the top with -1."""
            while stack and stack[-1]["depth"] > depth:
                node = stack.pop()
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * (node["words"][-1] if node["words"] else 0)
                for child in node.pop("below"):
                    done.append({**child, "parent_conv_id": node["conv_id"], "words": None,
                                 "path": child["path"] if with_paths else None})
                if not stack:
                    done.append({**node, "top": True})
                    return
                parent = stack[-1]
                parent["below"].append(node)
                parent["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    parent[name] += node[name]
                parent["conv_id"] = min(parent["conv_id"], node["conv_id"])

        for batch in batches:
            for item in batch.to_pylist():
                path, at = item["path"], item["at"]
                if stack and (stack[0]["depth"] != at or path[:at * ID_BYTES] != stack[0]["path"]):
                    close(-1)
                while stack and not path.startswith(stack[-1]["path"]):
                    close(stack[-1]["depth"] - 1)
                for depth in range(stack[-1]["depth"] + 1 if stack else at, len(path) // ID_BYTES + 1):
                    stack.append({"conv_id": item["first"], "depth": depth, "parent_conv_id": None, "n_convs": 0,
                                  "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS, "top": False,
                                  "path": path[:depth * ID_BYTES], "words": item["words"][:depth], "below": []})
                node = stack[-1]
                node["conv_id"] = min(node["conv_id"], item["first"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += item[name]
                if item["ends_sha256"] != NO_ENDS:
                    node["ends_sha256"] = item["ends_sha256"]
            yield pa.RecordBatch.from_pylist(done, _schema(NODE))
            done.clear()
        close(-1)
        yield pa.RecordBatch.from_pylist(done, _schema(NODE))

    key = _opening("path", F.col("at"))
    return (items.withColumn("key", key).repartition("at", "key").sortWithinPartitions("at", "key", "path").drop("key")
            .mapInArrow(run, NODE).select(*names))


def build_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per distinct opening of ``conversations`` (``conv_id``, ``turns`` of role and text).

    A node goes by ``conv_id``, the least conversation that starts so, and ``depth``, its number
    of turns; the root has none. ``parent_conv_id`` is that of the node above. ``n_convs`` counts
    the conversations that start so, ``n_children`` the nodes right below, ``n_leaves`` the ends of
    the subtree, and ``saved_tokens`` the words that need not be read again if each opening in
    the subtree is read once. ``ends_sha256`` is a digest of the ids that end here, in order and
    joined by commas. Without conversations there are no nodes.
    """
    python_stage(conversations.sparkSession, 1024)
    items = burst(distinct_paths(conversations), container)
    nodes = sweep(items.filter("at IS NOT NULL")).checkpoint()
    values = [c.split()[0] for c in NODE.split(", ")][:8]
    if items.filter("at > 0 OR at IS NULL").isEmpty():
        return nodes.select(*values)
    # The head: what its containers sum up to, by the node right above them.
    above = F.col("depth") - 1
    tops = nodes.filter("top").withColumn("head", _opening("path", above))
    sums = tops.groupBy(F.col("head").alias("path")).agg(
        F.first(F.slice("words", F.lit(1), above.cast("int"))).alias("words"), F.min("conv_id").alias("first"),
        F.sum("n_convs").alias("n_convs"), F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.lit(NO_ENDS).alias("ends_sha256"))
    ended = items.filter("at IS NULL").drop("at")
    head = sweep(sums.unionByName(ended).withColumn("at", F.lit(0).cast("long")), with_paths=True).checkpoint()
    parents = head.select(F.col("path").alias("head"), F.col("conv_id").alias("parent"))
    placed = tops.join(parents, "head").withColumn("parent_conv_id", F.col("parent"))
    return (nodes.filter("NOT top").select(*values).unionByName(placed.select(*values))
            .unionByName(head.select(*values)))
