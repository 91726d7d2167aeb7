"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or has turns of user and assistant by turns, after a system
turn or none. Blank turns and repeated ones must go; a turn that breaks off may stay at a
price. What an edit costs depends only on each turn's role and fault, so a conversation is
reduced to a signature with one letter per turn.

All signatures form one automaton that shares their ends: signatures that end alike run
through the same nodes. From the end to the start, each node gets the cost to go and the
first edit of the best audit for each state of the grammar, once for all conversations.
Signatures are sorted from their ends, so that a task meets every node in one go and holds
no more than one path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage

SPACES = " \t\n\u000b\f\r"
ENDINGS = [".", "!", "?"]

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing

# Letters of a signature: the role's initial, in upper case if the turn breaks off.
FAULTY, OTHER = "x", "o"  # a turn that must go; one of any other role

# The grammar: the state after each role in each state; sound conversations end in 0 or 3.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
# The one role that an edit can give a turn in each state, and the state after it.
GIVEN = ["user", "user", "assistant", "user"]
NEXT = [USER, USER, ASSISTANT, USER]

Node = tuple[list[int], str]  # by state: the cost to go, and the first edit of the best audit


def make_node(letter: str, rest: Node | None) -> Node:
    """The node of a signature that starts with ``letter`` and goes on as ``rest`` does.

    Without ``rest`` it is the end of all signatures. Of equally cheap edits the one whose
    initial comes first is best.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        if rest is None:
            options.append({" ": 0} if state in (START, ASSISTANT) else {})
            continue
        costs = rest[0]
        found = {"D": DELETE + costs[state]}
        if letter != FAULTY:
            extra = TRUNCATED if letter.isupper() else 0
            found["R"] = REROLE + extra + costs[NEXT[state]]
            kept = AFTER[state].get(letter.lower())
            if kept is not None:
                found["K"] = extra + costs[kept]
        options.append(found)
    best = [min(o.values(), default=1 << 60) for o in options]
    for _ in range(2):  # no more than two turns are ever inserted in a row
        best = [min(cost, INSERT + best[NEXT[state]]) for state, cost in enumerate(best)]
    for state, found in enumerate(options):
        found["I"] = INSERT + best[NEXT[state]]
    return best, "".join(min(e for e, cost in o.items() if cost == best[s]) for s, o in enumerate(options))


def best_audits(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost``, ``audit`` and ``steps`` of every distinct signature.

    The audit has the initials of Keep, Rerole, Delete and Insert in order. A step is a turn
    of the repaired conversation: ``nth``, its place among the given turns, or null if
    inserted, and the ``role`` it is given, or null if it keeps its own.
    """
    python_stage(signatures.sparkSession, 1024)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before = [make_node("", None)], ""
        for batch in batches:
            rows = []
            for signature in batch.column("signature").to_pylist():
                ending = signature[::-1]
                shared = next((i for i, (a, b) in enumerate(zip(ending, before)) if a != b),
                              min(len(ending), len(before)))
                del path[shared + 1:]
                for letter in ending[shared:]:
                    path.append(make_node(letter, path[-1]))
                before = ending
                rows.append({"signature": signature, "cost": path[-1][0][START], **_walk(signature, path)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                        ("steps", pa.list_(pa.struct([("nth", pa.int32()), ("role", pa.string())])))])
    ending = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
            .mapInArrow(run, "signature string, cost bigint, audit string, steps array<struct<nth:int,role:string>>"))


def _walk(signature: str, path: list[Node]) -> dict:
    """Follow the best edits from the start of ``signature``, whose node is the last of ``path``."""
    state, nth, audit, steps = START, 0, [], []
    while (edit := path[len(signature) - nth][1][state]) != " ":
        audit.append(edit)
        nth += edit != "I"
        if edit == "K":
            steps.append({"nth": nth, "role": None})
            state = AFTER[state][signature[nth - 1].lower()]
        elif edit != "D":
            steps.append({"nth": nth if edit == "R" else None, "role": GIVEN[state]})
            state = NEXT[state]
    return {"audit": "".join(audit), "steps": steps}


def examine(turns: DataFrame) -> DataFrame:
    """Every turn with its place (``nth``), ``fault`` and ``letter``, by ``conv_id``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text
    counts as one space. The first fault that a turn has counts: ``blank``, ``duplicate`` (role and
    text of an earlier turn) or ``truncated`` (without a full stop, exclamation or question mark
    at its end). ``initials`` holds those of this turn's role and the one before it.
    """
    rows = pick(turns, "conv_id", "turn", "role", "text").withColumns(
        {c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")})
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumns({"nth": F.row_number().over(order), "digest": F.sha2("text", 256)})
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("nth")
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~ending.isin(ENDINGS), "truncated"))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), FAULTY)
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    by_place = Window.partitionBy("conv_id").orderBy("nth")
    return rows.withColumn("fault", fault).select(
        "conv_id", "nth", "turn", "role", "text", "fault", letter.alias("letter"),
        F.concat(F.lag(initial).over(by_place), initial).alias("initials"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_place))).alias("new_turn"))


def _count(condition: Column | str) -> Column:
    return F.count_if(condition).cast("long")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Examine and repair conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a report with one row per conversation: ``gaps`` in its turn numbers, turns by fault
    (``blank``, ``duplicate``, ``truncated``), ``illegal`` pairs of neighbouring roles, and the
    ``cost`` and ``audit`` of its repair; and the repaired turns: ``conv_id``, ``place`` from 0,
    ``role`` and ``text``, which is empty where a turn was inserted.
    """
    examined = examine(turns).checkpoint()
    letters = F.array_sort(F.collect_list(F.struct("nth", "letter")))
    found = examined.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        _count(~F.col("initials").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature"))
    found = found.join(best_audits(found), "signature").drop("signature").checkpoint()
    steps = found.select("conv_id", F.posexplode("steps").alias("place", "step")).select(
        "conv_id", "place", "step.nth", F.col("step.role").alias("given"))
    repaired = steps.join(examined.select("conv_id", "nth", "role", "text"), ["conv_id", "nth"], "left").select(
        "conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("steps"), repaired
