import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import conversation_repair as rep
from tidemark.llm import prefix_trie


def plain_audit(letters, cost=0, roles="", audit="", limit=99):
    """The least (cost, audit) by trying all edits of turns given as signature letters."""
    if cost > limit:
        return []
    found = []
    if not letters and re.fullmatch("(s?(ua)+)?", roles):
        found.append((cost, audit))
    for role in "ua":
        found += plain_audit(letters, cost + 5, roles + role, audit + "I", limit)
    if letters:
        letter, rest = letters[0], letters[1:]
        found += plain_audit(rest, cost + 2, roles, audit + "D", limit)
        if letter != "x":
            extra = 5 * letter.isupper()
            found += plain_audit(rest, cost + extra, roles + letter.lower(), audit + "K", limit)
            for role in "ua":
                found += plain_audit(rest, cost + extra + 1, roles + role, audit + "R", limit)
    return found


def test_audits_against_all_edits(spark):
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaoxUA", repeat=n)]
    signatures += ["".join(random.Random(i).choices("suaoxSUAO", k=4)) for i in range(60)]
    got = rep.best_audits(spark.createDataFrame([(s,) for s in signatures], "signature string")).collect()
    assert {r.signature for r in got} == set(signatures)
    for row in got:
        assert (row.cost, row.audit) == min(plain_audit(row.signature, limit=row.cost)), row.signature


def conversations(spark, rows):
    """Made-up turns, with a column whose name repeats another but for case."""
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS TEXT")


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
            (2, 0, "assistant", "Who?"), (2, 4, "assistant", "Me."), (3, None, None, None), (3, 3, "system", "Be"),
            (4, 0, "system", "Be kind."), (4, 1, "user", " \t"), (4, 2, "user", "Why? \n"), (4, 3, "assistant", "So.")]
    report, repaired = rep.repair(conversations(spark, rows))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 1, 0, 1, 2, "KDK"), 2: (3, 0, 0, 0, 1, 1, "RK"),
        3: (0, 1, 0, 1, 1, 4, "DD"), 4: (0, 1, 0, 0, 1, 2, "KDKK")}
    turns = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [("user", "Hello."), ("assistant", "Hi!")], 2: [("user", "Who?"), ("assistant", "Me.")],
                     4: [("system", "Be kind."), ("user", "Why? \n"), ("assistant", "So.")]}


def test_a_very_long_conversation_and_none(spark):
    rows = [(1, i, "ua"[i % 2] + "ser", f"{i}.") for i in range(30_000)]
    report, repaired = rep.repair(conversations(spark, rows))
    assert report.first().cost == 0 and repaired.count() == 30_000
    report, repaired = rep.repair(conversations(spark, []))
    assert report.count() == repaired.count() == 0


def plain_trie(conversations):
    """Every distinct opening with its members, by looking at all of them."""
    found = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            found.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    saved = {p: (len(m) - 1) * len(re.findall("[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in found.items()}
    leaves = [p for p in found if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in found)]
    rows = set()
    for path, members in found.items():
        d, ends = len(path), sorted(c for c, n in members if n == len(path))
        rows.add((min(members)[0], d, min(found[path[:-1]])[0] if path else None, len(members),
                  sum(len(q) == d + 1 and q[:d] == path for q in found), sum(q[:d] == path for q in leaves),
                  sum(n for q, n in saved.items() if q[:d] == path),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container", [20_000, 12, 1])
def test_trie_against_all_openings(spark, container):
    rng = random.Random(8)
    long = [("system", "Be  kind"), ("user", "a")] * 20  # made-up turns
    rows = [(i, [(rng.choice(["user", ""]), rng.choice(["a", "b c", ""])) for _ in range(rng.randint(0, 5))])
            for i in range(120)]
    rows += [(i, long + [("user", "x y " * rng.randint(1, 3))] * rng.randint(0, 3)) for i in range(200, 240)]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(5)
    got = [tuple(r) for r in prefix_trie.build_trie(frame, container).collect()]
    expected = plain_trie(rows)
    assert len(got) == len(expected) and set(got) == expected


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 1, "user", "x"), (1, 2, "assistant", "d")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(conversations(spark, rows)).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("assistant", "d"), ("user", "c")], 2: [("user", "x")]}


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie.build_trie(frame).count() == 0
