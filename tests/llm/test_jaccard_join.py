import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import jaccard_join


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(4, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_components(rows):
    """Links found by comparing all pairs; per row its set size and least reachable id."""
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def test_search_against_all_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 40, 60).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0, .05, .1, .5]), rng.integers(0, 90, 60), base)
                      .astype(np.uint64))[:rng.integers(1, 61)] for _ in range(300)]
    lists = jaccard_join.InvertedLists(sets)
    for number, wanted in enumerate(sets):
        near = [i for i, s in enumerate(sets) if i != number
                and 100 * len(np.intersect1d(s, wanted)) >= 85 * len(np.union1d(s, wanted))]
        assert sorted(lists.search(number)) == near


def variants(rng, texts):
    """Made-up texts with copies of them that were edited once or more often."""
    rows = list(texts)
    for _ in range(4 * len(texts)):
        words = rng.choice(rows).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(["new", "words", "HERE", "x\ty"])
        rows.append(" ".join(words))
    return rows


@pytest.mark.parametrize("group_shingles", [1_000_000, 300, 0])
def test_components_against_all_pairs(texts, monkeypatch, group_shingles):
    if group_shingles:
        monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", group_shingles)
    else:  # all links must then come from the short lists of the whole corpus
        groups = jaccard_join._groups
        monkeypatch.setattr(jaccard_join, "_groups", lambda *args: groups(*args).limit(0))
    rng = random.Random(group_shingles)
    passage = " ".join(rng.choice("abcdefgh") * 3 for _ in range(60))
    first = [" ".join(rng.choice("abcdefghijklm") * rng.randint(1, 3) for _ in range(rng.randint(4, 120)))
             for _ in range(40)]
    first += [f"{passage} {rng.random()} end of {i}" for i in range(12)]
    rows = list(enumerate(variants(rng, first), 100))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "a b c d"), (8, "a b c d e"),
             (9, rows[0][1]), (10, "w " * 50_000)]
    got = jaccard_join.link_documents(texts(rows + rows[:5])).collect()
    assert len(got) == len(rows) + 5
    assert {tuple(r) for r in got} == plain_components(rows)


def test_no_documents(texts):
    assert jaccard_join.link_documents(texts([])).count() == 0


def test_a_text_is_cut_into_words_at_ascii_spaces():
    a, b, c, d = jaccard_join.shingle_sets(pa.array(["É-one TWO", "É-one\x0btwo", "É-one\x1ctwo", None]))
    assert a.tolist() == b.tolist() != c.tolist() and not len(d)
