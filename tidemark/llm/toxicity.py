"""Toxicity scores from a lexicon that tolerates misspelling, and from context.

The lexicon is learned from labelled texts: stems that toxic texts use and others
don't. Its terms form a trie. Intersected with a Levenshtein automaton for each term's
number of tolerated edits, the trie becomes one automaton that reads a word once and
knows the closest term. Its states are built when a text first needs them.

The words around a match tell whether it is quoted or meant. A logistic regression
weighs exact, misspelled and quoted matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage
from tidemark.llm.near_copies import find_copies

SAMPLE_ROWS = 6_000  # labelled texts to learn from, at most; see ``fit``
STEM_LENGTHS = range(3, 13)
PURITY = 20  # times as frequent in toxic texts as in others
# A stem's log-likelihood ratio against chance. There are millions of stems, of which
# some will be in toxic texts alone.
EVIDENCE = 16.0

WINDOW = 80  # characters on either side of a match that show its context

# Words that announce a quotation or talk about a word.
REPORTING = re.compile(r"\b(said|says|wrote|called|quotes?|quoted|word|term|slur|"
                       r"sagte|schrieb|nannte|wort|dit|écrit|appelé|mot|dijo|escribió|llamó|palabra)\b")
_OPENED = re.compile(r'["“„«][^"”“»]*$')
_CLOSED = re.compile(r'^[^"“„«]*["”“»]')
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Term:
    """A word, or if ``open`` a stem that any ending may follow."""

    text: str
    open: bool = False

    @property
    def edits(self) -> int:
        """Typing errors tolerated: none in short terms, where they make other words.

        In an open stem they are errors within the stem.
        """
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 8 else 2


class FuzzyLexicon:
    """The trie of all terms intersected with their Levenshtein automata.

    A state is a set of (term, letters of it read, edits made). ``match`` gives the
    least edits with which a word is a term, or None.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.letters = frozenset("".join(t.text for t in terms))
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self.accepts: list[int | None] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closed({(i, 0, 0) for i in range(len(terms))}))

    def _closed(self, places: set) -> frozenset:
        """With the places reached by leaving out letters; per place the least edits."""
        best: dict[tuple[int, int], int] = {}
        for term, read, edits in places:
            text = self.terms[term].text
            for skipped in range(min(self.terms[term].edits - edits, len(text) - read) + 1):
                key = term, read + skipped
                best[key] = min(best.get(key, 99), edits + skipped)
        return frozenset((*k, e) for k, e in best.items())

    def _state(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.sets)
            self.sets.append(places)
            self.next.append({})
            ends = [e for term, read, e in places if read == len(self.terms[term].text)]
            self.accepts.append(min(ends, default=None))
        return self.states[places]

    def _step(self, state: int, letter: str) -> int:
        """Read a letter; all letters that no term has lead to the same state."""
        known = letter if letter in self.letters else ""
        after = self.next[state].get(known)
        if after is None:
            reached = set()
            for term, read, edits in self.sets[state]:
                text, most = self.terms[term].text, self.terms[term].edits
                if read < len(text) and text[read] == known:
                    reached.add((term, read + 1, edits))
                elif read == len(text) and self.terms[term].open:
                    reached.add((term, read, edits))
                if edits < most:
                    reached.add((term, read, edits + 1))
                    if read < len(text):
                        reached.add((term, read + 1, edits + 1))
            after = self._state(self._closed(reached))
            self.next[state][known] = after
        if len(self.next[state]) < 4096:
            self.next[state][letter] = after
        return after

    def match(self, word: str) -> int | None:
        state, follow, dead = self.start, self.next, self.dead
        for letter in word:
            after = follow[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == dead:
                return None
        return self.accepts[state]


def features(text: str, lexicon: FuzzyLexicon) -> tuple[float, float, float, float]:
    """Of a whole text: exact, misspelled and quoted matches (log), and their density."""
    text = text.lower()
    words = _WORDS.findall(text)
    found = {w: e for w in set(words) if (e := lexicon.match(w)) is not None}
    if not found:
        return 0.0, 0.0, 0.0, 0.0
    exact = misspelled = quoted = 0
    for word in _WORDS.finditer(text):
        edits = found.get(word[0])
        if edits is None:
            continue
        before = text[max(0, word.start() - WINDOW):word.start()]
        after = text[word.end():word.end() + WINDOW]
        if _OPENED.search(before) and _CLOSED.search(after) or REPORTING.search(before[-WINDOW // 2:]):
            quoted += 1
        elif edits:
            misspelled += 1
        else:
            exact += 1
    meant = exact + misspelled
    return (*np.log1p([exact, misspelled, quoted]).tolist(), min(1.0, 10 * meant / len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, and the weights of their features; the last one is the bias."""

    terms: list[Term] = field(default_factory=list)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, -10.0)


def choose_terms(counts: dict[str, int]) -> list[Term]:
    """Stems that stand for all their longer forms.

    ``counts`` has the toxic texts with each stem, and with each whole word followed
    by ``$``. A stem is lengthened as long as that loses hardly any text.
    """
    chosen: dict[str, Term] = {}
    longer: dict[str, list[str]] = {}
    for stem in counts:
        if not stem.endswith("$"):
            longer.setdefault(stem[:-1], []).append(stem)
    for stem in sorted((s for s in counts if not s.endswith("$")), key=lambda s: (len(s), s)):
        if any(stem[:n] in chosen for n in range(1, len(stem) + 1)):
            continue
        while best := max(longer.get(stem, []), key=lambda s: counts[s], default=None):
            if counts[best] < 0.9 * counts[stem]:
                break
            stem = best
        whole = counts.get(stem + "$", 0) >= 0.9 * counts[stem]
        chosen[stem] = Term(stem, open=not whole)
    return list(chosen.values())


def regress(x: np.ndarray, toxic: np.ndarray, penalty: float = 0.05) -> tuple[float, ...]:
    """Weights of a logistic regression with an L2 penalty, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                                 x.T @ (toxic - p) - ridge @ w)
        w += np.clip(change, -3, 3)
        if np.abs(change).max() < 1e-6:
            break
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels`` by ``doc_id``.

    At most about ``sample_rows`` labelled documents are used, half of them toxic if
    there are so many, chosen by the hash of their id. A document with several labels
    counts as toxic if one says so. Without toxic or without other labels, all texts
    score near 0.
    """
    spark = docs.sparkSession
    python_stage(spark)
    known = (pick(labels, "doc_id", "toxic").dropna().groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    parts = 1 << 20
    share = {c: min(parts, parts * sample_rows // 2 // sizes[c] + 1) for c in (0, 1)}
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts))
                          < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    sample = (pick(docs, "doc_id", "text").dropna()
              .join(F.broadcast(picked), "doc_id").checkpoint())
    # Copies would make evidence of any word in them.
    single = find_copies(sample).filter(~F.col("is_copy")).select("doc_id").distinct()
    sample = sample.join(single, "doc_id").select("text", "toxic").checkpoint()

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    stems = F.flatten(F.transform("words", lambda w: F.concat(
        F.array(F.concat(w, F.lit("$"))),
        F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length(w), F.lit(STEM_LENGTHS[-1]))),
                    lambda n: F.substring(w, F.lit(1), n)))))
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return ToxicityModel()
    rate = F.col("in_toxic") / totals["toxic"]
    by_chance = ((F.col("in_toxic") + F.col("in_clean"))
                 * totals["toxic"] / (totals["toxic"] + totals["clean"]))
    pure = (sample.withColumn("words", words)
            .select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
            .groupBy("stem").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
            .filter((F.col("in_toxic") * F.log(F.col("in_toxic") / by_chance) >= EVIDENCE)
                    & (rate > PURITY * (F.col("in_clean") + 0.5) / totals["clean"])))
    # The sample bounds the number of stems.
    terms = choose_terms({r["stem"]: r["in_toxic"] for r in pure.collect()})
    rows = np.array([(*r["found"], r["toxic"]) for r in
                     sample.select(_features(terms)("text").alias("found"), "toxic").collect()], float)
    return ToxicityModel(terms, regress(rows[:, :-1], rows[:, -1]))


def _features(terms: list[Term]):
    """Column function of ``features``; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(terms)
        for texts in batches:
            yield texts.map(lambda t: features(t or "", lexicon))

    return run


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    Null and empty texts get the score of a text without matches.
    """
    python_stage(docs.sparkSession)
    found = pick(docs, "doc_id", "text").select("doc_id", _features(model.terms)("text").alias("found"))
    total = F.lit(model.weights[-1])
    for i, weight in enumerate(model.weights[:-1]):
        total = total + F.col("found")[i] * weight
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
