import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, toxicity
from tidemark.llm.toxicity import FuzzyLexicon, Term


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_automaton_against_edit_distance():
    terms = [Term("abcab"), Term("bac"), Term("abcabcab"), Term("cab", open=True), Term("bcacb", open=True)]
    lexicon, rng = FuzzyLexicon(terms), random.Random(2)
    for _ in range(5000):
        word = "".join(rng.choice("abcx") for _ in range(rng.randint(1, 10)))
        near = [d for t in terms for d in
                [min(edits(t.text, word[:n]) for n in range(len(word) + 1)) if t.open else edits(t.text, word)]
                if d <= t.edits]
        assert lexicon.match(word) == min(near, default=None), word


def test_misspelled_words_with_varied_endings():
    lexicon = FuzzyLexicon([Term("grobnik", open=True)])  # a made-up stem
    assert [lexicon.match(w) for w in ("grobnikische", "grobmikischen", "gronikes", "grabmikes")] == [0, 1, 1, None]


def test_quoted_matches_are_told_apart():
    lexicon = FuzzyLexicon([Term("scoundrel")])
    assert toxicity.features("You scoundrel! scoundrl", lexicon)[:3] == tuple(np.log1p([1, 1, 0]))
    assert toxicity.features('They wrote "scoundrel" here', lexicon)[:3] == tuple(np.log1p([0, 0, 1]))
    assert toxicity.features("", lexicon) == (0, 0, 0, 0)


def test_toxicity_on_held_out_rows(spark, texts):
    rng = random.Random(1)

    def text(bad):  # made-up words; the bad ones are made up as well
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" * 2 for _ in range(60)]
        return " ".join(words + bad * [rng.choice(["grobnik", "zulpert"])])
    docs = [(i, text(2 if i % 4 == 0 else 0)) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(texts(docs), labels)
    assert {"grobnik", "zulpert"} == {t.text for t in model.terms}
    scores = {r.doc_id: r.score for r in toxicity.score_texts(texts(docs), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] == scores[901] < 0.3
    none = toxicity.fit(texts(docs), labels.filter("toxic = 0"))
    assert toxicity.score_texts(texts(docs), none).agg(F.max("score")).first()[0] < 0.01


def test_many_short_terms_displace_no_long_one(texts):
    rng = random.Random(5)
    short = ["".join(w) for w in itertools.islice(itertools.product("bcdfghjklmnprt", repeat=3), 2100)]
    rows = []
    for i in range(60):  # made-up words, in another order in each text
        words = [*short, "zulpertach"] if i % 2 else ["".join(rng.choices("aeiou", k=6)) for _ in range(300)]
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    docs = texts(rows)
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert {t.text for t in model.terms} == {*short, "zulpertach"}


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit(docs.filter("doc_id % 3 <> 1"))
    found = language.identify(docs.filter("doc_id % 3 = 1"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(texts):
    rows = [(1, None, "xx"), (2, "aaa bbb", "xx"), (3, "ccc ddd", "yy"), (4, "eee", None), (5, "12 !", "xx"),
            (2, "aaa bbb", "xx")]
    docs = texts(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert found[1].lang_pred == found[5].lang_pred == language.UNKNOWN
    assert found[2].lang_pred in ("xx", "yy") and 0 <= found[2].score <= 1
    empty = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {language.UNKNOWN}


@pytest.mark.parametrize("length", [10, 5000])
def test_long_texts_count_every_character(monkeypatch, length):
    text = "".join(random.Random(length).choice("abcé ") for _ in range(length))
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "CHUNK", 7)
    assert (language.ngram_counts(text) == whole).all()
    assert whole.sum() == 3 * length - 3
