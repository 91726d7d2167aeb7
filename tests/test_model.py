import numpy as np
import pandas as pd
import pytest

from helpers import days
from tidemark.functions import tree


def test_threshold_midway_and_ties_go_left():
    nodes = tree.fit(np.array([[1.0], [2.0], [3.0], [4.0]]), np.array([0, 0, 1, 1]))
    assert len(nodes) == 3
    root = nodes[0]
    assert root[1] == 0 and root[2] == pytest.approx(2.5)
    assert list(tree.predict(nodes, np.array([[2.5], [2.6]]))) == [0, 1]


def test_xor_needs_depth_two():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 3, dtype=float)
    y = np.array([0, 1, 1, 0] * 3)
    nodes = tree.fit(x, y)
    assert len(nodes) == 7
    assert (tree.predict(nodes, x) == y).all()


def test_identical_rows_with_both_labels_make_one_leaf():
    nodes = tree.fit(np.array([[1.0, 2.0], [1.0, 2.0]]), np.array([0, 1]))
    assert len(nodes) == 1 and nodes[0][5] == 0


def test_distinct_rows_fit_perfectly():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    y = rng.integers(0, 2, size=300)
    assert (tree.predict(tree.fit(x, y), x) == y).all()


def feature_rows(spark, counts):
    rows = []
    for s, n in counts.items():
        for i, d in enumerate(days(n)):
            rows.append((s, d, float(i % 7), float(i % 3), 1000 + i, float(i), i % 2))
    return spark.createDataFrame(
        rows, "symbol string, bar_date date, rsi double, macd double, volume bigint, "
              "sma_20 double, target int")


def chronological_parts(split):
    found = {}
    for r in split.orderBy("symbol", "bar_date").collect():
        found.setdefault(r.symbol, []).append(r.split)
    return found


def test_nodes_of_a_level_are_split_together(monkeypatch):
    calls, splits = [], tree._splits
    monkeypatch.setattr(tree, "_splits", lambda *args: calls.append(1) or splits(*args))
    x, y = np.arange(1024.0)[:, None], np.random.default_rng(1).integers(0, 2, 1024)
    nodes = tree.fit(x, y)
    assert len(nodes) > 500 and len(calls) < 100
    assert (tree.predict(nodes, x) == y).all()
