"""A compact CART classifier for the rows of symbols, used inside pandas stages.

The trees of many symbols are fitted together, so that each step works on long columns.

Gini impurity, no depth limit and no pruning. Features are float32;
thresholds lie midway between neighbouring distinct values and a value at
or below the threshold goes left. Ties between splits go to the earlier feature, then the
lower threshold; an impure node is split even when the split gains nothing.
A leaf predicts the majority class and 0 on a tie.
"""

from __future__ import annotations

import numpy as np


def _impurity(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    share = ones / n
    return n * (2.0 * share * (1.0 - share))


def _splits(xs: np.ndarray, ys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ones: np.ndarray):
    """The best split of each node: whether there is one, its feature and its threshold.

    ``xs`` and ``ys`` have a line per feature with the rows of one node after the other, in
    the order of the feature's values.
    """
    node = np.repeat(np.arange(starts.size), sizes)
    before = np.cumsum(ones) - ones
    n_left = np.arange(node.size) - starts[node] + 1.0
    n_right = np.maximum(sizes[node] - n_left, 1.0)
    ones_left = np.cumsum(ys, axis=1) - before[node]
    score = _impurity(ones_left, n_left) + _impurity(ones[node] - ones_left, n_right)
    cut = np.zeros(xs.shape, dtype=bool)
    cut[:, :-1] = (xs[:, 1:] > xs[:, :-1]) & (node[1:] == node[:-1])
    score[~cut] = np.inf
    least = np.minimum.reduceat(score, starts, axis=1)
    feature = np.argmin(least, axis=0)
    least = least[feature, np.arange(starts.size)]
    at = np.nonzero(score[feature[node], np.arange(node.size)] == least[node])[0]
    at = at[np.unique(node[at], return_index=True)[1]]  # of equal cuts the lowest
    lo, hi = xs[feature, at], xs[feature, np.minimum(at + 1, node.size - 1)]
    middle = lo / 2.0 + hi / 2.0
    return np.isfinite(least), feature, np.where((middle == hi) | ~np.isfinite(middle), lo, middle)


def _levels(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The nodes of several trees level by level: split or not, feature, threshold, prediction, rows.

    ``sizes`` are the numbers of rows of the trees, which lie one after the other. All nodes of a
    level are split at once; the children of the ``i``-th split are the nodes ``2 i`` and ``2 i + 1``
    of the next level. The rows are sorted by each feature once; after a split each part
    keeps their order.
    """
    levels = []
    tree = np.repeat(np.arange(sizes.size), sizes)
    rows = np.lexsort((x.T, np.broadcast_to(tree, x.T.shape)), axis=1)
    features = np.arange(x.shape[1])[:, None]
    while sizes.size:
        starts = np.cumsum(sizes) - sizes
        ones = np.add.reduceat(y[rows[0]], starts)
        found, feature, threshold = _splits(x[rows, features], y[rows], starts, sizes, ones)
        found &= (ones > 0) & (ones < sizes)
        levels.append((found, feature, threshold, (2 * ones > sizes).astype(np.int64), sizes))
        place = np.cumsum(found) - 1
        node = np.repeat(np.arange(sizes.size), sizes)
        part = np.full(y.size, -1)
        right = ~(x[rows[0], feature[node]] <= threshold[node])
        part[rows[0]] = np.where(found[node], 2 * place[node] + right, -1)
        rows = rows[part[rows] >= 0].reshape(x.shape[1], -1)
        sizes = np.bincount(part[rows[0]], minlength=2 * np.count_nonzero(found))
        kind = np.uint16 if sizes.size < 2 ** 16 else np.int64  # short numbers sort faster
        rows = np.take_along_axis(rows, np.argsort(part[rows].astype(kind), axis=1, kind="stable"), axis=1)
    return levels


def fit_all(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Fit a tree to each run of ``sizes`` rows; returns the columns of a table of their nodes.

    The nodes are sorted by ``tree`` and ``node_id``. Leaves have feature -1; their threshold and
    children mean nothing.
    """
    levels = _levels(np.asarray(x, dtype=np.float32).astype(np.float64), np.asarray(y, dtype=np.int64),
                     np.asarray(sizes))
    inner = [np.zeros(0, dtype=np.int64)]  # of each node, from the last level up: the splits below and at it
    for found, *_ in reversed(levels):
        count = found.astype(np.int64)
        count[found] += inner[-1].reshape(-1, 2).sum(axis=1)
        inner.append(count)
    inner.reverse()
    # Ids go down the left branches first: the children of a tree's k-th split are 2 k + 1 and 2 k + 2.
    tree, node_id, before = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    parts = []
    for (found, feature, threshold, prediction, n), below in zip(levels, inner[1:]):
        parts.append((tree, node_id, np.where(found, feature, -1), threshold, 2 * before + 1, 2 * before + 2,
                      prediction, n))
        tree, k = np.repeat(tree[found], 2), before[found]
        node_id = np.stack([2 * k + 1, 2 * k + 2], axis=1).ravel()
        before = np.stack([k + 1, k + 1 + below[::2]], axis=1).ravel()
    names = ("tree", "node_id", "feature", "threshold", "left_id", "right_id", "prediction", "n_rows")
    nodes = dict(zip(names, map(np.concatenate, zip(*parts))))
    order = np.lexsort((nodes["node_id"], nodes["tree"]))
    return {name: column[order] for name, column in nodes.items()}


def fit(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Fit a tree; returns nodes as (node_id, feature, threshold, left, right, prediction, n).

    Leaves have feature -1 and null children.
    """
    if len(y) == 0:
        return [(0, -1, None, None, None, 0, 0)]
    _, *columns = fit_all(x, y, np.array([len(y)])).values()
    return [(i, f, *((t, lo, hi) if f >= 0 else (None, None, None)), p, n)
            for i, f, t, lo, hi, p, n in zip(*[c.tolist() for c in columns])]


def route(x: np.ndarray, at: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray,
          right: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` (cast to float32) reaches from its node ``at``, as a place in the columns."""
    x, at = np.asarray(x, dtype=np.float32).astype(np.float64), at.copy()
    moving = np.nonzero(feature[at] >= 0)[0]
    while moving.size:
        node = at[moving]
        goes_left = x[moving, feature[node]] <= threshold[node]
        at[moving] = np.where(goes_left, left[node], right[node])
        moving = moving[feature[at[moving]] >= 0]
    return at


def predict(nodes: list[tuple] | dict, x: np.ndarray) -> np.ndarray:
    """Route each row of ``x`` (cast to float32) down the tree and return leaf predictions."""
    table = nodes if isinstance(nodes, dict) else {n[0]: n for n in nodes}
    size = max(table) + 1
    feature, threshold = np.full(size, -1), np.zeros(size)
    left, right, prediction = (np.zeros(size, dtype=np.int64) for _ in range(3))
    for node_id, f, t, lo, hi, p, _ in table.values():
        feature[node_id], prediction[node_id] = f, p
        if f >= 0:
            threshold[node_id], left[node_id], right[node_id] = t, lo, hi
    return prediction[route(x, np.zeros(len(x), dtype=np.int64), feature, threshold, left, right)]
