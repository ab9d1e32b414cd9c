"""A small deterministic classification tree (Gini impurity, best split).

Each selector model sees about 90 rows, and there are many models (one per
portfolio, refit date and parameter set), so fits run as grouped pandas tasks
on executors.  The tree follows Breiman et al. (1984): at every node try each
feature's midpoints between consecutive distinct values and keep the split
with the lowest weighted Gini impurity; the first feature wins ties.  Leaves
predict the class shares of their training rows.
"""

from __future__ import annotations

import numpy as np


def _gini_counts(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    p = counts / n[:, None, None]
    return 1.0 - (p * p).sum(axis=2)


def fit_tree(X: np.ndarray, y: np.ndarray, n_classes: int, max_depth: int, pick=range) -> list:
    """Returns a node list; node = (feature, threshold, left, right, counts).

    ``pick`` gives the features to try at a node, out of their number."""
    nodes: list = []
    classes = np.eye(n_classes)[y]

    def build(idx: np.ndarray, depth: int) -> int:
        counts = np.bincount(y[idx], minlength=n_classes).astype(float)
        me = len(nodes)
        nodes.append((-1, 0.0, -1, -1, counts))
        n = len(idx)
        if depth >= max_depth or n < 2 or counts.max() == n:
            return me
        # all features at once, one column each
        tried = np.asarray(pick(X.shape[1]))
        values = X[idx[:, None], tried]
        order = np.argsort(values, axis=0, kind="stable")
        values = np.take_along_axis(values, order, axis=0)
        left = np.cumsum(classes[idx[order]], axis=0)[:-1]
        nl = np.arange(1, n, dtype=float)
        nr = n - nl
        w = (nl[:, None] * _gini_counts(left, nl) + nr[:, None] * _gini_counts(counts - left, nr)) / n
        w = np.where(values[:-1] < values[1:], w, np.inf)
        best_w, best = np.inf, None
        for column, i in enumerate(np.argmin(w, axis=0)):
            if w[i, column] < best_w - 1e-12:
                best_w, best = w[i, column], (int(tried[column]), (values[i, column] + values[i + 1, column]) / 2.0)
        if best is None:
            return me
        f, thr = best
        mask = X[idx, f] <= thr
        lchild = build(idx[mask], depth + 1)
        rchild = build(idx[~mask], depth + 1)
        nodes[me] = (f, thr, lchild, rchild, counts)
        return me

    build(np.arange(len(y)), 0)
    return nodes


def predict_proba(nodes: list, X: np.ndarray) -> np.ndarray:
    out = np.zeros((X.shape[0], len(nodes[0][4])))
    for r in range(X.shape[0]):
        k = 0
        while nodes[k][2] >= 0:
            f, thr, lc, rc, _ = nodes[k]
            k = lc if X[r, f] <= thr else rc
        c = nodes[k][4]
        out[r] = c / c.sum()
    return out
