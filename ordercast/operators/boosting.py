"""Squared-error gradient-boosted regression trees, fitted many at a time.

This is the executor-side kernel of the per-series tree model (Chen and
Guestrin, 2016, exact greedy splits).  A series is small (one row per
month), but tuning fits it dozens of times - trials times folds - so the
kernel grows the trees of all those fits, and of several series, together,
level by level, as numpy arrays over the rows that still lie in a node to be
split.  Fits differ in their training rows (a 0/1 weight per row), tree count,
learning rate, depth and minimum child weight.

With squared error every row has hessian 1, so a child's weight is its
training-row count; leaf weights are ``-G / (H + lambda)``.  Rows outside a
fit's training set carry no gradient but are still routed through its trees,
which yields that fit's predictions for its test rows for free.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

REG_LAMBDA = 1.0
#: Binary digits that a fit's largest gradient keeps; 2**21 rows add up without rounding.
GRADIENT_BITS = 32


@dataclass
class Trees:
    """One fitted ensemble: base score plus flat node tables, one block per tree."""

    base: float
    learning_rate: float
    tree: np.ndarray        # tree index of each node
    feature: np.ndarray     # split feature, -1 for a leaf
    threshold: np.ndarray   # go left when x < threshold
    left: np.ndarray        # node index (within the flat table) of the left child
    right: np.ndarray
    value: np.ndarray       # leaf weight (already scaled by the learning rate)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        out = np.full(X.shape[0], self.base)
        if self.tree.size == 0:
            return out
        # All trees are walked at once, a column each; their leaves add up in the trees' order.
        roots, row = np.flatnonzero(np.r_[True, self.tree[1:] != self.tree[:-1]]), np.arange(len(X))[:, None]
        node = np.tile(roots, (len(X), 1))
        while (inner := self.feature[node] >= 0).any():
            go_left = X[row, np.maximum(self.feature[node], 0)] < self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
        return np.cumsum(np.column_stack([out, self.value[node]]), axis=1)[:, -1]


def boost(X: np.ndarray, y: np.ndarray, train: np.ndarray, n_estimators, learning_rate,
          max_depth, min_child_weight, keep_trees: bool = False, lengths=None):
    """Fit F ensembles at once; return predictions for every row, shape (F, n).

    ``X`` is (n, p) shared by all fits or (F, n, p) per fit, ``y`` is (n,)
    or (F, n); ``train`` is (F, n) with 1 for the rows each fit learns from;
    the other arguments are length-F parameter vectors.  Fits of series shorter
    than n have their row counts in ``lengths``; what stands behind is not read.
    With ``keep_trees`` the ensembles are also returned as a list of ``Trees``.
    """
    w = np.asarray(train, dtype=float)
    F, n = w.shape
    lengths = np.full(F, n) if lengths is None else np.asarray(lengths, dtype=int)
    real = np.arange(n) < lengths[:, None]
    # Fits with most trees come first, so that those still growing are always the first ones.
    by = np.argsort(-np.asarray(n_estimators, dtype=int), kind="stable")
    n_est, depth = (np.asarray(v, dtype=int)[by] for v in (n_estimators, max_depth))
    eta, mcw = (np.asarray(v, dtype=float)[by] for v in (learning_rate, min_child_weight))
    X, y = np.asarray(X, dtype=float), np.asarray(y, dtype=float)
    X = np.broadcast_to(X, (F, *X.shape[-2:]))[by]
    w, real, lengths = np.where(real, w, 0.0)[by], real[by], lengths[by]
    y = np.where(w > 0, np.broadcast_to(y, (F, n))[by], 0.0)
    p = X.shape[2]
    counts = w.sum(axis=1)
    base = np.zeros(F)
    for size in np.unique(lengths):  # a sum over padding would be rounded in another way
        own = lengths == size
        base[own] = (w[own, :size] * y[own, :size]).sum(axis=1) / np.maximum(counts[own], 1)
    pred = np.repeat(base[:, None], n, axis=1)

    # Rows are known by their place in (fit, row).  For each feature the training rows are listed by
    # node and value; nodes therefore take the same columns of every feature's list.
    w, all_rows, ends, train_ends = w.ravel(), np.flatnonzero(real), np.cumsum(lengths), np.cumsum(counts).astype(int)
    sorted_rows = np.argsort(np.where(real[:, None, :], X.transpose(0, 2, 1), np.nan), axis=2, kind="stable")
    sorted_rows = (sorted_rows + (np.arange(F) * n)[:, None, None]).transpose(1, 0, 2)
    listed = sorted_rows[w.take(sorted_rows) > 0].reshape(p, -1)
    values, feat_off = np.ascontiguousarray(X.reshape(F * n, p).T).ravel(), (np.arange(p) * (F * n))[:, None]
    listed_xs = values.take(listed + feat_off)
    # Equal values next to each other have the same number.
    steps = np.zeros(listed.shape, dtype=np.int32)
    np.cumsum(listed_xs[:, 1:] > listed_xs[:, :-1], axis=1, out=steps[:, 1:])
    fit_of_row, least = np.arange(F).repeat(n), np.maximum(np.ceil(mcw), 1).astype(int)

    kept, rooted, roots = [], None, None
    for t in range(int(n_est.max(initial=0))):
        live = int(np.searchsorted(-n_est, -t))
        rows = all_rows[:ends[live - 1]]
        # Gradients (zero outside training rows) are whole numbers of a unit, so their sums are exact
        # in any order and equal splits gain the same.
        g = (pred[:live] - y[:live]) * w[:live * n].reshape(live, n)
        unit = np.ldexp(1.0, np.frexp(np.abs(g).max(axis=1))[1] - GRADIENT_BITS)
        g = np.rint(g / unit[:, None]).ravel()
        fit = np.arange(live)                   # the fit of each node
        node = fit_of_row[rows]                 # the node of each row
        H = counts[:live]                       # its training rows
        upd = np.zeros(live * n)
        level, searched = 0, (depth[:live] > 0) & (H >= 2 * least[:live])
        if live != rooted:
            # The first nodes are the same for every tree until a fit is complete.
            stay = np.flatnonzero(np.repeat(searched, H.astype(int)))
            order, step = listed.take(stay, axis=1), steps.take(stay, axis=1)
            rooted, roots = live, (order, step, _candidates(step, np.flatnonzero(searched), H, least))
        order, step, found = roots
        while True:
            G = np.bincount(node, g.take(rows), len(fit))
            weight = -G * unit[fit] / (H + REG_LAMBDA) * eta[fit]
            upd[rows] = weight.take(node)       # until the row moves on
            feature = np.full(len(fit), -1)
            below, above = np.zeros(len(fit)), np.zeros(len(fit))
            if order.shape[1]:
                if level:
                    found = _candidates(step, np.flatnonzero(searched), H, least[fit])
                own, best, column = _best_splits(found, g.take(order), G, unit[fit])
                feature[own] = best
                below[own] = values.take(order[best, column] + best * (F * n))
                above[own] = values.take(order[best, column + 1] + best * (F * n))
            splits = feature >= 0
            inner = np.flatnonzero(splits)
            threshold = (below + above) / 2.0
            if len(inner):
                moves = np.flatnonzero(splits.take(node))
                rows, node = rows.take(moves), node.take(moves)
                x = values.take((feature * (F * n)).take(node) + rows)
                # A threshold lies halfway to the next value of any row in the node, trained on or not.
                between = np.flatnonzero((x > below.take(node)) & (x < above.take(node)))
                if len(between):
                    np.minimum.at(above, node[between], x[between])
                    threshold = (below + above) / 2.0
            # The left children of all nodes come first, then the right ones.
            left = np.where(splits, np.cumsum(splits) - 1, -1)
            if keep_trees:
                kept.append((fit, np.full(len(fit), t), feature, threshold, left,
                             np.where(splits, left + len(inner), -1), np.where(splits, 0.0, weight)))
            if not len(inner):
                break
            right = x >= threshold.take(node)
            node = left.take(node) + right * len(inner)
            fit, level = np.concatenate((fit[inner], fit[inner])), level + 1
            H = np.bincount(node, w.take(rows), len(fit))
            searched = (depth[fit] > level) & (H >= 2 * least[fit])
            # Rows of nodes that may split again are listed anew by node.
            side = np.zeros(live * n, dtype=np.int8)
            side[rows] = searched.take(node) * (right + np.int8(1))
            side = side.take(order)
            again = np.concatenate([np.flatnonzero(side == s).reshape(p, -1) for s in (1, 2)], axis=1)
            order, step = order.take(again), step.take(again)
        pred[:live] += upd.reshape(live, n)
    back = np.argsort(by)
    if keep_trees:
        return pred[back], _to_trees(kept, base, eta, back)
    return pred[back]


@dataclass
class Candidates:
    """Where the nodes of one level may be split.

    A node's training rows stand in the same columns of every feature's list, so the columns after
    which both children have enough of them are the same for all features.
    """

    nodes: np.ndarray       # nodes with enough rows for two children
    first: np.ndarray       # first column of each of them
    at: np.ndarray          # columns after which a split leaves enough rows on both sides
    node: np.ndarray        # their nodes' places in ``nodes``
    starts: np.ndarray      # first of them in each node
    parted: np.ndarray      # whether a feature's value changes after the column
    left: np.ndarray        # one by the regularised weight of the left child
    right: np.ndarray       # and by that of the right one
    whole: np.ndarray       # regularised weight of each node


def _candidates(step, nodes, H, least) -> Candidates:
    """Where ``nodes`` may be split, whose rows are the columns of ``step``, the features' numbered values."""
    size, fewest = H[nodes].astype(int), least[nodes]
    first = np.cumsum(size) - size
    places = size - 2 * fewest + 1
    starts = np.cumsum(places) - places
    node = np.repeat(np.arange(len(nodes)), places)
    left = np.arange(len(node)) + (fewest - starts).take(node)
    at = first.take(node) + left - 1
    return Candidates(nodes, first, at, node, starts, step.take(at + 1, axis=1) != step.take(at, axis=1),
                      1 / (left + REG_LAMBDA), 1 / (size.take(node) - left + REG_LAMBDA), size + REG_LAMBDA)


def _best_splits(c: Candidates, gs, G, unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes that gain by a split, and the feature and column of the best; ``gs`` are the listed gradients."""
    sums, Gn = np.cumsum(gs, axis=1), G[c.nodes]
    GL = sums.take(c.at, axis=1)
    GL -= (np.cumsum(Gn) - Gn).take(c.node)
    GR = Gn.take(c.node) - GL
    GL *= GL
    GL *= c.left
    GR *= GR
    GR *= c.right
    GL += GR
    GL *= c.parted
    # The first feature and the first place with the highest gain.
    highest = np.maximum.reduceat(GL, c.starts, axis=1)
    best = highest.argmax(axis=0)
    most = highest.max(axis=0)
    hits = np.flatnonzero(GL[best.take(c.node), np.arange(len(c.node))] == most.take(c.node))[::-1]
    column = np.zeros(len(best), dtype=int)
    column[c.node[hits]] = c.at[hits]
    found = np.flatnonzero((most - Gn ** 2 / c.whole) * unit[c.nodes] ** 2 > 1e-12)
    return c.nodes[found], best[found], column[found]


def _to_trees(kept, base: np.ndarray, eta: np.ndarray, back: np.ndarray) -> list[Trees]:
    """One node table per fit from the nodes of all fits, which are kept tree by tree and level by level."""
    if not kept:
        kept = [(np.zeros(0, dtype=int),) * 7]
    offsets = np.cumsum([0] + [len(level[0]) for level in kept])
    fit, tree, feature, threshold, left, right, value = (np.concatenate(c) for c in zip(*kept))
    # A node's children stand in the next level.
    left, right = (np.where(c >= 0, c + np.repeat(offsets[1:], np.diff(offsets)), -1) for c in (left, right))
    order = np.argsort(fit, kind="stable")
    bounds = np.searchsorted(fit[order], np.arange(len(base) + 1))
    place = np.empty(len(fit) + 1, dtype=int)
    place[order] = np.arange(len(fit)) - bounds[fit[order]]
    left, right = (np.where(c >= 0, place[c], -1) for c in (left, right))
    found = []
    for f in back:
        own = order[bounds[f]:bounds[f + 1]]
        found.append(Trees(float(base[f]), float(eta[f]), tree[own], feature[own], threshold[own], left[own], right[own],
                           value[own]))
    return found
