"""Regression trees for the per-series models.

Feature values are numbered once per training set; trees split between
neighbouring numbers. ``grow`` advances a whole batch of trees level by level,
so all boosting runs or forest trees of one series share each array operation.
These run inside Spark tasks on one series at a time.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# Features with fewer cuts than this are counted together, by their joint value.
FEW_CUTS = 16
# Nodes are searched in blocks of about this many (node, cut) cells, which bounds memory.
CELLS = 1 << 16
# Looking at one sorted row takes about as long as looking at this many (node, cut) cells.
CELLS_PER_ROW = 2


class Bins:
    """Cut points per feature, learned on training rows.

    There is one between any two neighbouring values, or with ``max_bins`` at
    most ``max_bins - 1`` quantiles.
    """

    def __init__(self, X: np.ndarray, max_bins: int | None = None):
        self.edges = []
        for col in X.T:
            distinct = np.unique(col)
            if max_bins is None or distinct.size <= max_bins:
                self.edges.append((distinct[:-1] + distinct[1:]) / 2.0)
            else:
                self.edges.append(np.unique(np.quantile(col, np.linspace(0.0, 1.0, max_bins + 1)[1:-1])))
        self.cuts = np.array([e.size for e in self.edges], dtype=np.int64)
        self.begin = np.cumsum(self.cuts) - self.cuts
        self.feature = np.repeat(np.arange(len(self.edges)), self.cuts)
        self.place = np.arange(self.feature.size) - self.begin[self.feature]

    def transform(self, X: np.ndarray) -> np.ndarray:
        """For each feature and row, how many cut points lie below the value."""
        return np.array([np.searchsorted(e, x, side="left") for e, x in zip(self.edges, X.T)], dtype=np.int64)


class TrainingRows:
    """Binned training rows, laid out to count the left side of every cut of many nodes."""

    def __init__(self, X: np.ndarray, max_bins: int | None = None):
        self.bins = Bins(X, max_bins)
        self.codes = self.bins.transform(X)
        self.order = np.argsort(self.codes, axis=1, kind="stable")
        few = np.flatnonzero(self.bins.cuts < FEW_CUTS)
        self.many = np.flatnonzero(self.bins.cuts >= FEW_CUTS)
        self.few_cuts = np.flatnonzero(np.isin(self.bins.feature, few))
        if self.few_cuts.size:
            joint, pattern = np.unique(self.codes[few].T, axis=0, return_inverse=True)
            self.pattern = pattern.reshape(-1)
            column = np.searchsorted(few, self.bins.feature[self.few_cuts])
            self.goes_left = (joint[:, column] <= self.bins.place[self.few_cuts]).astype(np.float64)

    def left_sides(self, node: np.ndarray, row: np.ndarray, y: np.ndarray, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Row counts and target sums left of every cut (nodes x cuts); the three arrays have one entry per row and node."""
        out = np.empty((2, n_nodes, self.bins.feature.size))
        for f in self.many:
            first, width = self.bins.begin[f], self.bins.cuts[f] + 1
            key = node * width + self.codes[f][row]
            for side, weights in zip(out, (None, y)):
                table = np.bincount(key, weights, n_nodes * width).reshape(n_nodes, width)
                np.cumsum(table[:, :-1], axis=1, dtype=np.float64, out=side[:, first : first + width - 1])
        if self.few_cuts.size:
            out[:, :, self.few_cuts] = self.few_left_sides(node, row, y, n_nodes)
        return out[0], out[1]

    def few_left_sides(self, node: np.ndarray, row: np.ndarray, y: np.ndarray, n_nodes: int) -> list[np.ndarray]:
        """``left_sides`` of the features with few cuts."""
        key, size = node * len(self.goes_left) + self.pattern[row], n_nodes * len(self.goes_left)
        return [np.bincount(key, weights, size).reshape(n_nodes, -1) @ self.goes_left for weights in (None, y)]

    def best_cuts(self, live: np.ndarray, node: np.ndarray, tree: np.ndarray, y: np.ndarray, size: np.ndarray, total: np.ndarray, leaf: np.ndarray, l2: np.ndarray):
        """Gain, cut, left count and left sum of the best cut of every feature (each nodes x features).

        Reads the rows of each node in the order of their values, so the work
        does not depend on the number of cuts. ``live`` numbers the rows of all
        trees, and ``y`` has an entry for each of them; ``tree`` and the last four
        arrays have one entry per node. Trees without nodes are not looked at.
        """
        shape = (size.size, self.bins.cuts.size)
        gain, cut, n_left, s_left = np.full(shape, -np.inf), np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
        n, each = self.codes.shape[1], np.arange(size.size)
        if self.few_cuts.size:
            nl, sl = self.few_left_sides(node, live % n, y[live], size.size)
            g = _gains(nl, sl, size[:, None], total[:, None], leaf[:, None], l2[:, None])
            feature = self.bins.feature[self.few_cuts]
            for f in np.unique(feature):
                columns = np.flatnonzero(feature == f)
                c = g[:, columns].argmax(axis=1)
                k = columns[c]
                gain[:, f], cut[:, f], n_left[:, f], s_left[:, f] = g[each, k], c, nl[each, k], sl[each, k]

        count = size.astype(np.int64)
        start = np.cumsum(count) - count
        nl = (np.arange(live.size) - np.repeat(start, count) + 1).astype(np.float64)
        all_rows, sums, leaves, penalty = (np.repeat(v, count) for v in (size, total, leaf, l2))
        small = (nl < leaves) | (all_rows - nl < leaves)
        left_weight, right_weight = nl + penalty, all_rows - nl + penalty
        # Sixteen-bit numbers are sorted by radix.
        place = np.full(y.size, size.size, np.uint16 if size.size < 1 << 16 else np.int64)
        place[live] = node
        growing = np.unique(tree)
        place, targets = place.reshape(-1, n)[growing], y.reshape(-1, n)[growing]
        for f in self.many:
            by_value = place.take(self.order[f], axis=1).reshape(-1)
            kept = np.flatnonzero(by_value < size.size)
            kept = kept[np.argsort(by_value[kept], kind="stable")]
            code = np.tile(self.codes[f][self.order[f]], len(place))[kept]
            sl = np.cumsum(targets.take(self.order[f], axis=1).reshape(-1)[kept])
            sl -= np.repeat(np.concatenate([[0.0], sl])[start], count)
            right = sums - sl
            with np.errstate(divide="ignore", invalid="ignore"):
                g = sl * sl
                g /= left_weight
                right *= right
                right /= right_weight
                g += right
            np.putmask(g, small, -np.inf)
            np.putmask(g[:-1], code[:-1] == code[1:], -np.inf)
            best = np.maximum.reduceat(g, start)
            equal = np.flatnonzero(g == np.repeat(best, count))
            k = equal[np.searchsorted(equal, start)]
            gain[:, f], cut[:, f], n_left[:, f], s_left[:, f] = best, code[k], nl[k], sl[k]
        return gain, cut, n_left, s_left


def _gains(nl, sl, size, total, leaf, l2) -> np.ndarray:
    """Gain of every cut, before the node's own part is taken off; -inf where a side has too few rows."""
    nr, right = size - nl, total - sl
    few = nl < leaf
    few |= nr < leaf
    with np.errstate(divide="ignore", invalid="ignore"):
        g = sl * sl
        g /= nl + l2
        right *= right
        nr += l2
        right /= nr
        g += right
    np.putmask(g, few, -np.inf)
    return g


@dataclass
class Trees:
    """Flat arrays of a batch of trees; tree ``t`` has its root at node ``t``.

    The right child of a node follows its left child; ``left`` is -1 in leaves.
    ``fitted`` holds each tree's values for the training rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    fitted: np.ndarray

    def predict(self, codes: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Per-tree predictions (trees x rows), optionally read at a smaller ``depth``."""
        n_trees, n = len(self.fitted), codes.shape[1]
        node, row = np.repeat(np.arange(n_trees), n), np.tile(np.arange(n), n_trees)
        moving, steps = np.flatnonzero(self.left[node] >= 0), 0
        while moving.size and (depth is None or steps < depth):
            at = node[moving]
            node[moving] = self.left[at] + (codes[self.feature[at], row[moving]] > self.cut[at])
            moving = moving[self.left[node[moving]] >= 0]
            steps += 1
        return self.value[node].reshape(n_trees, n)


def _sampled(able: np.ndarray, max_features: int, rng: np.random.Generator) -> np.ndarray:
    """``max_features`` random features per node (nodes x features).

    ``able`` tells which features can split a node. One none of whose sampled
    features can looks on until one can.
    """
    order = np.argsort(rng.random(able.shape), axis=1)
    first = np.where(able, order, able.shape[1]).min(axis=1)
    return order <= np.maximum(max_features - 1, first)[:, None]


def _cannot_stay(gain: np.ndarray, tree: np.ndarray, kept: int) -> np.ndarray:
    """Splits that come after ``kept`` others of their tree when the largest gain is always split next.

    ``gain`` is the smallest one on the way from the root to each split: all
    splits with a larger one are made earlier, however the tree goes on.
    """
    order = np.lexsort((-gain, tree))
    g, t = gain[order], tree[order]
    spot = np.arange(g.size)
    new_tree = np.concatenate([[True], t[1:] != t[:-1]])
    new_gain = new_tree | np.concatenate([[True], g[1:] != g[:-1]])
    out = np.empty(g.size, dtype=bool)
    out[order] = np.maximum.accumulate(np.where(new_gain, spot, 0)) - np.maximum.accumulate(np.where(new_tree, spot, 0)) >= kept
    return out


def grow(
    rows: TrainingRows,
    targets: np.ndarray,
    max_depth,
    min_split,
    min_leaf,
    l2=0.0,
    max_leaves: int | None = None,
    max_features: int | None = None,
    rng: np.random.Generator | None = None,
) -> Trees:
    """Grow one tree per row of ``targets``, each by squared error on its own target.

    A node splits when it has at least ``min_split`` rows and a cut leaves
    ``min_leaf`` rows on each side. Depth, split, leaf and ``l2`` may be scalars
    or one value per tree. Node values are ``sum / (count + l2)``; inner nodes
    keep theirs, so a tree can be read at any smaller depth. With ``max_leaves``
    a tree keeps the splits that repeatedly splitting the leaf with the largest
    gain would make.
    """
    n_trees, n = targets.shape
    bins, y, codes = rows.bins, targets.reshape(-1), rows.codes.reshape(-1)
    depth_t, split_t, leaf_t, l2_t = (np.broadcast_to(np.asarray(v, np.float64), n_trees) for v in (max_depth, min_split, min_leaf, l2))
    need_t = np.maximum(split_t, 2 * leaf_t)
    end = np.repeat(np.arange(n_trees), n)
    live, at, row = np.arange(end.size), end.copy(), np.tile(np.arange(n), n_trees)
    ids, tree, size, total = np.arange(n_trees), np.arange(n_trees), np.full(n_trees, float(n)), targets.sum(axis=1)
    feature, cut, left = np.zeros(n_trees, np.int64), np.zeros(n_trees, np.int64), np.full(n_trees, -1)
    gains, value, parent, levels = np.zeros(n_trees), total / (n + l2_t), np.full(n_trees, -1), []
    smallest, tree_of = np.zeros(n_trees), tree
    block = max(1, CELLS // max(1, bins.feature.size))

    level = 0
    while bins.feature.size:
        able = (size >= need_t[tree]) & (depth_t[tree] > level)
        if not able.any():
            break
        if not able.all():
            place = np.where(able, np.cumsum(able) - 1, -1)[at]
            kept = np.flatnonzero(place >= 0)
            live, at = live[kept], place[kept]
        ids, tree, size, total = ids[able], tree[able], size[able], total[able]
        best, gain = np.zeros(ids.size, np.int64), np.zeros(ids.size)
        n_left, s_left = np.zeros(ids.size), np.zeros(ids.size)
        by_row = CELLS_PER_ROW * live.size * rows.many.size < ids.size * bins.feature.size
        if by_row:
            g, c, nl, sl = rows.best_cuts(live, at, tree, y, size, total, leaf_t[tree], l2_t[tree])
            if max_features is not None:
                g[~_sampled(g > -np.inf, max_features, rng)] = -np.inf
            each, f = np.arange(ids.size), g.argmax(axis=1)
            best, gain, n_left, s_left = bins.begin[f] + c[each, f], g[each, f], nl[each, f], sl[each, f]
        for a in range(0, 0 if by_row else ids.size, block):
            some = slice(a, min(a + block, ids.size))
            k = some.stop - a
            mine = slice(None) if k == ids.size else np.flatnonzero((at >= a) & (at < some.stop))
            nl, sl = rows.left_sides(at[mine] - a, row[live[mine]], y[live[mine]], k)
            g = _gains(nl, sl, size[some, None], total[some, None], leaf_t[tree[some], None], l2_t[tree[some], None])
            if max_features is not None:
                usable = np.flatnonzero(bins.cuts)
                able = np.zeros((k, bins.cuts.size), dtype=bool)
                able[:, usable] = np.maximum.reduceat(g, bins.begin[usable], axis=1) > -np.inf
                g[~_sampled(able, max_features, rng)[:, bins.feature]] = -np.inf
            each, c = np.arange(k), g.argmax(axis=1)
            best[some], gain[some], n_left[some], s_left[some] = c, g[each, c], nl[each, c], sl[each, c]
        gain -= total * total / (size + l2_t[tree])
        split = gain > 1e-12 * np.maximum(1.0, np.abs(total))
        if max_leaves is not None:
            above = np.minimum(gain, np.where(parent[ids] >= 0, smallest[parent[ids]], np.inf))
            smallest[ids[split]] = above[split]
            made = np.flatnonzero(smallest > 0)
            late = np.zeros(smallest.size, dtype=bool)
            late[made] = _cannot_stay(smallest[made], tree_of[made], max_leaves - 1) if made.size else False
            split &= ~late[ids]
        m = int(split.sum())
        if not m:
            break
        first = left.size + 2 * np.arange(m)
        f, c = bins.feature[best[split]], bins.place[best[split]]
        feature[ids[split]], cut[ids[split]], left[ids[split]], gains[ids[split]] = f, c, first, gain[split]
        levels.append((left.size, left.size + 2 * m))
        parent = np.concatenate([parent, np.repeat(ids[split], 2)])

        place = at
        if m < split.size:
            place = np.where(split, np.cumsum(split) - 1, -1)[at]
            kept = np.flatnonzero(place >= 0)
            live, place = live[kept], place[kept]
        right = codes.take((f * n)[place] + row[live]) > c[place]
        at = 2 * place + right
        end[live] = left.size + at
        ids, tree = left.size + np.arange(2 * m), np.repeat(tree[split], 2)
        size = np.column_stack([n_left[split], size[split] - n_left[split]]).reshape(-1)
        total = np.column_stack([s_left[split], total[split] - s_left[split]]).reshape(-1)
        feature, cut = (np.concatenate([v, np.zeros(2 * m, np.int64)]) for v in (feature, cut))
        left, gains = np.concatenate([left, np.full(2 * m, -1)]), np.concatenate([gains, np.zeros(2 * m)])
        smallest, tree_of = np.concatenate([smallest, np.zeros(2 * m)]), np.concatenate([tree_of, tree])
        value = np.concatenate([value, total / (size + l2_t[tree])])
        level += 1

    if max_leaves is not None:
        left = _best_first(left, gains, n_trees, max_leaves)
        stands_for = np.arange(left.size)
        for a, b in levels:
            above = parent[a:b]
            stands_for[a:b] = np.where(left[above] >= 0, stands_for[a:b], stands_for[above])
        end = stands_for[end]
    return Trees(feature, cut, left, value, value[end].reshape(n_trees, n))


def _best_first(left: np.ndarray, gains: np.ndarray, n_trees: int, max_leaves: int) -> np.ndarray:
    """``left`` with only the splits made when the leaf with the largest gain is always split next."""
    child, gain, kept = left.tolist(), gains.tolist(), []
    for root in range(n_trees):
        queue = [(-gain[root], root)] if child[root] >= 0 else []
        leaves = 1
        while queue and leaves < max_leaves:
            node = heapq.heappop(queue)[1]
            kept.append(node)
            leaves += 1
            for below in (child[node], child[node] + 1):
                if child[below] >= 0:
                    heapq.heappush(queue, (-gain[below], below))
    out = np.full(left.size, -1)
    out[kept] = left[kept]
    return out
