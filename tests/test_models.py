"""Learners: brute-force agreement, planted signals and known ARIMA dynamics."""

import numpy as np

from wardcast.models import trees
from wardcast.models.estimators import forest_predictions, gbt_predictions, hist_gbt_predictions, tree_predictions
from wardcast.models.trees import TrainingRows, grow


def _brute_tree(X, y, depth, min_leaf):
    """Exhaustive CART on exact thresholds (small inputs only)."""
    def build(idx, d):
        node = {"value": y[idx].mean()}
        if d == 0 or idx.size < 2 * min_leaf:
            return node
        best = None
        for f in range(X.shape[1]):
            for t in np.unique(X[idx, f])[:-1]:
                left = idx[X[idx, f] <= t]
                right = idx[X[idx, f] > t]
                if left.size < min_leaf or right.size < min_leaf:
                    continue
                sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[right] - y[right].mean()) ** 2).sum()
                if best is None or sse < best[0] - 1e-12:
                    best = (sse, f, t, left, right)
        parent = ((y[idx] - y[idx].mean()) ** 2).sum()
        if best is None or best[0] >= parent - 1e-12:
            return node
        node.update(f=best[1], t=best[2], l=build(best[3], d - 1), r=build(best[4], d - 1))
        return node

    def predict(node, x):
        while "f" in node:
            node = node["l"] if x[node["f"]] <= node["t"] else node["r"]
        return node["value"]

    root = build(np.arange(len(y)), depth)
    return lambda Z: np.array([predict(root, z) for z in Z])


def test_tree_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    X = rng.integers(0, 6, size=(80, 3)).astype(float)
    y = 2.0 * X[:, 0] - X[:, 1] + (X[:, 2] > 3) * 4 + rng.normal(0, 0.01, 80)
    for depth, leaf in [(1, 1), (2, 5), (3, 2)]:
        ours = tree_predictions(X, y, X, [{"max_depth": depth, "min_split": 2, "min_leaf": leaf}])[0]
        brute = _brute_tree(X, y, depth, leaf)(X)
        np.testing.assert_allclose(ours, brute, rtol=0, atol=1e-9)


def test_boosting_beats_training_mean_on_planted_signal():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(600, 4))
    y = 3 * X[:, 0] + np.where(X[:, 1] > 0, 2.0, -2.0) + rng.normal(0, 0.3, 600)
    Xtr, ytr, Xte, yte = X[:400], y[:400], X[400:], y[400:]
    base = np.mean(np.abs(yte - ytr.mean()))
    gbt = gbt_predictions(Xtr, ytr, Xte, [{"n_trees": 100, "learning_rate": 0.1, "max_depth": 3, "min_split": 2, "min_leaf": 2}])[0]
    hist = hist_gbt_predictions(Xtr, ytr, Xte, [{"n_iter": 100, "learning_rate": 0.1, "max_depth": None, "min_leaf": 20, "l2": 0.0}])[0]
    forest = forest_predictions(Xtr, ytr, Xte, [{"n_trees": 50, "max_depth": 8, "min_split": 2, "min_leaf": 1}])[0]
    for pred in (gbt, hist, forest):
        assert np.all(np.isfinite(pred))
        assert np.mean(np.abs(yte - pred)) < 0.5 * base


def test_forest_stays_within_training_range_and_repeats():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 5))
    y = rng.integers(0, 10, 200).astype(float)
    cand = [{"n_trees": 20, "max_depth": 12, "min_split": 2, "min_leaf": 1}]
    a = forest_predictions(X, y, X * 3, cand)[0]
    b = forest_predictions(X, y, X * 3, cand)[0]
    np.testing.assert_array_equal(a, b)
    assert a.min() >= y.min() and a.max() <= y.max()


def test_shallow_candidates_share_the_deep_forest():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(150, 4))
    y = X[:, 0] + rng.normal(0, 0.1, 150)
    both = forest_predictions(
        X, y, X, [{"n_trees": 30, "max_depth": 3, "min_split": 2, "min_leaf": 2}, {"n_trees": 30, "max_depth": 9, "min_split": 2, "min_leaf": 2}]
    )
    alone = forest_predictions(X, y, X, [{"n_trees": 30, "max_depth": 3, "min_split": 2, "min_leaf": 2}])
    np.testing.assert_allclose(both[0], alone[0])


def _brute_best_first(X, y, max_leaves, min_leaf, l2):
    """Values of a tree grown by always splitting the leaf with the largest gain, found by trying every cut."""
    def best(idx):
        found = (0.0, None, None)
        for f in range(X.shape[1]):
            for t in np.unique(X[idx, f])[:-1]:
                sides = idx[X[idx, f] <= t], idx[X[idx, f] > t]
                if min(s.size for s in sides) >= min_leaf:
                    gain = sum(y[s].sum() ** 2 / (s.size + l2) for s in sides) - y[idx].sum() ** 2 / (idx.size + l2)
                    if gain > found[0] + 1e-9:
                        found = (gain, *sides)
        return found

    leaves = [(np.arange(len(y)), best(np.arange(len(y))))]
    while len(leaves) < max_leaves:
        at = max(range(len(leaves)), key=lambda k: leaves[k][1][0])
        gain, left, right = leaves[at][1]
        if not gain:
            break
        leaves[at : at + 1] = [(left, best(left)), (right, best(right))]
    out = np.zeros(len(y))
    for idx, _ in leaves:
        out[idx] = y[idx].sum() / (idx.size + l2)
    return out


def test_leaf_cap_keeps_the_largest_gains():
    rng = np.random.default_rng(4)
    X = np.column_stack([rng.normal(size=(150, 2)), rng.integers(0, 3, 150)])
    y = np.sin(X[:, 0] * 3) + X[:, 1] * X[:, 2] + rng.normal(0, 0.1, 150)
    rows = TrainingRows(X)
    for leaves, l2 in [(4, 0.0), (9, 1.0), (100, 0.1)]:
        tree = grow(rows, np.stack([y, -2 * y]), np.inf, 2, 5, l2, max_leaves=leaves)
        np.testing.assert_allclose(tree.fitted[0], _brute_best_first(X, y, leaves, 5, l2), atol=1e-9)
        np.testing.assert_allclose(tree.fitted[1], -2 * tree.fitted[0], atol=1e-9)
        np.testing.assert_allclose(tree.predict(rows.codes), tree.fitted)


def _simulate_arima(phi, theta, n, rng):
    e = rng.normal(0, 1, n + 200)
    w = np.zeros(n + 200)
    for t in range(2, n + 200):
        w[t] = phi[0] * w[t - 1] + phi[1] * w[t - 2] + e[t] + theta[0] * e[t - 1] + theta[1] * e[t - 2]
    return 50 + np.cumsum(w[200:]), e[200:]


def test_searching_by_row_and_by_cut_grow_the_same_trees(monkeypatch):
    rng = np.random.default_rng(5)
    X = np.column_stack([rng.normal(size=(300, 2)), rng.integers(0, 40, 300), rng.integers(0, 3, 300), np.ones(300)])
    rows, y = TrainingRows(X), rng.integers(0, 50, (4, 300)).astype(float)
    for features in (None, 2):
        found = []
        for cells_per_row in (0, np.inf):
            monkeypatch.setattr(trees, "CELLS_PER_ROW", cells_per_row)
            found.append(grow(rows, y, 9, [2, 4, 8, 20], [1, 2, 3, 10], max_features=features, rng=np.random.default_rng(1)))
        for name in ("feature", "cut", "left", "value", "fitted"):
            np.testing.assert_array_equal(getattr(found[0], name), getattr(found[1], name))


def test_leaf_cap_stops_growth_without_changing_the_tree(monkeypatch):
    rng = np.random.default_rng(6)
    rows, y = TrainingRows(rng.normal(size=(500, 3))), rng.integers(0, 90, (3, 500)).astype(float)
    capped = grow(rows, y, np.inf, 2, 1, max_leaves=6)
    monkeypatch.setattr(trees, "_cannot_stay", lambda gain, tree, kept: np.zeros(gain.size, dtype=bool))
    whole = grow(rows, y, np.inf, 2, 1, max_leaves=6)
    np.testing.assert_array_equal(capped.fitted, whole.fitted)
    assert capped.left.size < whole.left.size / 4
