"""Candidate evaluation for the tree-based forecasters.

Each function takes one training set and one scoring set of a single series
and returns the predictions of every candidate. Candidates that differ only in
settings that cannot change the fitted model share one fit: a 100-tree model
is read from the first 100 trees of the 200-tree fit, a shallower forest is the
deeper one read at a smaller depth, and a minimum split size below twice the
minimum leaf size has no effect.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from wardcast.models.trees import TrainingRows, grow

# Bins per feature of histogram boosting; the other models split between any two values.
HISTOGRAM_BINS = 255
FOREST_CHUNK = 25


def _effective_split(min_split: int, min_leaf: int) -> int:
    return max(int(min_split), 2 * int(min_leaf))


def tree_predictions(Xtr, ytr, Xte, candidates: Sequence[dict], seed: int = 42) -> list[np.ndarray]:
    """Regression trees: one fit per distinct (split, leaf), read at each candidate depth."""
    rows = TrainingRows(Xtr)
    scored = rows.bins.transform(Xte)
    groups = defaultdict(list)
    for i, c in enumerate(candidates):
        groups[(_effective_split(c["min_split"], c["min_leaf"]), int(c["min_leaf"]))].append(i)
    out: list = [None] * len(candidates)
    for (split, leaf), idx in groups.items():
        depth = max(int(candidates[i]["max_depth"]) for i in idx)
        model = grow(rows, ytr[None, :], depth, split, leaf)
        for i in idx:
            out[i] = model.predict(scored, depth=int(candidates[i]["max_depth"]))[0]
    return out


def forest_predictions(Xtr, ytr, Xte, candidates: Sequence[dict], seed: int = 42) -> list[np.ndarray]:
    """Forests without bootstrap, square-root feature sampling per node."""
    rows = TrainingRows(Xtr)
    scored = rows.bins.transform(Xte)
    k = max(1, int(np.sqrt(Xtr.shape[1])))
    groups = defaultdict(list)
    for i, c in enumerate(candidates):
        groups[(_effective_split(c["min_split"], c["min_leaf"]), int(c["min_leaf"]))].append(i)
    out: list = [None] * len(candidates)
    for (split, leaf), idx in groups.items():
        n_trees = max(int(candidates[i]["n_trees"]) for i in idx)
        depths = sorted({int(candidates[i]["max_depth"]) for i in idx})
        values = {d: np.zeros((n_trees, len(Xte))) for d in depths}
        for start in range(0, n_trees, FOREST_CHUNK):
            size = min(FOREST_CHUNK, n_trees - start)
            rng = np.random.default_rng([seed, start])
            model = grow(rows, np.tile(ytr, (size, 1)), depths[-1], split, leaf, max_features=k, rng=rng)
            for d in depths:
                values[d][start : start + size] = model.predict(scored, depth=d)
        for i in idx:
            c = candidates[i]
            out[i] = values[int(c["max_depth"])][: int(c["n_trees"])].mean(axis=0)
    return out


def _boosted(rows: TrainingRows, ytr, Xte, runs: Sequence[tuple], stops: Sequence[int], max_leaves: int | None = None):
    """Boosting on squared error from the training mean, shrunk by the learning rate.

    ``runs`` holds (learning rate, depth, split, leaf, l2) per candidate and
    ``stops`` its number of trees. All distinct runs advance together: each
    stage grows the next tree of every run, on that run's own residuals.
    """
    scored = rows.bins.transform(Xte)
    place = {run: k for k, run in enumerate(dict.fromkeys(runs))}
    rate, depth, split, leaf, l2 = np.array(list(place), dtype=np.float64).T
    fit = np.full((len(place), ytr.size), ytr.mean())
    predicted = np.full((len(place), len(Xte)), ytr.mean())
    at = {}
    for stage in range(1, max(stops) + 1):
        trees = grow(rows, ytr - fit, depth, split, leaf, l2, max_leaves)
        fit += rate[:, None] * trees.fitted
        predicted += rate[:, None] * trees.predict(scored)
        if stage in stops:
            at[stage] = predicted.copy()
    return [at[stop][place[run]] for run, stop in zip(runs, stops, strict=True)]


def gbt_predictions(Xtr, ytr, Xte, candidates: Sequence[dict], seed: int = 42) -> list[np.ndarray]:
    """Gradient boosting with exact cut points."""
    runs = [
        (c["learning_rate"], c["max_depth"], _effective_split(c["min_split"], c["min_leaf"]), c["min_leaf"], 0.0)
        for c in candidates
    ]
    return _boosted(TrainingRows(Xtr), ytr, Xte, runs, [int(c["n_trees"]) for c in candidates])


def hist_gbt_predictions(Xtr, ytr, Xte, candidates: Sequence[dict], seed: int = 42) -> list[np.ndarray]:
    """Histogram gradient boosting: 255 bins, a leaf cap and an L2 penalty; depth None has no limit."""
    rows = TrainingRows(Xtr, HISTOGRAM_BINS)
    out: list = [None] * len(candidates)
    for leaves in {int(c.get("max_leaves", 31)) for c in candidates}:
        idx = [i for i, c in enumerate(candidates) if int(c.get("max_leaves", 31)) == leaves]
        runs = []
        for c in (candidates[i] for i in idx):
            depth = np.inf if c.get("max_depth") is None else c["max_depth"]
            runs.append((c["learning_rate"], depth, 2 * c["min_leaf"], c["min_leaf"], c["l2"]))
        found = _boosted(rows, ytr, Xte, runs, [int(candidates[i]["n_iter"]) for i in idx], leaves)
        for i, predicted in zip(idx, found, strict=True):
            out[i] = predicted
    return out


PREDICTORS = {
    "tree": tree_predictions,
    "forest": forest_predictions,
    "gbt": gbt_predictions,
    "hist_gbt": hist_gbt_predictions,
}
