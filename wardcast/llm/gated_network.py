"""A small gated recurrent network over class sequences, trained and run in NumPy."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Input table (classes x 3 gates), recurrent weights, output weights and output bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _step(net: Network, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    size = state.shape[1]
    fed, carried = net.inputs[symbols], state @ net.recurrent
    gates = 1 / (1 + np.exp(-(fed[:, : 2 * size] + carried[:, : 2 * size])))
    keep, reset = gates[:, :size], gates[:, size:]
    fresh = np.tanh(fed[:, 2 * size :] + reset * carried[:, 2 * size :])
    return fresh + keep * (state - fresh), keep, reset, fresh, carried[:, 2 * size :]


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def gradients(net: Network, symbols: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[float, Network, np.ndarray]:
    """Mean loss over a window of (steps, lanes), its gradients, and the state after it.

    Errors flow back to the start of the window and not beyond it.
    """
    before, steps = state, []
    for row in symbols:
        steps.append((state, *_step(net, row, state)))
        state = steps[-1][1]
    states = np.stack([s[1] for s in steps])
    scores = log_softmax(states @ net.output + net.bias)
    at = np.ix_(*map(np.arange, targets.shape))
    loss = -float(scores[(*at, targets)].mean())
    error = np.exp(scores)
    error[(*at, targets)] -= 1
    error /= targets.size
    size = before.shape[1]
    slope = Network(*(np.zeros_like(p) for p in net[:2]), np.tensordot(states, error, ([0, 1], [0, 1])), error.sum(axis=(0, 1)))
    down = error @ net.output.T
    later, fed = np.zeros_like(before), np.empty((*symbols.shape, 3 * size), before.dtype)
    for t in range(len(symbols) - 1, -1, -1):
        old, _, keep, reset, fresh, carried = steps[t]
        here = down[t] + later
        into = here * (1 - keep) * (1 - fresh**2)
        gates = np.hstack([here * (old - fresh) * keep * (1 - keep), into * carried * reset * (1 - reset)])
        fed[t] = np.hstack([gates, into])
        back = np.hstack([gates, into * reset])
        slope.recurrent[:] += old.T @ back
        later = here * keep + back @ net.recurrent.T
    order = np.argsort(symbols, axis=None, kind="stable")
    found, first = np.unique(symbols.ravel()[order], return_index=True)
    slope.inputs[found] = np.add.reduceat(fed.reshape(-1, 3 * size)[order], first, axis=0)
    return loss, slope, state


def _descend(net: Network, slope: Network, first: list[np.ndarray], second: list[np.ndarray], turn: int, rate: float) -> None:
    """One step against the gradients, scaled by their running means and squares."""
    for p, g, m, v in zip(net, slope, first, second, strict=True):
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        p -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-6)


def train(stream: np.ndarray, classes: int, size: int = 24, lanes: int = 64, window: int = 32, updates: int = 1200, seed: int = 0) -> Network:
    """Fit to one long sequence, cut into lanes that are read window by window with their state kept."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
    frequency = np.log((np.bincount(stream, minlength=classes) + 0.5) / (len(stream) + 0.5 * classes))
    net = Network(draw(classes, 3 * size), draw(size, 3 * size), draw(size, classes) * 0.1, frequency.astype(np.float32))
    lanes = max(1, min(lanes, len(stream) // (window + 1)))
    length = len(stream) // lanes
    rows = stream[: lanes * length].reshape(lanes, length).T
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    state, at = np.zeros((lanes, size), np.float32), 0
    for turn in range(1, updates + 1):
        if at + 1 >= length:
            break
        if at + window + 1 > length:
            state, at = np.zeros_like(state), 0
        _, slope, state = gradients(net, rows[at : at + window], rows[at + 1 : at + window + 1], state)
        at += window
        rate = 0.01 * min(1.0, 2 * (1 - turn / (updates + 1)))
        _descend(net, slope, first, second, turn, rate)
    return net


def refine(net: Network, stream: np.ndarray, rate: float, lanes: int = 128, window: int = 32) -> Network:
    """Go on training with every step of one long sequence, read once; ``net`` itself is left as it is."""
    net = Network(*(p.copy() for p in net))
    steps = len(stream) - 1
    if steps < 1:
        return net
    # Short sequences get fewer lanes, so that there are enough updates.
    lanes = max(1, min(lanes, steps // (64 * window)))
    length = -(-steps // lanes)
    # Each lane ends with the symbol that the next one starts with; the last lane is filled up with zeros.
    padded = np.concatenate([stream, np.zeros(lanes * length - steps, stream.dtype)])
    rows = padded[np.arange(length + 1)[:, None] + length * np.arange(lanes)]
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    state = np.zeros((lanes, net.recurrent.shape[0]), net.recurrent.dtype)
    for turn, at in enumerate(range(0, length, window), 1):
        end = min(at + window, length)
        _, slope, state = gradients(net, rows[at:end], rows[at + 1 : end + 1], state)
        _descend(net, slope, first, second, turn, rate)
    return net


def sequence_scores(net: Network, sequences: list[np.ndarray], end: int, window: int = 32) -> np.ndarray:
    """Log-probability of each whole sequence followed by ``end``.

    Sequences are laid one after the other into lanes of similar length; a
    lane's state goes from window to window and is cleared where a sequence
    starts.
    """
    if not sequences:
        return np.zeros(0)
    lengths = np.array([len(s) + 1 for s in sequences])
    lanes = int(np.clip(lengths.sum() // lengths.max(), 1, 512))
    load, place = [(0, k) for k in range(lanes)], [[] for _ in range(lanes)]
    for s in np.argsort(-lengths, kind="stable").tolist():
        total, lane = heapq.heappop(load)
        place[lane].append(s)
        heapq.heappush(load, (total + int(lengths[s]), lane))
    steps = max(total for total, _ in load)
    symbols = np.full((steps, lanes), end, dtype=np.int64)
    targets = np.full((steps, lanes), end, dtype=np.int64)
    owner = np.full((steps, lanes), len(sequences), dtype=np.int64)
    starts = np.zeros((steps, lanes), dtype=bool)
    for lane, own in enumerate(place):
        at = 0
        for s in own:
            n = int(lengths[s])
            symbols[at + 1 : at + n, lane] = sequences[s]
            targets[at : at + n - 1, lane] = sequences[s]
            owner[at : at + n, lane] = s
            starts[at, lane] = True
            at += n
    state = np.zeros((lanes, net.recurrent.shape[0]), np.float32)
    total = np.zeros(len(sequences) + 1)
    for at in range(0, steps, window):
        states = []
        for t in range(at, min(at + window, steps)):
            if starts[t].any():
                state = np.where(starts[t][:, None], np.float32(0), state)
            state = _step(net, symbols[t], state)[0]
            states.append(state)
        part = slice(at, at + len(states))
        used = owner[part] < len(sequences)
        logits = np.stack(states)[used] @ net.output + net.bias
        chosen = logits[np.arange(len(logits)), targets[part][used]]
        top = logits.max(axis=1)
        scores = chosen - top - np.log(np.exp(logits - top[:, None]).sum(axis=1))
        total += np.bincount(owner[part][used], weights=scores, minlength=len(total))
    return total[:-1]
