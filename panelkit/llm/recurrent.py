"""A small bidirectional LSTM in NumPy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
EPOCHS = 12
AT_ONCE = 32  # sequences for each training step
RATE = 0.01
PADDED = 50_000  # elements, with padding, that are labelled together; a longer sequence goes alone


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(z, u):
    """Hidden states over time of inputs ``z`` (steps, sequences, 4 gates), and what the way back needs."""
    n = u.shape[0]
    h, c, states = np.zeros((z.shape[1], n)), np.zeros((z.shape[1], n)), []
    for step in z:
        gates = step + h @ u
        keep, take, show = (_sigmoid(gates[:, k * n:(k + 1) * n]) for k in range(3))
        new = np.tanh(gates[:, 3 * n:])
        before, h_before = c, h
        c = keep * c + take * new
        shown = np.tanh(c)
        h = show * shown
        states.append((keep, take, show, new, before, shown, h_before, h))
    return np.stack([s[-1] for s in states]), states


def _run_back(dh, states, u):
    """Gradients of the inputs and of ``u``, from those of the hidden states."""
    dz, du = [], np.zeros_like(u)
    h_next, c_next = 0.0, 0.0
    for at in range(len(states) - 1, -1, -1):
        keep, take, show, new, before, shown, h_before, _ = states[at]
        d = dh[at] + h_next
        dc = c_next + d * show * (1 - shown ** 2)
        gates = np.hstack([dc * before * keep * (1 - keep), dc * new * take * (1 - take), d * shown * show * (1 - show), dc * take * (1 - new ** 2)])
        du += h_before.T @ gates
        h_next, c_next = gates @ u.T, dc * keep
        dz.append(gates)
    return np.stack(dz[::-1]), du


def _places(lengths):
    """Sequence, step and step from the end of each element."""
    lengths = np.asarray(lengths)
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return sequence, step, lengths[sequence] - 1 - step


def _forward(model, x, lengths):
    """Sequences start at step 0 in both directions, so that the padding behind them has no effect."""
    sequence, step, from_end = _places(lengths)
    total, passes = model["bias"][0], []
    for side, at in (("first", step), ("last", from_end)):
        z = np.zeros((max(lengths), len(lengths), 4 * HIDDEN))
        z[at, sequence] = x @ model[f"{side}_in"] + model[f"{side}_bias"]
        hidden, states = _run(z, model[f"{side}_state"])
        total = total + hidden[at, sequence] @ model[f"{side}_out"]
        passes.append((side, at, hidden, states))
    return _sigmoid(total), sequence, passes


def label(model: dict, x: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Probability of label 1 for each element; ``x`` holds the elements of all sequences one after the other."""
    out, ends = np.zeros(len(x)), np.cumsum(lengths)
    order = [i for i in np.argsort(lengths, kind="stable") if lengths[i]]
    while order:
        longest = lengths[order[-1]]
        group = order[-max(1, PADDED // longest):]
        del order[-len(group):]
        rows = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in group])
        out[rows] = _forward(model, x[rows], [lengths[i] for i in group])[0]
    return out


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], seed: int = 42) -> dict:
    """Train on (elements, labels) pairs by backpropagation through time, with Adam on the log loss."""
    rng = np.random.default_rng(seed)
    size = sequences[0][0].shape[1]
    model = {"bias": np.zeros(1)}
    for side in ("first", "last"):
        model |= {f"{side}_in": rng.normal(0, size ** -0.5, (size, 4 * HIDDEN)), f"{side}_state": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN)),
                  f"{side}_bias": np.repeat([1.0, 0, 0, 0], HIDDEN), f"{side}_out": rng.normal(0, HIDDEN ** -0.5, HIDDEN)}
    mean, square, turn = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(sequences))
        for start in range(0, len(order), AT_ONCE):
            group = [sequences[i] for i in order[start:start + AT_ONCE]]
            x, y = np.vstack([s[0] for s in group]), np.concatenate([s[1] for s in group])
            p, sequence, passes = _forward(model, x, [len(s[1]) for s in group])
            error = (p - y) / len(y)
            slope = {"bias": np.array([error.sum()])}
            for side, at, hidden, states in passes:
                dh = np.zeros_like(hidden)
                dh[at, sequence] = error[:, None] * model[f"{side}_out"]
                dz, du = _run_back(dh, states, model[f"{side}_state"])
                dz = dz[at, sequence]
                slope |= {f"{side}_out": error @ hidden[at, sequence], f"{side}_in": x.T @ dz, f"{side}_bias": dz.sum(0), f"{side}_state": du}
            turn += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model[k] -= rate * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.999 ** turn)) + 1e-8)
    return model
