"""Small bidirectional recurrent networks in numpy, with their gradients.

Sequences are padded to ``(batch, time, features)``; where ``mask`` is 0 the
state is carried on unchanged. Parameters are plain dictionaries of arrays, so a
trained network is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm_step(x: np.ndarray, state: tuple, p: Parameters) -> tuple[tuple, tuple]:
    """``x`` is already multiplied by the input weights."""
    h, c = state
    n = h.shape[1]
    gates = x + h @ p["U"]
    ifo, g = sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
    i, f, o = ifo[:, :n], ifo[:, n:2 * n], ifo[:, 2 * n:]
    new = f * c + i * g
    return (o * np.tanh(new), new), (h, c, i, f, o, g, new)


def lstm_back(grad: tuple, kept: tuple, p: Parameters) -> tuple[np.ndarray, tuple, np.ndarray]:
    """Gradients of the gates' inputs, of the earlier state and of ``U``."""
    (dh, dc), (h, c, i, f, o, g, new) = grad, kept
    t = np.tanh(new)
    dc = dc + dh * o * (1 - t * t)
    dx = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], axis=1)
    return dx, (dx @ p["U"].T, dc * f), h.T @ dx


def gru_step(x: np.ndarray, state: tuple, p: Parameters) -> tuple[tuple, tuple]:
    (h,) = state
    n = h.shape[1]
    u = h @ p["U"]
    zr = sigmoid(x[:, :2 * n] + u[:, :2 * n])
    z, r = zr[:, :n], zr[:, n:]
    new = np.tanh(x[:, 2 * n:] + r * u[:, 2 * n:])
    return (new + z * (h - new),), (h, z, r, new, u[:, 2 * n:])


def gru_back(grad: tuple, kept: tuple, p: Parameters) -> tuple[np.ndarray, tuple, np.ndarray]:
    (dh,), (h, z, r, new, u) = grad, kept
    dn = dh * (1 - z) * (1 - new * new)
    dz, dr = dh * (h - new) * z * (1 - z), dn * u * r * (1 - r)
    du = np.concatenate([dz, dr, dn * r], axis=1)
    return np.concatenate([dz, dr, dn], axis=1), (dh * z + du @ p["U"].T,), h.T @ du


#: Step, its gradient, gates, and arrays in the state.
CELLS: dict[str, tuple[Callable, Callable, int, int]] = {
    "lstm": (lstm_step, lstm_back, 4, 2), "gru": (gru_step, gru_back, 3, 1)}


class Bidirectional:
    """One cell that reads forwards and one that reads backwards; their outputs stand side by side."""

    def __init__(self, cell: str, inputs: int, hidden: int, rng: np.random.Generator):
        self.cell, self.hidden = cell, hidden
        gates = CELLS[cell][2]
        self.ways = [{"W": (rng.normal(size=(inputs, gates * hidden)) / np.sqrt(inputs)).astype(np.float32),
                      "U": (rng.normal(size=(hidden, gates * hidden)) / np.sqrt(hidden)).astype(np.float32),
                      "b": np.zeros(gates * hidden, np.float32)} for _ in range(2)]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        step, _, _, arrays = CELLS[self.cell]
        size, time, _ = x.shape
        out, kept = np.empty((size, time, 2 * self.hidden), x.dtype), []
        for way, p in enumerate(self.ways):
            state = (np.zeros((size, self.hidden), x.dtype),) * arrays
            mine = out[:, :, way * self.hidden:(way + 1) * self.hidden]
            steps = []
            for t in range(time)[::1 - 2 * way]:
                new, cache = step(x[:, t] @ p["W"] + p["b"], state, p)
                m = mask[:, t, None]
                state = new if m.all() else tuple(m * a + (1 - m) * b for a, b in zip(new, state))
                mine[:, t] = state[0]
                steps.append(cache if keep else None)
            kept.append(steps)
        return out, kept

    def backward(self, x: np.ndarray, mask: np.ndarray, kept: list, grad: np.ndarray) -> list[Parameters]:
        """Gradients of both cells' parameters, from the gradient of the output."""
        _, back, _, arrays = CELLS[self.cell]
        size, time, _ = x.shape
        found = []
        for way, p in enumerate(self.ways):
            total = {k: np.zeros_like(v) for k, v in p.items()}
            ahead = (np.zeros((size, self.hidden), x.dtype),) * arrays
            order = list(range(time)[::1 - 2 * way])
            for t, cache in zip(reversed(order), reversed(kept[way])):
                m = mask[:, t, None]
                ahead = (ahead[0] + grad[:, t, way * self.hidden:(way + 1) * self.hidden], *ahead[1:])
                dx, before, du = back(tuple(m * a for a in ahead), cache, p)
                ahead = tuple(b + (1 - m) * a for a, b in zip(ahead, before))
                total["W"] += x[:, t].T @ dx
                total["U"] += du
                total["b"] += dx.sum(axis=0)
            found.append(total)
        return found


class Adam:
    """Step sizes that follow each parameter's own gradients."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def update(self, pairs: list[tuple[Parameters, Parameters]]) -> None:
        self.steps += 1
        for n, (values, grads) in enumerate(pairs):
            for name, g in grads.items():
                key = (n, name)
                self.mean[key] = 0.9 * self.mean.get(key, 0) + 0.1 * g
                self.square[key] = 0.99 * self.square.get(key, 0) + 0.01 * g * g
                scale = np.sqrt(self.square[key] / (1 - 0.99 ** self.steps)) + 1e-7
                values[name] -= (self.rate * self.mean[key] / (1 - 0.9 ** self.steps) / scale).astype(values[name].dtype)
