"""Small recurrent networks over byte or character codes, in numpy.

Both networks here read windows of codes in two directions. Arrays keep one column per window, so
that each step over all windows is a few operations on long rows. Weights are float32.
"""

from __future__ import annotations

import numpy as np

Arrays = dict[str, np.ndarray]


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|): between -1 and 1 like tanh, at a seventh of its cost. Works in place."""
    x /= 1 + np.abs(x)
    return x


def slope(y: np.ndarray) -> np.ndarray:
    """The derivative of squash where it gave y."""
    return (1 - np.abs(y)) ** 2


def windows(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A (width, number of windows) array of the codes from each start on."""
    return codes[starts[None, :] + np.arange(width, dtype=starts.dtype)[:, None]]


class Adam:
    """Gradient steps scaled by running moments of each weight."""

    def __init__(self, weights: Arrays, rate: float = 0.01):
        self.weights, self.rate, self.count = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: Arrays) -> None:
        self.count += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        for k, g in gradients.items():
            g = g / max(1.0, norm)
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            first = self.first[k] / (1 - 0.9**self.count)
            second = self.second[k] / (1 - 0.999**self.count)
            self.weights[k] -= (self.rate * first / (np.sqrt(second) + 1e-8)).astype(np.float32)


class GRU:
    """A gated recurrent layer: an update gate, a reset gate and a candidate, in that order."""

    def __init__(self, codes: int, size: int, rng: np.random.Generator):
        self.size = size
        self.weights: Arrays = {
            "input": (rng.normal(size=(3 * size, codes)) * 0.3).astype(np.float32),
            "state": (rng.normal(size=(3 * size, size)) / np.sqrt(size)).astype(np.float32),
        }

    def run(self, codes: np.ndarray) -> np.ndarray:
        """States (steps, size, windows) after each step over ``codes`` (steps, windows)."""
        n, table, state = self.size, self.weights["input"], self.weights["state"]
        out = np.empty((len(codes), n, codes.shape[1]), np.float32)
        h = np.zeros((n, codes.shape[1]), np.float32)
        x, u = np.empty((2, 3 * n, codes.shape[1]), np.float32)
        for t, code in enumerate(codes):
            table.take(code, axis=1, out=x, mode="clip")
            np.matmul(state, h, out=u)
            gates = u[: 2 * n]
            gates += x[: 2 * n]
            squash(gates)
            gates *= 0.5
            gates += 0.5
            candidate = u[2 * n :]
            candidate *= gates[n:]
            candidate += x[2 * n :]
            squash(candidate)
            h = np.subtract(h, candidate, out=out[t])
            h *= gates[:n]
            h += candidate
        return out

    def gradients(self, codes: np.ndarray, states: np.ndarray, errors: np.ndarray) -> Arrays:
        """Backpropagation through time, from the errors of each step's state."""
        n, table, state = self.size, self.weights["input"], self.weights["state"]
        d_table, d_state = np.zeros_like(table), np.zeros_like(state)
        d_h = np.zeros_like(states[0])
        zero = np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            before = states[t - 1] if t else zero
            x, u = table.take(codes[t], axis=1), state @ before
            gates = squash(x[: 2 * n] + u[: 2 * n])
            (z, r), (z_slope, r_slope) = np.split(0.5 + 0.5 * gates, 2), np.split(0.5 * slope(gates), 2)
            c = squash(x[2 * n :] + r * u[2 * n :])
            d_h = d_h + errors[t]
            d_c = d_h * (1 - z) * slope(c)
            d_z = d_h * (before - c) * z_slope
            d_r = d_c * u[2 * n :] * r_slope
            d_x = np.concatenate([d_z, d_r, d_c])
            d_u = np.concatenate([d_z, d_r, d_c * r])
            np.add.at(d_table.T, codes[t], d_x.T)
            d_state += d_u @ before.T
            d_h = d_h * z + state.T @ d_u
        return {"input": d_table, "state": d_state}


class LSTM:
    """A long short-term memory layer: input, forget and output gates and a candidate, in that order."""

    def __init__(self, codes: int, size: int, rng: np.random.Generator):
        self.size = size
        self.weights: Arrays = {
            "input": (rng.normal(size=(4 * size, codes)) * 0.3).astype(np.float32),
            "state": (rng.normal(size=(4 * size, size)) / np.sqrt(size)).astype(np.float32),
        }
        self.weights["input"][size : 2 * size] += 1  # remembers at first

    def run(self, codes: np.ndarray, cells: np.ndarray | None = None) -> np.ndarray:
        """States (steps, size, windows) after each step; ``cells`` takes the memory of each step."""
        n, table, state = self.size, self.weights["input"], self.weights["state"]
        out = np.empty((len(codes), n, codes.shape[1]), np.float32)
        h = np.zeros((n, codes.shape[1]), np.float32)
        c = np.zeros_like(h)
        x = np.empty((4 * n, codes.shape[1]), np.float32)
        for t, code in enumerate(codes):
            table.take(code, axis=1, out=x, mode="clip")
            x += state @ h
            squash(x)
            gates = x[: 3 * n]
            gates *= 0.5
            gates += 0.5
            c = c * gates[n : 2 * n]
            x[3 * n :] *= gates[:n]
            c += x[3 * n :]
            h = np.multiply(squash(c.copy()), gates[2 * n :], out=out[t])
            if cells is not None:
                cells[t] = c
        return out

    def gradients(self, codes: np.ndarray, states: np.ndarray, cells: np.ndarray, errors: np.ndarray) -> Arrays:
        """Backpropagation through time, from the errors of each step's state."""
        n, table, state = self.size, self.weights["input"], self.weights["state"]
        d_table, d_state = np.zeros_like(table), np.zeros_like(state)
        d_h, d_c, zero = np.zeros_like(states[0]), np.zeros_like(states[0]), np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, c = (states[t - 1], cells[t - 1]) if t else (zero, zero)
            x = squash(table.take(codes[t], axis=1) + state @ h)
            (i, f, o), g = np.split(0.5 + 0.5 * x[: 3 * n], 3), x[3 * n :]
            i_slope, f_slope, o_slope = np.split(0.5 * slope(x[: 3 * n]), 3)
            out = squash(cells[t].copy())
            d_h = d_h + errors[t]
            d_c = d_c + d_h * o * slope(out)
            d_x = np.concatenate([d_c * g * i_slope, d_c * c * f_slope, d_h * out * o_slope, d_c * i * slope(g)])
            np.add.at(d_table.T, codes[t], d_x.T)
            d_state += d_x @ h.T
            d_c = d_c * f
            d_h = state.T @ d_x
        return {"input": d_table, "state": d_state}
