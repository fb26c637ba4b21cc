"""A bidirectional gated recurrent network that labels every byte of a text, in numpy.

Texts are read in windows.  One pass runs forwards, one backwards; both states
at a byte give its label probabilities.  Arrays hold features first and windows
last, so that one step serves many windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64


def windows_of(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``codes, inside, owner``: bytes and their mask (place x window), and each window's text."""
    counts = np.array([-(-len(t) // window) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * window, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    codes = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, window).T)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.array([len(t) for t in texts], np.int64)[owner] - at * window
    return codes, np.arange(window)[:, None] < left, owner


@dataclass
class ByteTagger:
    """Weights: ``inputs`` (direction, gates, byte), ``states`` (direction, gates, unit), ``out``, ``bias``."""

    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, labels: int, units: int = 8, seed: int = 5) -> ByteTagger:
        r = np.random.default_rng(seed)
        shapes = (2, 3 * units, 256), (2, 3 * units, units), (labels, 2 * units), (labels, 1)
        return cls(*(r.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.3, 0.3, 0.3, 0.0), shapes, strict=True)))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.out, self.bias]

    def _run(self, way: int, codes: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        # The states after every byte, read forwards (way 0) or backwards (way 1).
        table, recurrent, units = self.inputs[way], self.states[way], self.states.shape[2]
        h = np.zeros((units, codes.shape[1]), table.dtype)
        out = np.empty((len(codes), *h.shape), table.dtype)
        for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
            gates, past = table.take(codes[t], axis=1), recurrent @ h
            # The logistic function by way of the faster hyperbolic tangent.
            zr = np.tanh((gates[: 2 * units] + past[: 2 * units]) * 0.5) * 0.5 + 0.5
            z, r = zr[:units], zr[units:]
            n = np.tanh(gates[2 * units :] + r * past[2 * units :])
            if keep is not None:
                keep.append((t, h, z, r, n, past[2 * units :]))
            h = (n + z * (h - n)) * inside[t]
            out[t] = h
        return out

    def probabilities(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Label probabilities of every byte: place x label x window."""
        states = np.concatenate([self._run(way, codes, inside) for way in (0, 1)], axis=1)
        return _softmax(self.out @ states + self.bias)

    def gradients(self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the bytes and its gradients, by backpropagation through time."""
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._run(way, codes, inside, kept[way]) for way in (0, 1)], axis=1)
        p, total, units = _softmax(self.out @ states + self.bias), inside.sum(), self.states.shape[2]
        columns = np.arange(len(labels))
        loss = -(np.log(np.maximum(p[:, labels, columns], 1e-12)) * inside).sum() / total
        p[:, labels, columns] -= 1
        p *= inside[:, None] / total
        grads = [np.zeros_like(w) for w in self.weights]
        grads[2] += np.einsum("tln,tun->lu", p, states, optimize=True)
        grads[3] += p.sum((0, 2))[:, None]
        into = np.einsum("lu,tln->tun", self.out, p, optimize=True)
        for way in (0, 1):
            recurrent, dh = self.states[way], np.zeros_like(into[0, :units])
            gates = np.empty((len(codes), 3 * units, codes.shape[1]), dh.dtype)
            for t, h, z, r, n, past in reversed(kept[way]):
                dh = (dh + into[t, way * units : (way + 1) * units]) * inside[t]
                dn = dh * (1 - z) * (1 - n * n)
                gates[t] = np.concatenate([dh * (h - n) * z * (1 - z), dn * past * r * (1 - r), dn])
                back = np.concatenate([gates[t, : 2 * units], dn * r])
                grads[1][way] += back @ h.T
                dh = dh * z + recurrent.T @ back
            for g in range(3 * units):
                grads[0][way, g] = np.bincount(codes.ravel(), gates[:, g].ravel(), 256)
        return float(loss), grads

    def fit(
        self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.02
    ) -> ByteTagger:
        """Adam over random batches of windows, with a rate that falls to zero."""
        r = np.random.default_rng(3)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = r.integers(0, codes.shape[1], batch)
            _, grads = self.gradients(codes[:, rows], inside[:, rows], labels[rows])
            now = rate * (1 - (step - 1) / steps)
            for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    return p
