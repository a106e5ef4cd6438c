"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word's input is its own embedding, if the word is
in the vocabulary, and the sum of the embeddings of its character n-grams, so
unseen words still say something. Both directions run through gated recurrent
units; attention weighs the positions and one logit comes out.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def sums_by_row(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A table of n rows, each the sum of those ``rows`` whose number in ``at`` is its own."""
    used, place = np.unique(at, return_inverse=True)
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[used] = np.stack([np.bincount(place, column, len(used)) for column in rows.T], axis=1)
    return out


class GatedNetwork:
    """Parameters are float32 arrays in ``p``; sizes: ``width`` of an embedding, ``hidden`` units a direction."""

    def __init__(self, words: int, grams: int, width: int = 8, hidden: int = 8, seed: int = 1):
        r = np.random.default_rng(seed)
        make = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.p = {
            "words": make(words, width, scale=0.1),
            "grams": make(grams, width, scale=0.1),
            "input": make(2, 2 * width, 3 * hidden, scale=0.4),
            "bias": np.zeros((2, 1, 3 * hidden), np.float32),
            "state": make(2, hidden, 3 * hidden, scale=0.3),
            "attend": make(2 * hidden, hidden, scale=0.3),
            "query": make(hidden, scale=0.3),
            "out": make(2 * hidden, scale=0.3),
            "shift": np.zeros(1, np.float32),
        }

    def word_inputs(self, word_ids: np.ndarray, grams: np.ndarray, gram_starts: np.ndarray) -> np.ndarray:
        """One row a word; ``grams`` holds the n-gram numbers of all words, each word's from its ``gram_starts``. A row of zeros ends them, for positions beyond a text."""
        out = np.zeros((len(word_ids) + 1, self.p["input"].shape[1]), np.float32)
        if len(word_ids):
            width = out.shape[1] // 2
            out[:-1, :width] = self.p["words"][word_ids]
            out[:-1, width:] = np.add.reduceat(self.p["grams"][grams], gram_starts)
        return out

    def logits(self, inputs: np.ndarray, index: np.ndarray, keep: bool = False):
        """A logit for each row of ``index``, a window of row numbers of ``inputs``; the last row of inputs pads.

        Inside, windows lie along the last axis, which keeps numpy's loops long.
        """
        p, h = self.p, self.hidden
        gates = inputs @ p["input"] + p["bias"]
        along = np.ascontiguousarray(index.T)
        length, n = along.shape
        both = np.stack([along, along[::-1]])
        weights = np.ascontiguousarray(p["state"].transpose(0, 2, 1))
        state = np.zeros((2, h, n), np.float32)
        states, steps = np.empty((2, length, h, n), np.float32), []
        for t in range(length):
            g, a = np.stack([gates[0].take(both[0, t], 0).T, gates[1].take(both[1, t], 0).T]), weights @ state
            zr = sigmoid(g[:, : 2 * h] + a[:, : 2 * h])
            z, r = zr[:, :h], zr[:, h:]
            new = np.tanh(g[:, 2 * h :] + r * a[:, 2 * h :])
            if keep:
                steps.append((state, z, r, new, a[:, 2 * h :]))
            state = new + z * (state - new)
            states[:, t] = state
        seen = np.concatenate([states[0], states[1, ::-1]], axis=1)
        score = np.tanh(p["attend"].T @ seen)
        weight = np.exp(np.where(along == len(inputs) - 1, -60, (p["query"] @ score)))
        weight /= weight.sum(0)
        pooled = (seen * weight[:, None]).sum(0)
        logit = p["out"] @ pooled + p["shift"]
        return (logit, (both, steps, seen, score, weight, pooled)) if keep else logit

    def gradients(self, word_ids, grams, gram_starts, index: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy and its gradient for each parameter."""
        p, h = self.p, self.hidden
        inputs = self.word_inputs(word_ids, grams, gram_starts)
        logit, (both, steps, seen, score, weight, pooled) = self.logits(inputs, index, keep=True)
        chance = sigmoid(logit)
        loss = -np.mean(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-9))
        d = ((chance - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled @ d, "shift": d.sum(keepdims=True)}
        d_pooled = p["out"][:, None] * d
        d_weight = (seen * d_pooled).sum(1)
        d_energy = weight * (d_weight - (weight * d_weight).sum(0))
        g["query"] = np.einsum("tn,thn->h", d_energy, score)
        d_score = d_energy[:, None] * p["query"][:, None] * (1 - score**2)
        g["attend"] = (seen @ d_score.transpose(0, 2, 1)).sum(0)
        d_seen = weight[:, None] * d_pooled + p["attend"] @ d_score
        d_states = np.stack([d_seen[:, :h], d_seen[::-1, h:]])
        d_places = np.empty((2, len(steps), 3 * h, index.shape[0]), np.float32)
        g["state"] = np.zeros_like(p["state"])
        back = np.zeros((2, h, index.shape[0]), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            before, z, r, new, a = steps[t]
            back = back + d_states[:, t]
            d_new = back * (1 - z) * (1 - new**2)
            d_z = back * (before - new) * z * (1 - z)
            d_r = d_new * a * r * (1 - r)
            d_places[:, t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_a = np.concatenate([d_z, d_r, d_new * r], axis=1)
            g["state"] += before @ d_a.transpose(0, 2, 1)
            back = back * z + p["state"] @ d_a
        d_gates = np.stack([sums_by_row(both[s].ravel(), d_places[s].transpose(0, 2, 1).reshape(-1, 3 * h), len(inputs)) for s in (0, 1)])
        g["bias"] = d_gates.sum(1, keepdims=True)
        g["input"] = inputs.T @ d_gates
        d_inputs = (d_gates @ p["input"].transpose(0, 2, 1)).sum(0)[:-1]
        width = d_inputs.shape[1] // 2
        per_gram = np.repeat(d_inputs[:, width:], np.diff(np.append(gram_starts, len(grams))), axis=0)
        for name, at, rows in (("words", word_ids, d_inputs[:, :width]), ("grams", grams, per_gram)):
            g[name] = sums_by_row(at, rows, len(p[name]))
        return float(loss), g


class Adam:
    """Gradient steps with running moments."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            m, s = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            self.parameters[k] -= scale * m / (np.sqrt(s) + 1e-7)
