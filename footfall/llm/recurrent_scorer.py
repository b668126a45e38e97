"""A bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of feature vectors (windows x steps x features) with a mask of the
steps that hold a word, and gives one logit for each window.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentScorer:
    def __init__(self, features: int, hidden: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {}
        for way in "fb":
            self.weights |= {f"x{way}": draw(features, 3 * hidden), f"h{way}": draw(hidden, 3 * hidden), f"c{way}": np.zeros(3 * hidden, np.float32)}
        self.weights |= {
            "look": draw(2 * hidden, hidden), "look_bias": np.zeros(hidden, np.float32), "query": draw(hidden),
            "out": draw(2 * hidden), "bias": np.full(1, -1, np.float32),
        }

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states of one direction (steps x windows x hidden)."""
        n, steps, _ = x.shape
        size, w = self.hidden, self.weights
        given = (x.reshape(n * steps, -1) @ w[f"x{way}"] + w[f"c{way}"]).reshape(n, steps, -1)
        given = np.ascontiguousarray(given.transpose(1, 0, 2))
        states, h = np.empty((steps, n, size), x.dtype), np.zeros((n, size), x.dtype)
        whole = mask.all()
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            past = h @ w[f"h{way}"]
            gates = _sigmoid(given[t, :, : 2 * size] + past[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[t, :, 2 * size :] + reset * past[:, 2 * size :])
            after = new + update * (h - new)
            if not whole:
                after = np.where(mask[:, t, None], after, h)
            if keep is not None:
                keep.append((t, h, past, update, reset, new))
            states[t] = h = after
        return states

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w = self.weights
        trace = {way: [] if keep is not None else None for way in "fb"}
        states = np.concatenate([self._run(way, x, mask, trace[way]) for way in "fb"], axis=2).transpose(1, 0, 2)
        seen = np.tanh(states @ w["look"] + w["look_bias"])
        weight = np.where(mask, np.exp(np.clip(seen @ w["query"], -30, 30)), 0)
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nth->nh", weight, states)
        if keep is not None:
            keep |= {"trace": trace, "states": states, "seen": seen, "weight": weight, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, error: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Gradients of the summed loss, given its derivative by each logit."""
        w, size = self.weights, self.hidden
        g = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * w["out"]
        by_states = kept["weight"][:, :, None] * by_pooled[:, None, :]
        by_weight = np.einsum("nth,nh->nt", kept["states"], by_pooled)
        by_score = kept["weight"] * (by_weight - (kept["weight"] * by_weight).sum(axis=1, keepdims=True))
        g["query"] = np.einsum("nt,nth->h", by_score, kept["seen"])
        by_seen = by_score[:, :, None] * w["query"] * (1 - kept["seen"] ** 2)
        g["look"] = np.einsum("nti,nth->ih", kept["states"], by_seen)
        g["look_bias"] = by_seen.sum(axis=(0, 1))
        by_states = by_states + by_seen @ w["look"].T
        for k, way in enumerate("fb"):
            carried = np.zeros((len(x), size), np.float32)
            g |= {f"{name}{way}": np.zeros_like(w[f"{name}{way}"]) for name in "xhc"}
            for t, h, past, update, reset, new in reversed(kept["trace"][way]):
                total = carried + by_states[:, t, k * size : (k + 1) * size]
                there = mask[:, t, None]
                real = np.where(there, total, 0)
                by_new = real * (1 - update) * (1 - new**2)
                by_update = real * (h - new) * update * (1 - update)
                by_reset = by_new * past[:, 2 * size :] * reset * (1 - reset)
                by_given = np.concatenate([by_update, by_reset, by_new], axis=1)
                by_past = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                g[f"x{way}"] += x[:, t].T @ by_given
                g[f"c{way}"] += by_given.sum(axis=0)
                g[f"h{way}"] += h.T @ by_past
                carried = np.where(there, real * update, total) + by_past @ w[f"h{way}"].T
        return g

    def fit_step(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray, state: dict, rate: float) -> float:
        """One Adam step on the weighted logistic loss; returns the loss before it."""
        kept: dict = {}
        logit = self.logits(x, mask, kept)
        chance = _sigmoid(logit)
        gradients = self.gradients(x, mask, ((chance - label) * weight / weight.sum()).astype(np.float32), kept)
        state["n"] = n = state.get("n", 0) + 1
        for name, g in gradients.items():
            m, v = state.get(name, (0, 0))
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            state[name] = m, v
            self.weights[name] = (self.weights[name] - rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
        return float((weight * np.logaddexp(0, np.where(label > 0, -logit, logit))).sum() / weight.sum())
