"""A small causal self-attention model, trained and run in numpy.

It predicts the class of each token from the tokens before it in a window. A
prior gives the classes' probabilities after each token alone; attention learns
by what factors all tokens before it change them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Targets scored in each window, and the earlier tokens it sees at least.
STRIDE, CONTEXT = 48, 16
LENGTH = STRIDE + CONTEXT
WIDTH = 16
#: Exponentials of sums up to this size stay finite, so their maximum need not be subtracted first.
_SAFE = 60


def windows(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and first target of every window over sequences of ``count`` tokens."""
    n = -(-count // STRIDE)
    sequence = np.repeat(np.arange(len(count)), n)
    return sequence, (np.arange(len(sequence)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE


def window_places(first: np.ndarray, sequence: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the inputs and targets of windows among all tokens; -1 before and after a sequence."""
    at = start[:, None] + np.arange(-CONTEXT, STRIDE)
    base, size = first[sequence][:, None], (first[sequence + 1] - first[sequence])[:, None]
    target = at[:, CONTEXT:]
    return np.where((at > 0) & (at <= size), base + at - 1, -1), np.where(target < size, base + target, -1)


class AttentionModel:
    """Row ``i`` of ``prior`` holds the probability of every class after token ``i``."""

    def __init__(self, prior: np.ndarray, seed: int = 1) -> None:
        random = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        d = WIDTH
        self.prior = prior.astype(np.float32)
        self.weights = {
            "token": start(len(prior), d, scale=0.5), "place": start(LENGTH, d, scale=0.1),
            "query": start(d, d, scale=d ** -0.5), "key": start(d, d, scale=d ** -0.5), "value": start(d, d, scale=0.5 * d ** -0.5),
            "mix": start(2 * d, 2 * d, scale=(2 * d) ** -0.5), "mix_bias": np.zeros(2 * d, np.float32),
            "out": start(2 * d, prior.shape[1], scale=0.1)}
        # a target sees its window's earlier inputs only: input i is the token before target i
        self.hidden = np.where(np.arange(LENGTH) > np.arange(CONTEXT, LENGTH)[:, None], -1e9, 0).astype(np.float32)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        w, d = self.weights, WIDTH
        x = w["token"].take(inputs, axis=0)
        x += w["place"]
        turned = np.empty((*inputs.shape, 3 * d + 1), np.float32)
        turned[:, :, :-1] = (x.reshape(-1, d) @ np.hstack([w["query"] * np.float32(d ** -0.5), w["key"], w["value"]])).reshape(*inputs.shape, -1)
        turned[:, :, -1] = 1  # sums up the attention together with the values
        query, key, value = turned[:, CONTEXT:, :d], turned[:, :, d:2 * d], turned[:, :, 2 * d:]
        attention = query @ key.transpose(0, 2, 1)
        attention += self.hidden
        longest = np.sqrt(np.einsum("ntd,ntd->nt", query, query).max(initial=0) * np.einsum("ntd,ntd->nt", key, key).max(initial=0))
        if longest > _SAFE:  # no product of a query and a key is greater
            attention -= attention.max(axis=2, keepdims=True)
        np.exp(attention, out=attention)
        seen = attention @ value
        total = seen[:, :, d:]
        both = np.concatenate([x[:, CONTEXT:], seen[:, :, :d] / total], axis=2).reshape(-1, 2 * d)
        mixed = both @ w["mix"]
        mixed += w["mix_bias"]
        mixed /= 1 + np.abs(mixed)
        return x, query, key, value[:, :, :d], attention, total, both, mixed

    def _weighted(self, mixed: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each class's logit, and the product of its exponential and its prior."""
        logits = mixed @ self.weights["out"]
        if np.abs(self.weights["out"]).sum(axis=0).max() > _SAFE:  # no logit is greater: mixed lies between -1 and 1
            logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        odds *= self.prior.take(inputs[:, CONTEXT:].ravel(), axis=0)
        return logits, odds

    def log_factors(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log of every target class's probability over its prior one; 0 where the target is -1."""
        logits, odds = self._weighted(self._forward(inputs)[-1], inputs)
        chosen = logits[np.arange(len(logits)), np.maximum(targets, 0).ravel()]
        total = odds @ np.ones(odds.shape[1], np.float32)
        return np.where(targets >= 0, (chosen - np.log(total)).reshape(targets.shape), 0)

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of all weights; those of ``token`` only for the tokens that occur, which come second."""
        w, d = self.weights, WIDTH
        x, query, key, value, attention, total, both, mixed = self._forward(inputs)
        attention /= total
        error, target = self._weighted(mixed, inputs)[1], targets.ravel()
        at = np.flatnonzero(target >= 0)
        share = np.float32(1 / max(len(at), 1))
        error *= (np.where(target >= 0, share, 0) / (error @ np.ones(error.shape[1], np.float32)))[:, None]
        error[at, target[at]] -= share
        g = {"out": mixed.T @ error}
        back = error @ w["out"].T
        back *= np.square(1 - np.abs(mixed))
        g["mix"], g["mix_bias"] = both.T @ back, back.sum(axis=0)
        back = (back @ w["mix"].T).reshape(len(inputs), -1, 2 * d)
        seen = back[:, :, d:]
        score = seen @ value.transpose(0, 2, 1)
        score -= np.einsum("nts,nts->nt", attention, score)[:, :, None]
        score *= attention
        to_turned = np.zeros((*inputs.shape, 3 * d), np.float32)
        to_turned[:, CONTEXT:, :d] = score @ key
        to_turned[:, :, d:2 * d] = score.transpose(0, 2, 1) @ query
        to_turned[:, :, 2 * d:] = attention.transpose(0, 2, 1) @ seen
        to_turned, scale = to_turned.reshape(-1, 3 * d), np.float32(d ** -0.5)
        g["query"], g["key"], g["value"] = np.hsplit(x.reshape(-1, d).T @ to_turned, 3)
        g["query"] = g["query"] * scale
        to_x = (to_turned @ np.hstack([w["query"] * scale, w["key"], w["value"]]).T).reshape(x.shape)
        to_x[:, CONTEXT:] += back[:, :, :d]
        g["place"] = to_x.sum(axis=0)
        order = np.argsort(inputs, axis=None, kind="stable")
        token = inputs.ravel()[order]
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        g["token"] = np.add.reduceat(to_x.reshape(-1, d)[order], first, axis=0)
        return g, token[first]

    def fit(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> None:
        """Adam steps, one for each batch of windows; a token's vector moves only in steps that show the token."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t, (inputs, targets) in enumerate(batches, 1):
            gradients, tokens = self._gradients(inputs, targets)
            for k, g in gradients.items():
                own = tokens if k == "token" else slice(None)
                m, s = mean[k][own], square[k][own]
                m = m + np.float32(0.1) * (g - m)
                s = s + np.float32(0.01) * (g * g - s)
                mean[k][own], square[k][own] = m, s
                self.weights[k][own] -= np.float32(rate / (1 - 0.9 ** t)) * m / (np.sqrt(s / np.float32(1 - 0.99 ** t)) + np.float32(1e-8))
