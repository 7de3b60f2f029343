"""A character tagger: two LSTMs, one per direction, with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
PAD = 129


def encode_characters(text: str) -> np.ndarray:
    """Character codes: digits are one code, letters three (lower, upper, other)."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _CODES[np.minimum(points, 128)]


_CODES = np.arange(129)
_CODES[48:58], _CODES[65:91], _CODES[97:123] = 48, 65, 97


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class SpanTagger:
    """Scores tags for windows of characters and finds the best tag sequence."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, TAGS), "out_bias": np.zeros(TAGS), "moves": np.zeros((TAGS, TAGS))}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = small(PAD + 1, 4 * hidden)
            self.weights[f"{way}_own"] = small(hidden, 4 * hidden)

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        batch, length = codes.shape
        h, c, n = np.zeros((batch, self.hidden)), np.zeros((batch, self.hidden)), self.hidden
        states, trace = np.zeros((batch, length, n)), []
        inputs, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        for t in range(length):
            z = inputs[codes[:, t]] + h @ own
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, last = c, h
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            bent = np.tanh(c)
            h = gates[:, 2 * n :] * bent
            states[:, t] = h
            trace.append((gates, new, before, last, bent))
        return states, trace

    def _learn(self, codes: np.ndarray, way: str, trace: list, slope: np.ndarray, grads: dict) -> None:
        n, own = self.hidden, self.weights[f"{way}_own"]
        dh, dc = np.zeros_like(slope[:, 0]), np.zeros_like(slope[:, 0])
        d_in, d_own = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
        for t in range(codes.shape[1] - 1, -1, -1):
            gates, new, before, last, bent = trace[t]
            dh = dh + slope[:, t]
            dc = dc + dh * gates[:, 2 * n :] * (1 - bent**2)
            dz = np.concatenate([dc * new, dc * before, dh * bent], axis=1) * gates * (1 - gates)
            dz = np.concatenate([dz, dc * gates[:, :n] * (1 - new**2)], axis=1)
            d_own += last.T @ dz
            np.add.at(d_in, codes[:, t], dz)
            dh, dc = dz @ own.T, dc * gates[:, n : 2 * n]
        grads[f"{way}_in"], grads[f"{way}_own"] = d_in, d_own

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores of each character of each window."""
        ahead, _ = self._read(codes, "ahead")
        back, _ = self._read(codes[:, ::-1], "back")
        return np.concatenate([ahead, back[:, ::-1]], axis=2) @ self.weights["out"] + self.weights["out_bias"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the windows' tags, and its gradients."""
        w = self.weights
        ahead, trace_ahead = self._read(codes, "ahead")
        back, trace_back = self._read(codes[:, ::-1], "back")
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        scores, moves = states @ w["out"] + w["out_bias"], w["moves"]
        batch, length = codes.shape
        before, after = np.zeros_like(scores), np.zeros_like(scores)
        before[:, 0] = scores[:, 0]
        for t in range(1, length):
            before[:, t] = scores[:, t] + _log_sum(before[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            after[:, t] = _log_sum(moves + (scores[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        total = _log_sum(before[:, -1], 1)
        rows, places = np.arange(batch)[:, None], np.arange(length)
        right = scores[rows, places, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        slope = np.exp(before + after - total[:, None, None])
        slope[rows, places, tags] -= 1
        slope /= batch
        pairs = before[:, :-1, :, None] + moves + (scores + after)[:, 1:, None, :] - total[:, None, None, None]
        d_moves = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        grads = {"moves": d_moves / batch, "out_bias": slope.sum((0, 1)), "out": np.einsum("bth,btk->hk", states, slope)}
        d_states = slope @ w["out"].T
        self._learn(codes, "ahead", trace_ahead, d_states[:, :, : self.hidden], grads)
        self._learn(codes[:, ::-1], "back", trace_back, d_states[:, ::-1, self.hidden :], grads)
        return float(total.sum() - right) / batch, grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 48, rate: float = 0.02) -> None:
        """Adam steps over random batches of labelled windows."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            _, grads = self.gradients(codes[rows], tags[rows])
            for k, grad in grads.items():
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.01 * (grad**2 - square[k])
                size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / size

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of each row of scores (Viterbi)."""
        moves, choices = self.weights["moves"], []
        best = scores[:, 0]
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + moves
            choices.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for choice in reversed(choices):
            tags.append(choice[np.arange(len(choice)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
