"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy.

The network reads windows of characters in both directions and scores a tag
for each; learned transitions between tags decide the best sequence.
"""

from __future__ import annotations

import numpy as np

#: Tag 0 is outside; kind k has 1 + 2k for a span's first character, 2 + 2k inside.
_SYMBOLS = "\0a0A \t\n" + "@.:-_+()/%#=,;'\"[]<>*$&|!?"
_CODE = np.ones(128, np.int64)
for _i in range(128):
    _c = chr(_i)
    _CODE[_i] = (_SYMBOLS.index(_c) if _c in _SYMBOLS else 2 if _c.isdigit() else 3 if _c.isupper() else 1)
N_SYMBOLS = len(_SYMBOLS)


def codes(text: str) -> np.ndarray:
    """Characters as symbols: letters, digits and capitals are one each."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, _CODE[np.minimum(points, 127)], 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class CharTagger:
    """All arrays with a leading 2 hold the forward and the backward reader."""

    def __init__(self, n_kinds: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.n_tags = hidden, 1 + 2 * n_kinds
        self.w = {
            "symbol": rng.normal(0, 0.3, (2, N_SYMBOLS, 4 * hidden)),
            "state": rng.normal(0, 1 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "tag": rng.normal(0, 0.1, (2, hidden, self.n_tags)),
            "bias": np.zeros(self.n_tags),
            "move": rng.normal(0, 0.1, (self.n_tags, self.n_tags)),
        }
        self.w["symbol"][:, :, hidden:2 * hidden] += 1.0  # remember by default

    def _read(self, x: np.ndarray, keep: bool = False):
        """Tag scores (batch, time, tag) of symbol windows (batch, time)."""
        n, steps = x.shape
        both = np.stack([x, x[:, ::-1]])
        h, c, size = np.zeros((2, n, self.hidden)), np.zeros((2, n, self.hidden)), self.hidden
        outs, past = np.empty((steps, 2, n, size)), []
        for t in range(steps):
            z = h @ self.w["state"]
            z += np.stack([self.w["symbol"][k][both[k, :, t]] for k in (0, 1)])
            i, f, o = (_sigmoid(z[..., k * size:(k + 1) * size]) for k in (0, 1, 2))
            g = np.tanh(z[..., 3 * size:])
            new = f * c + i * g
            up = np.tanh(new)
            if keep:
                past.append((h, c, i, f, o, g, up))
            h, c = o * up, new
            outs[t] = h
        scores = self.w["bias"] + np.einsum("tnh,hk->ntk", outs[:, 0], self.w["tag"][0]) \
            + np.einsum("tnh,hk->ntk", outs[::-1, 1], self.w["tag"][1])
        return (scores, outs, past, both) if keep else scores

    def _loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tag windows and its gradient."""
        scores, outs, past, both = self._read(x, keep=True)
        n, steps, _ = scores.shape
        move, rows = self.w["move"], np.arange(n)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            behind[:, t] = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        gold = np.zeros(n)
        d_move = np.zeros_like(move)
        for t in range(steps):
            gold += scores[rows, t, y[:, t]]
            if t:
                gold += move[y[:, t - 1], y[:, t]]
                both_tags = (ahead[:, t - 1, :, None] + move + (scores[:, t] + behind[:, t])[:, None, :]
                             - total[:, None, None])
                d_move += np.exp(both_tags).sum(0)
                np.add.at(d_move, (y[:, t - 1], y[:, t]), -1.0)
            d_scores[rows, t, y[:, t]] -= 1.0

        grad = {k: np.zeros_like(v) for k, v in self.w.items()}
        grad["move"], grad["bias"] = d_move, d_scores.sum((0, 1))
        d_out = np.empty_like(outs)
        for k, order in ((0, slice(None)), (1, slice(None, None, -1))):
            own = d_scores.transpose(1, 0, 2)[order]
            grad["tag"][k] = np.einsum("tnh,tnk->hk", outs[:, k], own)
            d_out[:, k] = own @ self.w["tag"][k].T
        dh, dc = np.zeros_like(outs[0]), np.zeros_like(outs[0])
        for t in range(steps - 1, -1, -1):
            h, c, i, f, o, g, up = past[t]
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - up * up)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                 dh * up * o * (1 - o), dc * i * (1 - g * g)], axis=-1)
            grad["state"] += h.transpose(0, 2, 1) @ dz
            for k in (0, 1):
                np.add.at(grad["symbol"][k], both[k, :, t], dz[k])
            dh, dc = dz @ self.w["state"].transpose(0, 2, 1), dc * f
        return float((total - gold).mean()), {k: v / n for k, v in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 4, batch: int = 64,
            rate: float = 0.03, seed: int = 0) -> list[float]:
        """Train with Adam on symbol and tag windows; returns the losses."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        losses, step = [], 0
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                loss, grad = self._loss(x[order[at:at + batch]], y[order[at:at + batch]])
                size = np.sqrt(sum((g * g).sum() for g in grad.values()))
                step += 1
                now = rate * (1 - 0.95 * step / steps)
                for k, g in grad.items():
                    g = g * min(1.0, 5.0 / (size + 1e-9))
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.w[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                losses.append(loss)
        return losses

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self._read(x)
        n, steps, _ = scores.shape
        best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, steps):
            paths = best[:, :, None] + self.w["move"]
            came[:, t] = paths.argmax(1)
            best = paths.max(1) + scores[:, t]
        tags = np.empty((n, steps), np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(n), t, tags[:, t]]
        return tags
