"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are windows of ``WINDOW`` characters.  The LSTM reads a window in both
directions and scores each character's tags; the CRF adds scores for one tag
following another and is trained on whole tag sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
CHARS = 130
EMBEDDED, HIDDEN = 12, 24


def encode(window: str) -> np.ndarray:
    """Character numbers: ASCII as it is, then one for other letters, one for the rest."""
    codes = [ord(c) if c < "\x80" else 128 + c.isalpha() for c in window[:WINDOW]]
    return np.array(codes + [0] * (WINDOW - len(codes)), np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    high = x.max(axis=axis, keepdims=True)
    return (high + np.log(np.exp(x - high).sum(axis=axis, keepdims=True))).squeeze(axis)


def _read(chars: np.ndarray, embed: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray):
    """LSTM states over the columns of ``chars``, and what its gradient needs."""
    inputs = (embed @ w + b)[chars.T]
    h = c = np.zeros((len(chars), HIDDEN), np.float32)
    states, kept = [], []
    for x in inputs:
        before = (h, c)
        gates = x + h @ u
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
        kept.append((*before, i, f, o, g, c))
    return np.stack(states, axis=1), kept


def _read_slopes(chars, embed, w, u, kept, d_states):
    """Gradients of ``_read``'s embedding, weights and bias."""
    d_inputs = np.zeros((CHARS, 4 * HIDDEN), np.float32)
    d_u = np.zeros_like(u)
    d_h = d_c = np.zeros_like(kept[0][0])
    for t in range(len(kept) - 1, -1, -1):
        h0, c0, i, f, o, g, c = kept[t]
        d_h = d_h + d_states[:, t]
        tanh_c = np.tanh(c)
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        d_gates = np.concatenate(
            [d_c * g * i * (1 - i), d_c * c0 * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)],
            axis=1,
        )
        np.add.at(d_inputs, chars[:, t], d_gates)
        d_u += h0.T @ d_gates
        d_h, d_c = d_gates @ u.T, d_c * f
    return d_inputs @ w.T, embed.T @ d_inputs, d_u, d_inputs.sum(axis=0)


@dataclass
class Tagger:
    """Weights: embedding; weights, recurrence and bias for each direction; output; transitions."""

    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, n_tags: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        one_way = [(EMBEDDED, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)]
        shapes = [(CHARS, EMBEDDED), *one_way, *one_way, (2 * HIDDEN, n_tags), (n_tags,), (n_tags, n_tags)]
        return cls([rng.normal(0, 0.2, s).astype(np.float32) for s in shapes])

    def _states(self, chars: np.ndarray):
        embed, *both = self.weights[:7]
        ahead, kept = _read(chars, embed, *both[:3])
        back, kept_back = _read(chars[:, ::-1], embed, *both[3:])
        return np.concatenate([ahead, back[:, ::-1]], axis=2), kept, kept_back

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Scores of the tags of each character."""
        return self._states(chars)[0] @ self.weights[7] + self.weights[8]

    def slopes(self, chars: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        embed, w1, u1, _, w2, u2, _, out, bias, moves = self.weights
        states, kept, kept_back = self._states(chars)
        scores = states @ out + bias
        n, length, k = scores.shape
        ahead, back = [scores[:, 0]], [np.zeros((n, k), np.float32)]
        for t in range(1, length):
            ahead.append(scores[:, t] + _log_sum(ahead[-1][:, :, None] + moves, 1))
            back.append(_log_sum(moves + (scores[:, length - t] + back[-1])[:, None], 2))
        back.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        d_scores = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None])
        d_scores -= np.eye(k, dtype=np.float32)[tags]
        d_moves = np.zeros_like(moves)
        for t in range(1, length):
            pairs = ahead[t - 1][:, :, None] + moves + (scores[:, t] + back[t] - total)[:, None]
            d_moves += np.exp(pairs).sum(axis=0)
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        d_states = d_scores @ out.T
        e1, *one = _read_slopes(chars, embed, w1, u1, kept, d_states[:, :, :HIDDEN])
        e2, *two = _read_slopes(chars[:, ::-1], embed, w2, u2, kept_back, d_states[:, ::-1, HIDDEN:])
        d_out = np.tensordot(states, d_scores, ([0, 1], [0, 1]))
        return [g / n for g in (e1 + e2, *one, *two, d_out, d_scores.sum(axis=(0, 1)), d_moves)]

    def decode(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's best tag sequence, and how far its tags' scores exceed tag 0's."""
        scores, moves = self.scores(chars), self.weights[9]
        best, origin = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            origin.append(paths.argmax(axis=1))
            best = scores[:, t] + paths.max(axis=1)
        tags = [best.argmax(axis=1)]
        for came_from in reversed(origin):
            tags.append(came_from[np.arange(len(best)), tags[-1]])
        path = np.stack(tags[::-1], axis=1)
        return path, np.take_along_axis(scores, path[:, :, None], 2)[:, :, 0] - scores[:, :, 0]


def train(chars: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 500, seed: int = 0) -> Tagger:
    """A tagger for the labelled windows ``chars`` and ``tags`` (one row each)."""
    model = Tagger.fresh(n_tags, seed)
    rng = np.random.default_rng(seed)
    mean = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(chars), 64)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, s, g in zip(model.weights, mean, square, model.slopes(chars[rows], tags[rows])):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return model
