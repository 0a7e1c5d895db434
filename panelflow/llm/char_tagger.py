"""Character tagger: a bidirectional LSTM whose tags follow the transitions of a conditional random field.

Plain numpy, trained from labelled spans. Characters enter as a few classes, so names and numbers
never seen before look familiar.
"""

from __future__ import annotations

import numpy as np

#: Characters of a window, and from one window to the next.
WINDOW, STEP = 64, 32
#: State size of each direction.
HIDDEN = 16

_SINGLE = "@.-+() \n:/_%=\"',;[]<>#"
CLASSES = len(_SINGLE) + 6
_CLASS = np.full(256, 5, np.uint8)  # 0: outside the text, 1: digit, 2: lower, 3: upper, 4: beyond ASCII, 5: other
_CLASS[0x30:0x3A], _CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x80:] = 1, 2, 3, 4
for _k, _c in enumerate(_SINGLE):
    _CLASS[ord(_c)] = 6 + _k


def classes(text: str) -> np.ndarray:
    """Class of every code point."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 255)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


class CharTagger:
    """Tags 0 (none) to n_tags - 1 for every character of windows."""

    def __init__(self, n_tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"out": make(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32),
                        "move": np.zeros((n_tags, n_tags), np.float32)}
        for side in "fb":
            self.weights |= {f"x{side}": make(CLASSES, 4 * HIDDEN), f"h{side}": make(HIDDEN, 4 * HIDDEN)}

    def _run(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States of one direction over windows x (n, time)."""
        n, steps = x.shape
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        out = np.empty((steps, n, HIDDEN), np.float32)
        for t in range(steps) if side == "f" else reversed(range(steps)):
            gates = self.weights[f"x{side}"][x[:, t]] + h @ self.weights[f"h{side}"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            g, before, h_before = np.tanh(gates[:, 3 * HIDDEN :]), c, h
            c = f * before + i * g
            squashed = np.tanh(c)
            h = out[t] = o * squashed
            if keep is not None:
                keep.append((t, i, f, o, g, before, h_before, squashed))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at every place: (time, n, tags)."""
        both = np.concatenate([self._run(x, "f"), self._run(x, "b")], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def _gradients(self, x: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log-likelihood of the gold tags, per window."""
        w, kept = self.weights, {"f": [], "b": []}
        both = np.concatenate([self._run(x, side, kept[side]) for side in "fb"], 2)
        score = both @ w["out"] + w["bias"]
        steps, n, tags = score.shape
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + w["move"], 1)
        for t in reversed(range(steps - 1)):
            back[t] = _log_sum(w["move"] + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        want = np.eye(tags, dtype=np.float32)[gold.T]
        d = (want - np.exp(ahead + back - total[None, :, None])) / n
        pair = np.exp(ahead[:-1, :, :, None] + w["move"] + (score[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        grads = {"move": (np.einsum("tni,tnj->ij", want[:-1], want[1:]) - pair.sum((0, 1))) / n,
                 "out": np.einsum("tnh,tnk->hk", both, d), "bias": d.sum((0, 1))}
        d_both = d @ w["out"].T
        for side, d_out in zip("fb", np.split(d_both, 2, 2), strict=True):
            dx, dh_w = np.zeros_like(w[f"x{side}"]), np.zeros_like(w[f"h{side}"])
            dh, dc = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
            for t, i, f, o, g, before, h_before, squashed in reversed(kept[side]):
                dh = dh + d_out[t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
                dx += np.eye(CLASSES, dtype=np.float32)[x[:, t]].T @ gates
                dh_w += h_before.T @ gates
                dh, dc = gates @ w[f"h{side}"].T, dc * f
            grads[f"x{side}"], grads[f"h{side}"] = dx, dh_w
        return grads

    def fit(self, x: np.ndarray, gold: np.ndarray, steps: int = 350, batch: int = 96, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(x[pick], gold[pick]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] += slow * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def best_path(self, score: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely tags of one stretch, given the scores (time, tags)."""
        best, came = score[0].astype(float), np.zeros(score.shape, np.int64)
        move = self.weights["move"]
        for t in range(1, len(score)):
            options = best[:, None] + move
            came[t] = options.argmax(0)
            best = options.max(0) + score[t]
        tags = np.empty(len(score), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(score) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags


def tag_stretches(tagger: CharTagger, stretches: list[np.ndarray]) -> list[np.ndarray]:
    """Tags of character stretches of any length.

    Each is covered by overlapping windows. Where windows overlap, scores count by how far they are
    from their window's edge; one path is then found over the whole stretch.
    """
    sums = [np.zeros((len(s), len(tagger.weights["bias"]))) for s in stretches]
    totals = [np.zeros((len(s), 1)) for s in stretches]
    places = [(k, at) for k, s in enumerate(stretches) for at in range(0, max(1, len(s) - STEP), STEP)]
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None]
    for low in range(0, len(places), 2048):
        some = places[low : low + 2048]
        x = np.zeros((len(some), WINDOW), np.uint8)
        for row, (k, at) in zip(x, some, strict=True):
            part = stretches[k][at : at + WINDOW]
            row[: len(part)] = part
        for (k, at), score in zip(some, tagger.emissions(x).transpose(1, 0, 2), strict=True):
            n = min(WINDOW, len(stretches[k]) - at)
            sums[k][at : at + n] += score[:n] * trust[:n]
            totals[k][at : at + n] += trust[:n]
    return [tagger.best_path(total / weight) for total, weight in zip(sums, totals, strict=True)]
