"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Texts are read in windows of ``WINDOW`` characters. Both directions run side by side in one array. Tags are 0 for text outside
spans, and for each kind of span k (from 0) 2k + 1 at its first character and 2k + 2 after it.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
HIDDEN = 16
#: Character classes: padding, printable ASCII, white space, other letters, anything else.
CLASSES = 99


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    printable = (codes > 32) & (codes < 127)
    return np.where(printable, codes - 31, np.where(codes <= 32, 96, np.where(codes < 0x2000, 97, 98))).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    def __init__(self, kinds: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        tags = 2 * kinds + 1
        draw = lambda *shape: rng.normal(0, 0.25, shape)
        self.weights = {"input": draw(2, CLASSES, 4 * HIDDEN), "state": draw(2, HIDDEN, 4 * HIDDEN),
                        "output": draw(2, HIDDEN, tags), "bias": np.zeros(tags), "transitions": np.zeros((tags, tags))}
        # A span's later characters only follow characters of the same span.
        self.possible = np.ones((tags, tags))
        for k in range(kinds):
            self.possible[:, 2 * k + 2] = 0
            self.possible[2 * k + 1:2 * k + 3, 2 * k + 2] = 1

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (time, window, tag) of ``windows`` (window, time), and what the way back needs."""
        w, (n, time) = self.weights, windows.shape
        order = np.stack([windows.T, windows.T[::-1]], axis=1)
        into = np.stack([w["input"][d][order[:, d]] for d in (0, 1)], axis=1)
        h = c = np.zeros((2, n, HIDDEN))
        steps, states = [], np.empty((time, 2, n, HIDDEN))
        for t in range(time):
            z = into[t] + h @ w["state"]
            gates, new = _sigmoid(z[..., :3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN:])
            i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
            before, c = (h, c), f * c + i * new
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            steps.append((*before, i, f, o, new, squashed))
        scores = states[:, 0] @ w["output"][0] + states[::-1, 1] @ w["output"][1] + w["bias"]
        return scores, [order, steps, states]

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The CRF's chance of each tag at each place, and the expected number of each transition."""
        move = np.exp(self.weights["transitions"]) * self.possible
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(local), np.empty_like(local)
        forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            forward[t] = (forward[t - 1] @ move) * local[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        backward[-1] = 1
        for t in range(len(local) - 2, -1, -1):
            backward[t] = (backward[t + 1] * local[t + 1]) @ move.T
            backward[t] /= backward[t].sum(axis=1, keepdims=True)
        tags = forward * backward
        tags /= tags.sum(axis=2, keepdims=True)
        after = backward[1:] * local[1:]
        total = ((forward[:-1] @ move) * after).sum(axis=2, keepdims=True)
        pairs = np.einsum("tni,tnj->ij", forward[:-1] / total, after) * move
        return tags, pairs

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 350, batch: int = 48, rate: float = 0.02,
              seed: int = 0) -> None:
        """Fit to ``windows`` and their ``tags`` (both window, time) by Adam on the CRF's log-likelihood."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for name, g in self._gradient(windows[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[name] += size * first[name] / (1 - 0.9 ** step) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)

    def _gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-likelihood of a window."""
        w, (n, time) = self.weights, windows.shape
        scores, (order, steps, states) = self._run(windows)
        chances, pairs = self._chances(scores)
        out = -chances
        np.put_along_axis(out, tags.T[..., None], np.take_along_axis(out, tags.T[..., None], 2) + 1, 2)
        out /= n
        seen = np.zeros_like(pairs)
        np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        g = {"transitions": (seen - pairs) / n, "bias": out.sum(axis=(0, 1)),
             "output": np.stack([np.einsum("tnh,tnk->hk", states[:, 0], out),
                                 np.einsum("tnh,tnk->hk", states[::-1, 1], out)]),
             "input": np.zeros_like(w["input"]), "state": np.zeros_like(w["state"])}
        into = np.stack([out @ w["output"][0].T, out[::-1] @ w["output"][1].T], axis=1)
        dh, dc = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        back, moved = np.swapaxes(w["state"], 1, 2), np.empty((time, 2, n, 4 * HIDDEN))
        for t in range(time - 1, -1, -1):
            h, c, i, f, o, new, squashed = steps[t]
            dh = dh + into[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = moved[t] = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f),
                                            dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=2)
            g["state"] += np.swapaxes(h, 1, 2) @ dz
            dh, dc = dz @ back, dc * f
        for d in (0, 1):
            same = np.argsort(order[:, d].ravel(), kind="stable")
            ids, first = np.unique(order[:, d].ravel()[same], return_index=True)
            g["input"][d, ids] = np.add.reduceat(moved[:, d].reshape(-1, 4 * HIDDEN)[same], first)
        return g

    def decode(self, windows: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
        """The spans on each window's best path, as (kind, start, end, mean chance of its tags)."""
        scores, _ = self._run(windows)
        chances, _ = self._chances(scores)
        with np.errstate(divide="ignore"):
            move = self.weights["transitions"] + np.log(self.possible)
        value, origin = scores[0], []
        for t in range(1, len(scores)):
            options = value[:, :, None] + move
            origin.append(options.argmax(axis=1))
            value = options.max(axis=1) + scores[t]
        path = np.empty(windows.shape, np.int64)
        path[:, -1] = value.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[:, t - 1] = origin[t - 1][np.arange(len(path)), path[:, t]]
        return [self._spans(p, chances[:, i]) for i, p in enumerate(path)]

    @staticmethod
    def _spans(path: np.ndarray, chances: np.ndarray) -> list[tuple[int, int, int, float]]:
        found = []
        for start in np.flatnonzero(path % 2 == 1):
            kind, end = (path[start] - 1) // 2, start + 1
            while end < len(path) and path[end] == 2 * kind + 2:
                end += 1
            found.append((int(kind), int(start), int(end), float(chances[np.arange(start, end), path[start:end]].mean())))
        return found
