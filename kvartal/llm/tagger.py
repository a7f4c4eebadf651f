"""A character tagger in numpy: bidirectional LSTM, then a linear chain with learnt transitions.

Texts are read in windows of `WINDOW` characters that overlap by half. Each
window is decoded by itself; a character takes its tag from the window in
which it stands farthest from an edge.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE = 96, 48
CLASSES = 100
DEEP = 1 - np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2) / WINDOW


def char_classes(text: str) -> np.ndarray:
    """One small number per character: 0 is padding, printable ASCII has its own, the rest share a few."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where(codes < 32, 1, np.where(codes < 127, codes - 30, 97 + codes % 3))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool):
    """Hidden states (time, batch, size) for inputs already embedded; with `keep`, also what the way back needs."""
    size = u.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    drive, out, past = x @ w + b, np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        z = drive[t] + h @ u
        gates = _sigmoid(z[:, : 3 * size])
        i, f, o, g = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :], np.tanh(z[:, 3 * size :])
        before = (h, c)
        c = f * c + i * g
        tanh_c = np.tanh(c)
        h = o * tanh_c
        out[t] = h
        if keep:
            past.append((*before, i, f, o, g, tanh_c))
    return out, past


def _lstm_back(x: np.ndarray, w: np.ndarray, u: np.ndarray, past: list, slope: np.ndarray):
    size = u.shape[0]
    dz = np.empty((*x.shape[:2], 4 * size), np.float32)
    du, dh, dc = np.zeros_like(u), np.zeros_like(past[0][0]), np.zeros_like(past[0][0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh_c = past[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - tanh_c**2)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    flat = dz.reshape(-1, 4 * size)
    return dz @ w.T, x.reshape(len(flat), -1).T @ flat, du, flat.sum(axis=0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights by name, as plain arrays that travel with a job."""

    def __init__(self, tags: int, embed: int = 12, size: int = 20, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"embed": draw(CLASSES, embed) * 5, "out": draw(2 * size, tags), "out_b": np.zeros(tags, np.float32)}
        self.weights |= {"next": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            bias = np.zeros(4 * size, np.float32)
            bias[size : 2 * size] = 1
            self.weights |= {f"{way}_w": draw(embed, 4 * size), f"{way}_u": draw(size, 4 * size), f"{way}_b": bias}

    def _scores(self, chars: np.ndarray, keep: bool = False):
        p = self.weights
        x = p["embed"][chars.T]
        ahead, past_a = _lstm(x, p["ahead_w"], p["ahead_u"], p["ahead_b"], keep)
        back, past_b = _lstm(x[::-1], p["back_w"], p["back_u"], p["back_b"], keep)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ p["out"] + p["out_b"], x, both, past_a, past_b

    def _slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of whole tag sequences."""
        p, gold = self.weights, tags.T
        scores, x, both, past_a, past_b = self._scores(chars, keep=True)
        steps, batch, n = scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + p["next"], 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(p["next"] + (scores[t + 1] + beta[t + 1])[:, None], 2)
        total = _log_sum(alpha[-1], 1)
        slope = np.exp(alpha + beta - total[:, None])
        pairs = alpha[:-1, :, :, None] + p["next"] + (scores[1:] + beta[1:])[:, :, None] - total[:, None, None]
        follow = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(follow, (gold[:-1], gold[1:]), 1)
        np.subtract.at(slope, (np.arange(steps)[:, None], np.arange(batch), gold), 1)
        slope /= batch
        d = {"next": follow / batch, "out": both.reshape(-1, both.shape[2]).T @ slope.reshape(-1, n), "out_b": slope.sum(axis=(0, 1))}
        hidden = slope @ p["out"].T
        size = both.shape[2] // 2
        dx_a, d["ahead_w"], d["ahead_u"], d["ahead_b"] = _lstm_back(x, p["ahead_w"], p["ahead_u"], past_a, hidden[:, :, :size])
        dx_b, d["back_w"], d["back_u"], d["back_b"] = _lstm_back(x[::-1], p["back_w"], p["back_u"], past_b, hidden[::-1, :, size:])
        d["embed"] = np.zeros_like(p["embed"])
        np.add.at(d["embed"], chars.T, dx_a + dx_b[::-1])
        return d

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Adam over random batches of windows (`chars`, `tags`: one row per window)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(len(chars), size=batch)
            slopes = self._slopes(chars[some], tags[some])
            norm = np.sqrt(sum(float((s**2).sum()) for s in slopes.values()))
            for k, s in slopes.items():
                s = s * min(1.0, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * s
                square[k] = 0.99 * square[k] + 0.01 * s**2
                speed = rate * (1 - 0.9 * step / steps)
                self.weights[k] = self.weights[k] - speed * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores = self._scores(chars)[0]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["next"]
            came[t] = paths.argmax(axis=1)
            best = scores[t] + paths.max(axis=1)
        tags = np.empty(chars.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(len(chars)), tags[:, t]]
        return tags

    def tag(self, texts: list[str], places: list[np.ndarray], most: int = 1024) -> list[np.ndarray]:
        """Tags of every character of each text; windows without any of the text's `places` are all tag 0."""
        owner, begin, windows, tags = [], [], [], []
        for k, (text, at) in enumerate(zip(texts, places, strict=True)):
            chars = char_classes(text)
            padded = np.concatenate([chars, np.zeros(WINDOW, np.int64)])
            starts = np.unique(np.concatenate([at // STRIDE, np.maximum(at // STRIDE - 1, 0)])) * STRIDE
            owner += [k] * len(starts)
            begin += starts.tolist()
            windows += [padded[s : s + WINDOW] for s in starts]
            tags.append(np.zeros(len(padded), np.int64))
        depth = [np.zeros(len(t)) for t in tags]
        for i in range(0, len(windows), most):
            for k, s, found in zip(owner[i : i + most], begin[i : i + most], self.decode(np.stack(windows[i : i + most])), strict=True):
                here = slice(s, s + WINDOW)
                deeper = depth[k][here] < DEEP
                tags[k][here][deeper] = found[deeper]
                depth[k][here][deeper] = DEEP[deeper]
        return [t[: -WINDOW] for t in tags]
