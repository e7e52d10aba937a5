"""A bidirectional LSTM over characters with CRF transitions, in numpy.

Texts are read as classes of characters in windows of equal length.  The two LSTMs give each
character a score for each tag; the CRF adds scores for pairs of neighbouring tags, and the
best sequence of tags as a whole is chosen.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 20
#: Marks that have a class of their own; then digits, lower case, upper case, other letters, space, the rest.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = len(MARKS) + 6


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return TABLE[np.minimum(code, 128)]


TABLE = np.full(129, CLASSES - 1, np.int8)
for _i, _c in enumerate(MARKS):
    TABLE[ord(_c)] = _i
TABLE[48:58], TABLE[97:123], TABLE[65:91], TABLE[128] = (len(MARKS) + k for k in range(4))
TABLE[[9, 10, 11, 12, 13, 32]] = len(MARKS) + 4


def new_model(tags: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    model = {"tag": rng.normal(0, 0.2, (2 * HIDDEN, tags)), "tag_bias": np.zeros(tags), "pair": np.zeros((tags, tags))}
    for way in ("right", "left"):
        model[f"{way}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
        model[f"{way}_own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        model[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # input, forget, output, new
    return model


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def read(model: dict, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one LSTM over ``x`` (steps, windows), and what its gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    out, kept = np.empty((*x.shape, HIDDEN)), []
    into = model[f"{way}_in"] + model[f"{way}_bias"]
    for t in range(len(x)):
        z = into[x[t]] + h @ model[f"{way}_own"]
        gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, 1)
        before, c = c, f * c + i * new
        tanh = np.tanh(c)
        kept.append((i, f, o, new, before, tanh, h))
        h = out[t] = o * tanh
    return out, kept


def read_back(model: dict, way: str, x: np.ndarray, kept: list, on_out: np.ndarray, grad: dict) -> None:
    """Add the gradients of one LSTM, given those of its hidden states."""
    on_h = on_c = np.zeros((x.shape[1], HIDDEN))
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, before, tanh, h = kept[t]
        on_h = on_h + on_out[t]
        on_c = on_c + on_h * o * (1 - tanh ** 2)
        z = np.hstack([on_c * new * i * (1 - i), on_c * before * f * (1 - f), on_h * tanh * o * (1 - o),
                       on_c * i * (1 - new ** 2)])
        np.add.at(grad[f"{way}_in"], x[t], z)
        grad[f"{way}_bias"] += z.sum(0)
        grad[f"{way}_own"] += h.T @ z
        on_h, on_c = z @ model[f"{way}_own"].T, on_c * f


def tag_scores(model: dict, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Scores (steps, windows, tags) of the characters, before transitions."""
    right, kept_right = read(model, "right", x)
    left, kept_left = read(model, "left", x[::-1])
    both = np.concatenate([right, left[::-1]], 2)
    return both @ model["tag"] + model["tag_bias"], (both, kept_right, kept_left)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def gradients(model: dict, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log likelihood of the tag sequences (steps, windows)."""
    scores, (both, kept_right, kept_left) = tag_scores(model, x)
    steps, windows, kinds = scores.shape
    pair = model["pair"]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + pair, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = log_sum(pair + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    whole = log_sum(ahead[-1], 1)
    on_scores = np.exp(ahead + behind - whole[:, None]) - np.eye(kinds)[tags]
    joint = np.exp(ahead[:-1, :, :, None] + pair + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None])
    on_pair = joint.sum((0, 1))
    np.subtract.at(on_pair, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    on_scores /= windows
    grad = {k: np.zeros_like(v) for k, v in model.items()}
    grad["pair"] = on_pair / windows
    grad["tag"] = both.reshape(-1, 2 * HIDDEN).T @ on_scores.reshape(-1, kinds)
    grad["tag_bias"] = on_scores.sum((0, 1))
    on_both = on_scores @ model["tag"].T
    read_back(model, "right", x, kept_right, on_both[:, :, :HIDDEN], grad)
    read_back(model, "left", x[::-1], kept_left, on_both[::-1, :, HIDDEN:], grad)
    return grad


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, epochs: int = 8, batch: int = 32, seed: int = 7) -> dict:
    """Fit a tagger to windows of character classes and their tags, each (windows, steps), by Adam."""
    model, rng = new_model(kinds, seed), np.random.default_rng(seed)
    mean, square, step = dict.fromkeys(model, 0.0), dict.fromkeys(model, 0.0), 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            own = order[i:i + batch]
            grad = gradients(model, windows[own].T, tags[own].T)
            size = np.sqrt(sum((g ** 2).sum() for g in grad.values()))
            step += 1
            for k, g in grad.items():
                g = g * min(1, 5 / size)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                rate = 0.02 * (1 - epoch / epochs)
                model[k] = model[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def decode(model: dict, windows: np.ndarray) -> np.ndarray:
    """The best tag sequence of each window."""
    scores, _ = tag_scores(model, windows.T)
    best, back = scores[0], []
    for t in range(1, len(scores)):
        options = best[:, :, None] + model["pair"]
        back.append(options.argmax(1))
        best = scores[t] + options.max(1)
    tags = [best.argmax(1)]
    for step in reversed(back):
        tags.append(step[np.arange(len(step)), tags[-1]])
    return np.stack(tags[::-1], 1)
