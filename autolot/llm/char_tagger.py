"""A small sequence tagger over characters: a bidirectional LSTM under a CRF, in numpy.

Each character is known by its class (digit, small letter, one sign or another). The
LSTM reads a window in both directions and scores every tag at every character; the
CRF adds scores for neighbouring tags, learns from whole sequences, and decodes the
best one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIGNS = " \n@.,+-_%()/:;#=\"'*&$"
CLASSES = 6 + len(SIGNS)


def _class_table() -> np.ndarray:
    """Class of each ASCII character. 0 is kept for places outside the text, 5 for characters beyond ASCII."""
    table = np.full(129, 4, "u1")
    table[128] = 5
    for first, last, name in (("0", "9", 1), ("a", "z", 2), ("A", "Z", 3)):
        table[ord(first):ord(last) + 1] = name
    for name, sign in enumerate(SIGNS, 6):
        table[ord(sign)] = name
    return table


TABLE = _class_table()


def char_classes(text: str) -> np.ndarray:
    """The class of each character."""
    parts = [np.frombuffer(text[i:i + (1 << 20)].encode("utf-32-le", "surrogatepass"), "<u4")
             for i in range(0, len(text), 1 << 20)]
    return np.concatenate([TABLE[np.minimum(p, 128)] for p in parts] or [np.empty(0, "u1")])


@dataclass
class Tagger:
    """Weights: per direction the gates' input by class and by last state, then tag scores."""

    inputs: np.ndarray      # 2 x classes, 4 x hidden
    recurrent: np.ndarray   # 2, hidden, 4 x hidden
    output: np.ndarray      # 2 x hidden + 1, tags
    follows: np.ndarray     # tags, tags
    allowed: np.ndarray     # tags, tags: 0 where a tag may follow another, else very low

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.follows]


def new_tagger(allowed: np.ndarray, hidden: int = 16, seed: int = 7) -> Tagger:
    """Random small weights; ``allowed`` tells which tag may follow which."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype("f4")
    inputs = draw(2 * CLASSES, 4 * hidden)
    inputs[:, hidden:2 * hidden] += 1  # remember at first
    return Tagger(inputs, draw(2, hidden, 4 * hidden), draw(2 * hidden + 1, len(allowed)),
                  np.zeros(allowed.shape, "f4"), np.where(allowed, 0, -50).astype("f4"))


def _read(model: Tagger, windows: np.ndarray, keep: bool = False):
    """States of both directions at each place, (places, 2, windows, hidden), each in its own
    reading order; with ``keep`` also gates and cells for learning."""
    size = model.recurrent.shape[1]
    both = np.stack([windows.T, windows.T[::-1] + np.int64(CLASSES)], 1)
    state = cell = np.zeros((2, len(windows), size), "f4")
    half = np.repeat(np.array([.5, .5, .5, 1], "f4"), size)
    shift = np.repeat(np.array([.5, .5, .5, 0], "f4"), size)
    states, gates, cells = [], [], []
    for now in both:
        gate = np.tanh((model.inputs[now] + state @ model.recurrent) * half) * half + shift
        take, hold, show, new = np.split(gate, 4, axis=2)
        cell = hold * cell + take * new
        state = show * np.tanh(cell)
        states.append(state)
        if keep:
            gates.append(gate)
            cells.append(cell)
    return both, np.stack(states), gates, cells


def _features(states: np.ndarray) -> np.ndarray:
    """Both directions side by side at each place, and a constant."""
    ones = np.ones((*states.shape[:1], states.shape[2], 1), "f4")
    return np.concatenate([states[:, 0], states[::-1, 1], ones], 2)


def decode(model: Tagger, windows: np.ndarray) -> np.ndarray:
    """The best tag sequence of each window of character classes."""
    scores = _features(_read(model, windows)[1]) @ model.output
    follows = model.follows + model.allowed
    best, back = scores[0], []
    for now in scores[1:]:
        paths = best[:, :, None] + follows
        back.append(paths.argmax(1).astype("u1"))
        best = paths.max(1) + now
    tags = [best.argmax(1)]
    for pointers in reversed(back):
        tags.append(pointers[np.arange(len(pointers)), tags[-1]])
    return np.stack(tags[::-1], 1).astype("u1")


def _crf_gradient(model: Tagger, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the loss grows with each tag score and each score of neighbouring tags."""
    length, count, kinds = scores.shape
    weight = np.exp(scores - scores.max(2, keepdims=True))
    follows = np.exp(model.follows + model.allowed)
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    ahead[0] = weight[0] / weight[0].sum(1, keepdims=True)
    for t in range(1, length):
        step = ahead[t - 1] @ follows * weight[t]
        ahead[t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (behind[t + 1] * weight[t + 1]) @ follows.T
        behind[t] = step / step.sum(1, keepdims=True)
    likely = ahead * behind
    likely /= likely.sum(2, keepdims=True)
    pull = behind[1:] * weight[1:]
    norm = np.einsum("tbi,ij,tbj->tb", ahead[:-1], follows, pull, optimize=True)
    pairs = follows * np.einsum("tbi,tbj->ij", ahead[:-1] / norm[:, :, None], pull, optimize=True)
    np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    likely[np.arange(length)[:, None], np.arange(count), tags.T] -= 1
    return likely / count, pairs / count


def _gradients(model: Tagger, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss, in the order of ``Tagger.weights``."""
    size = model.recurrent.shape[1]
    both, states, gates, cells = _read(model, windows, keep=True)
    features = _features(states)
    scores, pairs = _crf_gradient(model, features @ model.output, tags)
    output = np.einsum("tbf,tbk->fk", features, scores, optimize=True)
    wanted = scores @ model.output.T
    wanted = np.stack([wanted[:, :, :size], wanted[::-1, :, size:2 * size]], 1)
    inputs, recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    to_state = to_cell = np.zeros_like(states[0])
    for t in range(len(both) - 1, -1, -1):
        take, hold, show, new = np.split(gates[t], 4, axis=2)
        before = cells[t - 1] if t else np.zeros_like(cells[0])
        shown = np.tanh(cells[t])
        to_state = to_state + wanted[t]
        to_cell = to_cell + to_state * show * (1 - shown ** 2)
        gate = np.concatenate([to_cell * new * take * (1 - take), to_cell * before * hold * (1 - hold),
                               to_state * shown * show * (1 - show), to_cell * take * (1 - new ** 2)], 2)
        chosen = np.eye(2 * CLASSES, dtype="f4")[both[t].ravel()]
        inputs += chosen.T @ gate.reshape(-1, 4 * size)
        if t:
            recurrent += states[t - 1].transpose(0, 2, 1) @ gate
        to_state = gate @ model.recurrent.transpose(0, 2, 1)
        to_cell = to_cell * hold
    return [inputs, recurrent, output, pairs]


def train(model: Tagger, windows: np.ndarray, tags: np.ndarray, steps: int = 900, batch: int = 48,
          rate: float = 0.015, seed: int = 3) -> Tagger:
    """Fit the weights to labelled windows (Adam, with a falling rate)."""
    rng = np.random.default_rng(seed)
    means = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights()]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        for weight, gradient, (first, second) in zip(
                model.weights(), _gradients(model, windows[rows], tags[rows]), means, strict=True):
            gradient = np.clip(gradient, -1, 1)
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            speed = rate * (1 - step / (steps + 1))
            weight -= speed * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return model
