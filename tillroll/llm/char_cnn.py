"""A small convolutional network over characters, in numpy, for yes/no decisions.

One layer of filters over five characters, their greatest and mean activation,
and a logistic output. Scores are calibrated on held-out rows. The threshold is one
half, or lower where that is needed to find the wanted share of their positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FILTERS, WIDTH, CODES = 24, 5, 256


@dataclass
class CharCnn:
    table: np.ndarray  # (WIDTH, CODES, FILTERS): a filter's weight for each character at each place
    bias: np.ndarray
    out: np.ndarray  # weights of greatest and mean activations, and the intercept
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    recall: float = 0.0
    precision: float = 0.0

    def _activate(self, codes: np.ndarray) -> np.ndarray:
        places = codes.shape[1] - WIDTH + 1
        total = np.broadcast_to(self.bias, (len(codes), places, FILTERS)).copy()
        for k in range(WIDTH):
            total += self.table[k][codes[:, k : k + places]]
        return np.maximum(total, 0, out=total)

    def _logit(self, active: np.ndarray) -> np.ndarray:
        return np.hstack([active.max(axis=1), active.mean(axis=1), np.ones((len(active), 1), np.float32)]) @ self.out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of rows of character codes."""
        logits = [self._logit(self._activate(codes[i : i + 1024])) for i in range(0, len(codes), 1024)]
        logits = np.concatenate(logits) if logits else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))


def train(
    codes: np.ndarray, labels: np.ndarray, recall: float, finding: np.ndarray | None = None, epochs: int = 12, seed: int = 0
) -> CharCnn:
    """Fit on four fifths of the findings; calibrate and set the threshold on the rest.

    `finding` numbers what each row shows, so that views of one finding stay on one side; by default each row is its own.
    """
    rng = np.random.default_rng(seed)
    finding = np.arange(len(codes)) if finding is None else finding
    numbers = rng.permutation(finding.max() + 1)
    out = np.isin(finding, numbers[: len(numbers) // 5])
    held, fit = np.flatnonzero(out), np.flatnonzero(~out)
    model = CharCnn(
        rng.normal(0, 0.1, (WIDTH, CODES, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32),
    )
    weights = [model.table, model.bias, model.out]
    first, second, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    balance = np.where(labels, 0.5 / max(labels[fit].mean(), 1e-6), 0.5 / max(1 - labels[fit].mean(), 1e-6))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 128)):
            x, turn = codes[batch], turn + 1
            active = model._activate(x)
            error = 1 / (1 + np.exp(-np.clip(model._logit(active), -30, 30))) - labels[batch]
            error = (error * balance[batch] / len(batch)).astype(np.float32)
            top, places = active.argmax(axis=1), active.shape[1]
            pooled = np.hstack([active.max(axis=1), active.mean(axis=1), np.ones((len(x), 1), np.float32)])
            down = np.broadcast_to(error[:, None, None] * model.out[FILTERS:-1] / places, active.shape).copy()
            rows, filters = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
            down[rows, top, filters] += error[:, None] * model.out[:FILTERS]
            down *= active > 0
            slopes = [np.zeros_like(model.table), down.sum(axis=(0, 1)), pooled.T @ error]
            for k in range(WIDTH):
                seen = x[:, k : k + places].reshape(-1)
                order = np.argsort(seen, kind="stable")
                codes_seen, begins = np.unique(seen[order], return_index=True)
                slopes[0][k][codes_seen] = np.add.reduceat(down.reshape(-1, FILTERS)[order], begins)
            for w, slope, m, v in zip(weights, slopes, first, second):  # Adam
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    _calibrate(model, codes[held], labels[held].astype(bool), recall)
    return model


def _calibrate(model: CharCnn, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
    logits = model._logit(model._activate(codes))
    a, b = 1.0, 0.0
    for _ in range(200):  # logistic regression on the logit, held near its start by a small penalty
        p = 1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30)))
        a -= 0.1 * (np.mean((p - labels) * logits) + 0.01 * (a - 1))
        b -= 0.1 * (np.mean(p - labels) + 0.01 * b)
    model.scale = (float(a), float(b))
    scores = model.scores(codes)
    found = np.sort(scores[labels])
    model.threshold = min(0.5, float(found[int((1 - recall) * len(found))])) if len(found) else 0.5
    chosen = scores >= model.threshold
    model.recall = float(chosen[labels].mean()) if labels.any() else 0.0
    model.precision = float(labels[chosen].mean()) if chosen.any() else 0.0
