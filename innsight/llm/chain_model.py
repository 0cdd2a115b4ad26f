"""A linear-chain conditional random field with two labels over blocks with named features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """Score of label 1 against 0 for each feature, and of each step from label to label."""

    weights: dict[str, float]
    steps: list[list[float]]

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of a whole chain, by Viterbi search. Unknown features count nothing."""
        (s00, s01), (s10, s11) = self.steps
        get, best0, best1, came = self.weights.get, 0.0, 0.0, []
        for i, features in enumerate(blocks):
            score = sum(get(f, 0.0) for f in features)
            if i:
                to0, to1 = (best0 + s00, best1 + s10), (best0 + s01, best1 + s11)
                came.append((to0[1] > to0[0], to1[1] > to1[0]))
                best0, best1 = max(to0), max(to1)
            best1 += score
        labels = [int(best1 > best0)] if blocks else []
        for back in reversed(came):
            labels.append(int(back[labels[-1]]))
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_chain(chains: list[tuple[list[list[str]], list[int]]], turns: int = 200, penalty: float = 0.02) -> ChainModel:
    """Fit by likelihood: each turn compares the labels given with those that the model expects."""
    chains = [c for c in chains if c[0]]
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in chains for b in blocks for f in b}))}
    if not chains:
        return ChainModel({}, [[0.0, 0.0], [0.0, 0.0]])
    n, longest = len(chains), max(len(blocks) for blocks, _ in chains)
    x, y, real = np.zeros((n, longest, len(names))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (blocks, labels) in enumerate(chains):
        for t, (features, label) in enumerate(zip(blocks, labels)):
            x[i, t, [names[f] for f in features]], y[i, t], real[i, t] = 1.0, label, True
    both = real[:, 1:] & real[:, :-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, turns + 1):
        steps = theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros((n, longest)), x @ theta[:-4]], axis=2)
        ahead, behind = [score[:, 0]], [np.zeros((n, 2))]
        for t in range(1, longest):
            ahead.append(np.where(real[:, t, None], score[:, t] + _log_sum(ahead[-1][:, :, None] + steps, 1), ahead[-1]))
            u = longest - t
            behind.append(np.where(real[:, u, None], _log_sum(steps + (score[:, u] + behind[-1])[:, None, :], 2), behind[-1]))
        behind.reverse()
        whole = _log_sum(ahead[-1], 1)
        expected = np.exp(np.stack(ahead, 1)[:, :, 1] + np.stack(behind, 1)[:, :, 1] - whole[:, None]) * real
        pairs = sum((np.exp(ahead[t - 1][:, :, None] + steps + (score[:, t] + behind[t])[:, None, :] - whole[:, None, None]) * real[:, t, None, None]).sum(0)
                    for t in range(1, longest)) if longest > 1 else np.zeros((2, 2))
        slope = np.concatenate([np.einsum("nt,ntf->f", (y - expected) * real, x), (seen - pairs).ravel()]) / n - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return ChainModel({f: float(theta[i]) for f, i in names.items()}, theta[-4:].reshape(2, 2).tolist())
