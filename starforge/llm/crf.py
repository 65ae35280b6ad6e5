"""Linear-chain conditional random fields over many sequences at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def forward_backward(
    scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray, arriving: np.ndarray | None = None, leaving: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each item, and the expected number of each transition.

    `scores` has a row of label scores for each item, `firsts` the position of each sequence's first item, the end
    included. All sequences advance together, the longest first. A sequence that is a part of a longer one has the weights
    that the part before it hands to its first item in `arriving`, and those of the part behind for its last in `leaving`.
    """
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    starts, active = firsts[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    emission = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    step = np.exp(transitions)
    if arriving is not None:
        emission[firsts[:-1][sizes > 0]] *= arriving[sizes > 0]
    before = np.empty_like(emission)
    expected = np.zeros_like(step)
    for t, n in enumerate(active.tolist()):
        state = emission[starts[:n] + t] if not t else (state[:n] @ step) * emission[starts[:n] + t]
        state /= state.sum(axis=1, keepdims=True)
        before[starts[:n] + t] = state
    marginals = before.copy()
    after = np.ones((len(order), scores.shape[1]))
    if leaving is not None:
        after = leaving[order]
        last = firsts[1:][sizes > 0] - 1
        both = before[last] * leaving[sizes > 0]
        marginals[last] = both / both.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        later = emission[starts[:n] + t + 1] * after[:n]
        now = before[starts[:n] + t]
        backward = later @ step.T
        total = (now * backward).sum(axis=1, keepdims=True)
        expected += step * (now.T @ (later / total))
        backward /= backward.sum(axis=1, keepdims=True)
        after[:n] = backward
        both = now * backward
        marginals[starts[:n] + t] = both / both.sum(axis=1, keepdims=True)
    return marginals, expected


def label_probabilities(scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray, span: int = 2048) -> np.ndarray:
    """Label probabilities of each item, as `forward_backward` gives them.

    Sequences longer than `span` are cut, and their parts advance together. What a part makes of any weights that reach it is
    a small matrix, so the weights at the cuts are known before the parts are labelled, and the cuts change nothing.
    """
    sizes = np.diff(firsts)
    parts = np.maximum(-(-sizes // span), 1)
    if sizes.max(initial=0) <= span:
        return forward_backward(scores, firsts, transitions)[0]
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = np.append(np.repeat(firsts[:-1], parts) + place * span, firsts[-1])
    step, kinds = np.exp(transitions), scores.shape[1]
    arriving, leaving = np.ones((2, len(place), kinds))

    long = np.flatnonzero(np.repeat(parts, parts) > 1)
    lengths = np.diff(cuts)[long]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = cuts[:-1][long][order], lengths[order]
    passed = np.broadcast_to(np.eye(kinds), (len(long), kinds, kinds)).copy()
    for t in range(lengths[0]):
        n = np.searchsorted(-lengths, -t, "left")
        items = scores[starts[:n] + t]
        state = passed[:n] @ step if t else passed[:n]
        state = state * np.exp(items - items.max(axis=1, keepdims=True))[:, None, :]
        passed[:n] = state / state.sum(axis=(1, 2), keepdims=True)
    matrix = dict(zip(long[order].tolist(), passed))
    for part in long.tolist():
        if place[part]:
            weights = arriving[part - 1] @ matrix[part - 1] @ step
            arriving[part] = weights / weights.sum()
    for part in reversed(long.tolist()):
        if place[part]:
            weights = step @ (matrix[part] @ leaving[part])
            leaving[part - 1] = weights / weights.sum()
    return forward_backward(scores, cuts, transitions, arriving, leaving)[0]


def fit(
    score: Callable[[np.ndarray], np.ndarray],
    gradient: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    labels: np.ndarray,
    firsts: np.ndarray,
    steps: int,
    rate: float = 0.1,
    penalty: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that raise the likelihood of the labels, by Adam on all sequences.

    `score` turns weights into item scores, and `gradient` an error for each item and label into one for the weights.
    """
    kinds = shape[1]
    truth = np.eye(kinds)[labels]
    inside = np.ones(len(labels), bool)
    inside[firsts[:-1][np.diff(firsts) > 0]] = False
    at = np.flatnonzero(inside)
    observed = np.bincount(labels[at - 1] * kinds + labels[at], minlength=kinds * kinds).reshape(kinds, kinds)
    parameters = [np.zeros(shape), np.zeros((kinds, kinds))]
    means, squares = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
    for step in range(1, steps + 1):
        marginals, expected = forward_backward(score(parameters[0]), firsts, parameters[1])
        slopes = [gradient(truth - marginals) / len(labels), (observed - expected) / len(labels)]
        for p, slope, mean, square in zip(parameters, slopes, means, squares):
            slope = slope - penalty * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[0], parameters[1]
