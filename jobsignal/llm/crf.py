"""A linear-chain conditional random field over many short sequences at once, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Feature weights per label, and weights of a label following another."""

    weights: np.ndarray
    follow: np.ndarray


@dataclass
class Lanes:
    """Sequences laid side by side, the longest first: ``at[t]`` are the positions of
    the t-th items of those that have one."""

    at: list[np.ndarray]

    @classmethod
    def of(cls, start: np.ndarray, size: np.ndarray) -> Lanes:
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        steps = int(size[0]) if len(size) else 0
        live = np.searchsorted(-size, -np.arange(steps), "left")
        return cls([start[:n] + t for t, n in enumerate(live)])


def marginals(emission: np.ndarray, follow: np.ndarray, lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each item's label probabilities, and the expected number of
    times that each label follows another."""
    e = np.exp(emission - emission.max(1, keepdims=True))
    move = np.exp(follow)
    forward, backward = np.empty_like(e), np.ones_like(e)
    pairs = np.zeros_like(move)
    before = None
    for at in lanes.at:
        now = e[at] if before is None else (before[: len(at)] @ move) * e[at]
        before = forward[at] = now / now.sum(1, keepdims=True)
    for now, later in zip(lanes.at[-2::-1], lanes.at[:0:-1], strict=True):
        right = e[later] * backward[later]
        left = forward[now[: len(later)]]
        joint = right @ move.T
        scale = (left * joint).sum(1, keepdims=True)
        pairs += (left / scale).T @ right
        backward[now[: len(later)]] = joint / joint.sum(1, keepdims=True)
    out = forward * backward
    return out / out.sum(1, keepdims=True), pairs * move


def long_marginals(emission: np.ndarray, follow: np.ndarray, row_start: np.ndarray, block: int = 64) -> np.ndarray:
    """Label probabilities of rows of any length, as forward-backward over each whole row
    gives them.

    Rows are cut into blocks that are passed through side by side. A first pass finds what each
    block does to any message; messages then go from block to block, and a second pass starts from them.
    """
    parts = -(-np.diff(row_start) // block)
    heads = np.concatenate([[0], np.cumsum(parts)])
    inside = np.arange(heads[-1]) - np.repeat(heads[:-1], parts)
    start = np.repeat(row_start[:-1], parts) + inside * block
    size = np.minimum(np.repeat(row_start[1:], parts) - start, block)
    order = np.argsort(-size, kind="stable")
    lanes, begins = Lanes.of(start, size), (inside == 0)[order]
    e = np.exp(emission - emission.max(1, keepdims=True))
    move = np.exp(follow)
    through = np.zeros((len(size), len(move), len(move)), e.dtype)
    for t, at in enumerate(lanes.at):
        n = len(at)
        step = (through[:n] @ move if t else np.where(begins[:, None, None], np.eye(len(move), dtype=e.dtype), move)) * e[at][:, None]
        through[:n] = step / step.sum((1, 2), keepdims=True)
    through = through[np.argsort(order)]
    into, out_of = np.ones((2, len(size), len(move)), e.dtype)
    rows = Lanes.of(heads[:-1], parts)
    for now, later in zip(rows.at, rows.at[1:]):
        now = now[: len(later)]
        message = (into[now, None] @ through[now])[:, 0]
        into[later] = message / message.sum(1, keepdims=True)
    for now, later in zip(rows.at[-2::-1], rows.at[:0:-1]):
        message = (through[later] @ out_of[later, :, None])[..., 0]
        out_of[now[: len(later)]] = message / message.sum(1, keepdims=True)
    into, out_of = into[order], out_of[order]
    forward, backward = np.empty_like(e), np.empty_like(e)
    backward[(start + size - 1)[order]] = out_of
    before = np.where(begins[:, None], 1, into @ move)
    for t, at in enumerate(lanes.at):
        now = (before[: len(at)] @ move if t else before) * e[at]
        before = forward[at] = now / now.sum(1, keepdims=True)
    for now, later in zip(lanes.at[-2::-1], lanes.at[:0:-1]):
        message = (e[later] * backward[later]) @ move.T
        backward[now[: len(later)]] = message / message.sum(1, keepdims=True)
    out = forward * backward
    return out / out.sum(1, keepdims=True)


def viterbi(emission: np.ndarray, follow: np.ndarray, lanes: Lanes) -> np.ndarray:
    """The most probable label sequence of every lane; ties go to the smaller label."""
    back: list[np.ndarray] = []
    ends = np.zeros((len(lanes.at[0]) if lanes.at else 0, emission.shape[1]))
    for t, at in enumerate(lanes.at):
        if t:
            step = ends[: len(at), :, None] + follow
            back.append(step.argmax(1))
            ends[: len(at)] = step.max(1) + emission[at]
        else:
            ends = emission[at].astype(np.float64)
    out = np.zeros(len(emission), np.int64)
    best = ends.argmax(1)
    for t in range(len(lanes.at) - 1, -1, -1):
        at = lanes.at[t]
        out[at] = best[: len(at)]
        if t:
            best[: len(at)] = back[t - 1][np.arange(len(at)), best[: len(at)]]
    return out


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray, start: np.ndarray, size: np.ndarray, n_features: int, n_labels: int, epochs: int, rate: float = 0.3, l2: float = 1e-6, batch: int = 256, seed: int = 0) -> Chain:
    """Maximum likelihood by adaptive gradient steps over batches of sequences.

    ``features``: feature numbers of all items one after the other; those of item i begin
    at ``first[i]`` and end at ``first[i + 1]``. ``start`` and ``size`` say which items
    form a sequence.
    """
    weights, follow = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    sums = [np.full_like(weights, 1e-6), np.full_like(follow, 1e-6)]
    r = np.random.default_rng(seed)
    for _ in range(epochs):
        order = r.permutation(len(start))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            ends = np.cumsum(size[own])
            item = np.arange(ends[-1]) + np.repeat(start[own] - (ends - size[own]), size[own])
            count = first[item + 1] - first[item]
            stop = np.cumsum(count)
            used = features[np.arange(stop[-1]) + np.repeat(first[item] - (stop - count), count)]
            emission = np.add.reduceat(weights[used], stop - count)
            lanes = Lanes.of(ends - size[own], size[own])
            off, pairs = marginals(emission, follow, lanes)
            off[np.arange(len(item)), label[item]] -= 1
            seen, place = np.unique(used, return_inverse=True)
            spread = np.repeat(off, count, 0)
            slope = np.stack([np.bincount(place, spread[:, j], len(seen)) for j in range(n_labels)], 1) / len(item) + l2 * weights[seen]
            inner = np.setdiff1d(np.arange(len(item)), ends - size[own])
            np.subtract.at(pairs, (label[item[inner - 1]], label[item[inner]]), 1)
            turn = pairs / len(item) + l2 * follow
            sums[0][seen] += slope**2
            sums[1] += turn**2
            weights[seen] -= rate * slope / np.sqrt(sums[0][seen])
            follow -= rate * turn / np.sqrt(sums[1])
    return Chain(weights, follow)
