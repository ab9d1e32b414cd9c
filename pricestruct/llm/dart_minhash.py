"""Weighted MinHash by throwing darts.

Every element owns a strip of the plane as wide as its weight, on which darts land at
places that depend on the element alone.  Each dart aims at one coordinate of the
signature, and the dart that lands lowest there gives its name to the coordinate.  Two
sets agree in a coordinate with the probability of their weighted Jaccard similarity.
Only darts below a height that depends on the total weight are thrown, about k * (ln k + 2)
however large the set is.
"""

from __future__ import annotations

import math

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def share(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers between 0 and 1, both excluded."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def throw(elements: np.ndarray, weights: np.ndarray, heights: np.ndarray, ahead: int):
    """The darts that hit the elements' strips: the element's place, the dart's name, where it landed.

    ``heights`` says how far up each element's darts count; ``ahead`` are thrown at a time.  A
    strip is cut into columns of width one; in each, the gaps between darts are exponential,
    and the last column counts as far as the weight reaches.
    """
    width = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), width)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width)
    room, limit = weights[owner] - column, heights[owner]
    seed = mixed(elements[owner] + (column.astype(np.uint64) + np.uint64(1)) * STEP)
    # most strips get no dart where few count; the first gap tells, without its logarithm
    some = np.flatnonzero(share(mixed(seed + STEP)) >= np.exp(-heights)[owner] * (1 - 1e-9))
    seed, owner, room, limit = seed[some], owner[some], room[some], limit[some]
    at = np.zeros(len(seed))
    found, turn = [], 0
    while len(seed):
        turns = np.arange(turn, turn + ahead, dtype=np.uint64) + np.uint64(1)
        dart = mixed(seed[:, None] + turns * STEP)
        landed = at[:, None] - np.cumsum(np.log(share(dart)), axis=1)
        hit = landed <= limit[:, None]
        part = np.flatnonzero(room < 1)      # all darts hit a column that is full
        if len(part):
            hit[part] &= share(mixed(dart[part] ^ STEP)) < room[part, None]
        found.append((np.repeat(owner, np.count_nonzero(hit, axis=1)), dart[hit], landed[hit]))
        going = landed[:, -1] <= limit
        seed, at, room, limit, owner = seed[going], landed[going, -1], room[going], limit[going], owner[going]
        turn += ahead
    return [np.concatenate(column) for column in zip(*found)] if found else (owner, seed, at)


def signatures(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, k: int) -> np.ndarray:
    """``k`` coordinates for each of ``n_sets`` sets of hashed elements with positive weights.

    ``sets`` says which set each element is in; every set has one at least.
    """
    heights = k * (math.log(k) + 2) / np.bincount(sets, weights, n_sets)
    found, missing = np.zeros((n_sets, k), np.uint64), np.ones(n_sets, bool)
    with np.errstate(over="ignore"):
        while missing.any():
            # sets of about the same height are thrown for together
            kind = np.where(heights < 1, 0, np.ceil(np.log2(np.maximum(heights, 1)))).astype(int)
            for one in np.unique(kind[missing]):
                own = np.flatnonzero((missing & (kind == one))[sets])
                row, names, landed = throw(elements[own], weights[own], heights[sets[own]], 2 ** one)
                aims = sets[own][row] * k + (names % np.uint64(k)).astype(np.int64)
                lowest = np.full(n_sets * k, np.inf)
                np.minimum.at(lowest, aims, landed)
                first = landed == lowest[aims]
                found.reshape(-1)[aims[first]] = names[first]
                missing[kind == one] &= np.isinf(lowest).reshape(n_sets, k).any(axis=1)[kind == one]
            heights = np.where(missing, 2 * heights, heights)
    return found
