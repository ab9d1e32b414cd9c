"""Plain-Python replays used as brute-force references in tests.

They walk bars one at a time exactly as the rules are stated, with no
cleverness, so the Spark operators can be checked against them.
"""

from __future__ import annotations

import math


def swings(highs, lows):
    out = []
    for i in range(1, len(highs) - 1):
        if highs[i] > highs[i - 1] and highs[i] > highs[i + 1]:
            out.append((i, 0, highs[i]))
        if lows[i] < lows[i - 1] and lows[i] < lows[i + 1]:
            out.append((i, 1, lows[i]))
    return out


def replay_grid(highs, lows, grid, min_dist, min_taps=3, min_strength=1.5, decay=0.0005):
    """Bar-by-bar grid locking over one window; returns [(price, taps, strength)] in lock order."""
    n = len(highs)
    if n < 3:
        return []
    buckets = {}   # bucket -> [taps, last, first_seen_order]
    order = []
    locked = []    # [price, taps, last]
    locked_set = set()
    for i in range(1, n - 1):
        for kind in (0, 1):
            if kind == 0:
                ok = highs[i] > highs[i - 1] and highs[i] > highs[i + 1]
                p = highs[i]
            else:
                ok = lows[i] < lows[i - 1] and lows[i] < lows[i + 1]
                p = lows[i]
            if not ok:
                continue
            b = int(math.floor(abs(p / grid) + 0.5)) * (1 if p / grid >= 0 else -1)
            if b not in buckets:
                buckets[b] = [0, 0]
                order.append(b)
            buckets[b][0] += 1
            buckets[b][1] = i
        for b in order:
            if b in locked_set:
                continue
            taps, last = buckets[b]
            if taps >= min_taps and taps * math.exp(-decay * (i - last)) >= min_strength:
                price = b * grid
                if all(abs(lp - price) >= min_dist for lp, _, _ in locked):
                    locked.append((price, taps, last))
                    locked_set.add(b)
    return [(p, t, t * math.exp(-decay * (n - 2 - last))) for p, t, last in locked]


def replay_clusters(highs, lows, tol, min_dist, min_taps=3, min_strength=1.5, decay=0.0005):
    """Bar-by-bar leader clustering and locking over one window.

    A tap joins the earliest-founded cluster whose founder is strictly within
    ``tol`` of it, else founds one.  Returns [(price, taps, strength)] in lock order.
    """
    n = len(highs)
    if n < 3:
        return []
    clusters = []  # [founder price, taps, last]
    locked = []
    locked_ids = set()
    for i in range(1, n - 1):
        for kind in (0, 1):
            if kind == 0:
                ok = highs[i] > highs[i - 1] and highs[i] > highs[i + 1]
                p = highs[i]
            else:
                ok = lows[i] < lows[i - 1] and lows[i] < lows[i + 1]
                p = lows[i]
            if not ok:
                continue
            for c in clusters:
                if abs(c[0] - p) < tol:
                    c[1] += 1
                    c[2] = i
                    break
            else:
                clusters.append([p, 1, i])
        for cid, (price, taps, last) in enumerate(clusters):
            if cid in locked_ids:
                continue
            if taps >= min_taps and taps * math.exp(-decay * (i - last)) >= min_strength:
                if all(abs(lp - price) >= min_dist for lp, _, _ in locked):
                    locked.append((price, taps, last))
                    locked_ids.add(cid)
    return [(p, t, t * math.exp(-decay * (n - 2 - last))) for p, t, last in locked]


def replay_volatility(opens, highs, lows, closes, tick, period=20, min_bars=25, grid_factor=0.25,
                      spacing_factor=2.0, fallback_ticks=20.0, min_taps=3, min_strength=1.5, decay=0.0005):
    """Body-scaled buckets of one window, kept strongest first; [(price, taps, strength)]."""
    n = len(highs)
    if n < min_bars:
        return []
    body = sum(abs(c - o) for o, c in zip(opens[-period:], closes[-period:])) / period
    if body == 0:
        body = fallback_ticks * tick
    grid = grid_factor * body
    buckets = {}  # bucket -> [taps, first seen (bar, kind), last bar]
    for i, kind, p in swings(highs, lows):
        x = p / grid
        b = int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)
        if b not in buckets:
            buckets[b] = [0, (i, kind), i]
        buckets[b][0] += 1
        buckets[b][2] = i
    cands = []
    for b, (taps, first, last) in buckets.items():
        strength = taps * math.exp(-decay * (n - last))
        if taps >= min_taps and strength >= min_strength:
            cands.append((-strength, first, b * grid, taps, strength))
    kept = []
    for _, _, price, taps, strength in sorted(cands):
        if all(abs(k[0] - price) >= spacing_factor * body for k in kept):
            kept.append((price, taps, strength))
    return kept
