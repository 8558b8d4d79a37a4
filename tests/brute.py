"""A direct, single-machine evaluation of the ranking recurrence for tiny test graphs."""

from __future__ import annotations


def brute_rank(edges, damping=0.85, tolerance=0.001, check_every=2, initial=1.0, max_rounds=200, seeds=None, fixed=None):
    """Return ``(ranks, stop_round)`` for a list of ``(src, dst)`` edges."""
    out_deg = {}
    for s, _ in edges:
        out_deg[s] = out_deg.get(s, 0) + 1
    vertices = {v for e in edges for v in e}
    rank = {v: initial for v in out_deg}
    k = 0
    while True:
        k += 1
        incoming = dict.fromkeys(vertices, 0.0)
        for s, d in edges:
            incoming[d] += rank.get(s, 0.0) / out_deg[s]
        base = {v: (1 - damping) if seeds is None or v in seeds else 0.0 for v in vertices}
        new = {v: base[v] + damping * incoming[v] for v in vertices}
        change = max((abs(new[v] - rank.get(v, 0.0)) for v in vertices), default=0.0)
        rank = new
        if fixed is not None:
            if k == fixed:
                return rank, k
            continue
        if k % check_every == 0 and change < tolerance:
            return rank, k
        if k >= max_rounds:
            raise RuntimeError("no convergence")
