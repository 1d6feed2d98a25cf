"""Plain versions of operators, without Spark, to compare results with."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def opening_tree(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The tree of openings of ``{conversation: [(role, text), ...]}``, one tuple per node."""
    members = defaultdict(set)
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].add(c)
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def vector_codes(vectors: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int) -> tuple[list, dict]:
    """Codebooks and ``{id: (entries, error)}`` by comparing every part with every entry."""
    rows = sorted(vectors)
    n = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * n : (p + 1) * n]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (away(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in rows:
            for p in range(parts):
                held[p, near(v, p)].append(cut(v, p))
        for (p, e), own in held.items():
            books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = {i: [near(v, p) for p in range(parts)] for i, v in rows}
    return books, {i: (codes[i], sum(away(cut(v, p), books[p][codes[i][p]]) for p in range(parts))) for i, v in rows}
