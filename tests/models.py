"""Row-at-a-time models of the table rules, used to check the set-based jobs."""

from __future__ import annotations

import datetime as dt
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")


def iso_ok(text: str | None) -> bool:
    if text is None:
        return True
    if not ISO.match(text):
        return False
    t = text if "T" in text else text + "T00:00:00"
    t = t[:-1] + "+00:00" if t.endswith("Z") else t
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", t)
    frac = (m.group(2) or "")[:7]
    try:
        dt.datetime.fromisoformat(m.group(1) + frac + m.group(3))
        return True
    except ValueError:
        return False


def serial_first_wins(rows, key_fns, taken=None):
    """Offer rows in the given order; return the indexes kept under unique keys."""
    seen = [set(t) for t in (taken or [set() for _ in key_fns])]
    kept = []
    for i, r in enumerate(rows):
        keys = [f(r) for f in key_fns]
        if any(k is not None and k in s for k, s in zip(keys, seen)):
            continue
        kept.append(i)
        for k, s in zip(keys, seen):
            if k is not None:
                s.add(k)
    return kept


def union_find_groups(nodes, key_fns):
    """Connected components of nodes sharing any non-null key; returns node -> root index."""
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for i, n in enumerate(nodes):
        for j, f in enumerate(key_fns):
            k = f(n)
            if k is None:
                continue
            if (j, k) in owner:
                a, b = find(i), find(owner[(j, k)])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[(j, k)] = i
    return [find(i) for i in range(len(nodes))]
