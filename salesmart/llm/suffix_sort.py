"""Suffix sorting by grouping, without recursive renaming.

Suffixes are grouped by their first symbol.  Groups are then handled from the
highest to the lowest: every member points to the nearest earlier suffix of a
lower group, and suffixes pointed at move up within their group, the higher
the more members point at them.  That extends each group's common start to its
Lyndon prefix.  Afterwards the suffixes are emitted in ascending order: each
one emitted settles the next place in the groups of those that end before it.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (non-negative integers) in ascending order."""
    size = len(symbols) + 1
    text = np.r_[symbols.astype(np.int64) + 1, 0]
    placed = np.argsort(text, kind="stable")
    ordered = text[placed]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    group_of = np.empty(size, np.int64)
    group_of[placed] = np.repeat(first, np.diff(np.r_[first, size]))
    members = dict(zip(first.tolist(), np.diff(np.r_[first, size]).tolist(), strict=True))
    place = np.empty(size, np.int64)
    place[placed] = np.arange(size)
    order, place, group = placed.tolist(), place.tolist(), group_of.tolist()
    lower = [-1] * size

    end = size
    while end > 0:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for s in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            j = s - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[s] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for j, count in pointed.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[count]:
                own = group[j]
                members[own] -= 1
                last = own + members[own]
                other, at = order[last], place[j]
                order[at], order[last], place[other], place[j] = other, j, at, last
                moved[own] = moved.get(own, 0) + 1
            for own, n in moved.items():
                fresh = own + members[own]
                if fresh != own:
                    for at in range(fresh, fresh + n):
                        group[order[at]] = fresh
                members[fresh] = n
        end = start

    found, free, done = [0] * size, list(range(size)), bytearray(size)
    found[0], done[size - 1] = size - 1, 1
    for i in range(size):
        j = found[i] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            found[free[own]] = j
            free[own] += 1
            done[j] = 1
            j = lower[j]
    return np.array(found[1:], np.int64)
