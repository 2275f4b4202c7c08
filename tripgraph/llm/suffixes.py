"""Suffix order of an integer string in linear time, by grouping.

Suffixes are first grouped by their longest Lyndon prefix: groups are taken from the highest down,
and each member points to the nearest suffix before it of a lower group. Suffixes that are pointed
to by as many members of a group belong together and form a group of their own above the rest of
their old one. In the second phase the groups' order gives that of their members: each suffix that
is emitted settles the place of the one before it, and of those its pointers lead to. No string is
renamed and nothing recurses.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in lexicographic order.

    A suffix that is a prefix of another comes first. An empty string has no suffixes.
    """
    size = len(symbols) + 1  # the last position is an end mark below all symbols
    if size == 1:
        return np.zeros(0, dtype=np.int64)
    ranked = np.append(np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1, 0)
    order = np.argsort(ranked, kind="stable")
    sizes = np.bincount(ranked)
    starts = np.cumsum(sizes) - sizes
    group = starts[ranked].tolist()  # a group is named by its first place in the order
    members = dict(zip(starts.tolist(), sizes.tolist()))
    place = np.empty(size, dtype=np.int64)
    place[order] = np.arange(size)
    before = _group_by_lyndon_prefix(order.tolist(), place.tolist(), group, members)
    return np.array(_emit(group, before), dtype=np.int64)[1:]


def _group_by_lyndon_prefix(order: list[int], place: list[int], group: list[int], members: dict[int, int]) -> list[int]:
    before = [-1] * len(order)
    end = len(order)
    while end > 0:
        top = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[top:end]) if end - top > 1 else order[top:end]:
            at = suffix - 1
            while at >= 0 and group[at] >= top:
                at = before[at]
            before[suffix] = at
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        end = top
        split: dict[tuple[int, int], list[int]] = {}
        for suffix, times in pointed.items():
            split.setdefault((-times, group[suffix]), []).append(suffix)
        for _, old in sorted(split) if len(split) > 1 else split:
            moved = split[_, old]
            left = members[old] - len(moved)
            if not left:
                continue
            new = old + left
            members[old], members[new] = left, len(moved)
            last = new + len(moved)
            for suffix in moved:
                last -= 1
                other, here = order[last], place[suffix]
                order[here], order[last] = other, suffix
                place[other], place[suffix] = here, last
                group[suffix] = new
    return before


def _emit(group: list[int], before: list[int]) -> list[int]:
    result = [-1] * len(group)
    free = list(range(len(group)))  # next free place of the group that starts here
    settled = bytearray(len(group) + 1)
    result[0] = len(group) - 1
    settled[len(group) - 1] = settled[-1] = 1
    for place in range(len(group)):
        suffix = result[place] - 1
        while not settled[suffix]:
            settled[suffix] = 1
            first = group[suffix]
            result[free[first]] = suffix
            free[first] += 1
            suffix = before[suffix]
    return result
