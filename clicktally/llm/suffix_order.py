"""Suffix arrays by linear grouping.

First the suffixes are put into groups by their longest prefix that is a Lyndon
word, which ends where the next smaller suffix begins. The groups are taken in
descending order. Each suffix of a group has a pointer to the nearest one
before it in a lower group, whose prefix the group's own prefix extends; those
extended move to new groups above the ones they leave. Then the order is read
off once, from the smallest suffix up: a suffix that is placed also places the
ones before it, along their pointers, each at the front of its group. Nothing
is renamed and no smaller problem is solved on the way.
"""

from __future__ import annotations

from collections import Counter, defaultdict


def _group(text: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, the first place of its group in the suffix array, and the nearest suffix before it in a lower group."""
    size, counts = len(text), Counter(text)
    ends, at = [0] * size, 0
    starts = {}
    for symbol in sorted(counts):
        starts[symbol] = at
        at += counts[symbol]
        ends[starts[symbol]] = at
    group = [starts[symbol] for symbol in text]
    order = sorted(range(size), key=group.__getitem__)
    place = [0] * size
    for i, suffix in enumerate(order):
        place[suffix] = i
    before = list(range(-1, size - 1))
    close = size
    while close:
        begin = group[order[close - 1]]
        extended: dict[int, int] = {}
        for suffix in order[begin:close]:
            lower = before[suffix]
            while lower >= 0 and group[lower] >= begin:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                extended[lower] = extended.get(lower, 0) + 1
        close = begin
        levels = defaultdict(list)
        for suffix, times in extended.items():
            levels[times].append(suffix)
        for times in sorted(levels, reverse=True):  # the more often extended, the larger
            moved = defaultdict(list)
            for suffix in levels[times]:
                old = group[suffix]
                ends[old] = last = ends[old] - 1
                here, other = place[suffix], order[last]
                order[here], order[last], place[other], place[suffix] = other, suffix, here, last
                moved[old].append(suffix)
            for old, suffixes in moved.items():
                new = ends[old]
                ends[new] = new + len(suffixes)
                for suffix in suffixes:
                    group[suffix] = new
    return group, before


def suffix_order(text: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order. The last symbol must be smaller than all others."""
    group, before = _group(text)
    size = len(text)
    order, front, placed = [size - 1] * size, list(range(size)), bytearray(size)
    placed[-1:] = b"\x01" if size else b""
    for i in range(size):
        suffix = order[i] - 1
        while suffix >= 0 and not placed[suffix]:
            at = front[group[suffix]]
            order[at], front[group[suffix]], placed[suffix] = suffix, at + 1, 1
            suffix = before[suffix]
    return order
