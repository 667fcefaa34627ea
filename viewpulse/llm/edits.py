"""Edit distance between word sequences, up to a limit."""

from __future__ import annotations

from collections.abc import Sequence


def edits_within(a: Sequence, b: Sequence, limit: int, any_end: bool = False) -> int | None:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``, or None if more than ``limit`` are needed.

    With ``any_end``, words may be left over at the end of ``b``: the best beginning of it counts.
    """
    if len(a) - len(b) > limit or not any_end and len(b) - len(a) > limit:
        return None
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    last_a, last_b = len(a), len(b)
    while not any_end and last_a > start and last_b > start and a[last_a - 1] == b[last_b - 1]:
        last_a, last_b = last_a - 1, last_b - 1
    a, b = a[start:last_a], b[start:last_b]
    if not a or not b:
        return len(a) if any_end else max(len(a), len(b))
    if not any_end:
        edits = _distance(a, b)
        return edits if edits <= limit else None
    far = limit + 1
    row = list(range(min(len(b), limit) + 1)) + [far] * (len(b) - min(len(b), limit))
    for i, x in enumerate(a, 1):
        low, high = max(1, i - limit), min(len(b), i + limit)
        above, left = row[low - 1], i if low == 1 else far
        row[low - 1] = left
        for j in range(low, high + 1):
            corner, above = above, row[j]
            left = corner if x == b[j - 1] else 1 + min(corner, above, left)
            row[j] = left
        if min(row[low - 1 : high + 1]) > limit:
            return None
        if high < len(b):
            row[high + 1] = far
    edits = min(row)
    return edits if edits <= limit else None


def _distance(a: Sequence, b: Sequence) -> int:
    """Edit distance by Myers' bit vectors: a column of the table is two integers, with a bit for each word of ``a``."""
    places: dict = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    every, last, edits = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0
    for x in b:
        same = places.get(x, 0)
        level = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | (every & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & every, less << 1 & every
        up, down = less | (every & ~(level | more)), more & level
    return edits
