"""Edit distance inside a band of diagonals, for sequences that are expected to be nearly equal."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


def edits_within(a: np.ndarray, b: np.ndarray, most: int, free_ends: bool = False, lag: int | None = None) -> int | None:
    """The least number of insertions, deletions and replacements that turn ``a`` into ``b``, or None above ``most``.

    With ``free_ends`` all of ``a`` is matched against the best part of ``b``. Each of the diagonals in the band keeps
    how far it gets with the edits spent so far; runs of equal items cost one lookup in its list of mismatches. With
    ``lag``, diagonals that fall so many items behind the best are given up: much faster, but the number may be too high.
    """
    n, m = len(a), len(b)
    low, high = (-most, m - n + most) if free_ends else (-most, most)
    if not free_ends and abs(m - n) > most:
        return None
    mismatches: dict[int, list[int]] = {}

    def slide(d: int, i: int) -> int:
        if d not in mismatches:
            start, stop = max(0, -d), min(n, m - d)
            found = np.flatnonzero(a[start:stop] != b[start + d : stop + d]) + start if stop > start else a[:0]
            mismatches[d] = [*found.tolist(), max(start, stop)]
        ends = mismatches[d]
        at = bisect_left(ends, i)
        return ends[at] if at < len(ends) else i

    reach: dict[int, int] = {d: slide(d, max(0, -d)) for d in (range(0, m - n + most + 1) if free_ends else (0,)) if d <= m}
    for spent in range(most + 1):
        if spent:
            before, reach = reach, {}
            for d in {x for known in before for x in (known - 1, known, known + 1)}:
                if low <= d <= high and -n <= d <= m:
                    i = max(before.get(d, -2) + 1, before.get(d + 1, -2) + 1, before.get(d - 1, -1))
                    i = min(i, n, m - d)
                    if i >= max(0, -d):
                        reach[d] = slide(d, i)
            if lag is not None and reach:
                best = max(2 * i + d for d, i in reach.items())
                reach = {d: i for d, i in reach.items() if 2 * i + d >= best - 2 * lag}
        if free_ends and any(i >= n for i in reach.values()) or not free_ends and reach.get(m - n, -1) >= n:
            return spent
    return None


def edits_in_band(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """The same number as ``edits_within`` without free ends; its cost hardly depends on how many edits there are.

    The cells of the alignment table within ``most`` diagonals are worked out a row at a time, as the bits of whole
    numbers that tell where neighbouring cells rise or fall by one.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    if not min(n, m, most):
        return max(n, m) if not min(n, m) else 0 if np.array_equal(a, b) else None
    width = 2 * most + 1
    full, top, last = (1 << width) - 1, 1 << (width - 1), 1 << (most + min(n, most) - 1)
    # Row j compares b[j] with a[j - most : j + most + 1]; places outside of a match nothing.
    padded = np.full(max(n, m) + 2 * most + 1, -1, np.int64)
    padded[most : most + n] = a
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    block = max(1, (1 << 20) // width)
    rises, falls, score = (full >> most) << most, 0, min(n, most)
    for start in range(0, m, block):
        equal = np.packbits(windows[start : min(m, start + block)] == b[start : start + block, None], axis=1, bitorder="little")
        for j, row in enumerate(equal, start):
            match = int.from_bytes(row.tobytes(), "little")
            level = ((((match & rises) + rises) ^ rises) | match | falls) & full
            up, down = falls | (full & ~(level | rises)), level & rises
            if j < n - most:
                score += not level & top
                # The score can still fall by one for each column after the band reaches the end of a.
                if score > 2 * most + m - n:
                    return None
            else:
                score += bool(up & last) - bool(down & last)
                last >>= 1
            level >>= 1
            rises, falls = down | (full & ~(level | up)), level & up
    return score if score <= most else None
