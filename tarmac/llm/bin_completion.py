"""Pack items of known lengths into as few bins as possible.

Items of one length are alike, so a packing is a short list of bin contents with
the number of bins that hold each. The work depends on how many lengths there
are, not on how many items.
"""

from __future__ import annotations

import numpy as np

# Contents of a bin as (length, how many) pairs, and the number of such bins.
Packing = list[tuple[tuple[tuple[int, int], ...], int]]


def pack_lengths(counts: np.ndarray, size: int, effort: int = 20_000) -> Packing:
    """Bins of `size` for counts[n] items of each length n.

    Starts from the best-fit packing. While that has more bins than `least_bins`
    proves necessary, branch and bound looks for a better one: it takes the
    longest item left, tries the undominated fillings of the rest of its bin,
    least waste first, and gives up a branch once its waste rules out saving a
    bin. `effort` limits the fillings tried; the best packing so far counts then.
    """
    best = best_fit(counts, size)
    total = int(counts @ np.arange(len(counts)))
    left, path, waste = counts.copy(), [], 0
    least = least_bins(counts, size)
    spare = _bins(best) * size - size - total
    options = _bin_fillings(left, size)
    while _bins(best) > least and effort:
        effort -= 1
        chosen = next(options, None)
        copies = 0
        if chosen:
            unused = size - sum(n * k for n, k in chosen)
            copies = min(int(left[n]) // k for n, k in chosen)
            if unused:
                copies = min(copies, (spare - waste) // unused)
        if not copies:  # later fillings waste no less
            if not path:
                break
            options, chosen, copies = path.pop()
            for n, k in chosen:
                left[n] += k * copies
            waste -= copies * (size - sum(n * k for n, k in chosen))
            continue
        for n, k in chosen:
            left[n] -= k * copies
        waste += copies * unused
        path.append((options, chosen, copies))
        if left.any():
            options = _bin_fillings(left, size)
        else:
            best = [(chosen, copies) for _, chosen, copies in path]
            spare = _bins(best) * size - size - total
            options = iter(())
    return best


def _bins(packing: Packing) -> int:
    return sum(copies for _, copies in packing)


def least_bins(counts: np.ndarray, size: int) -> int:
    """A number of bins that no packing can do without.

    For every limit up to half a bin: items longer than `size - limit` stay
    alone, others over half a bin need one each, and what items from the limit
    to half a bin need beyond the room left there takes further bins.
    """
    lengths = np.arange(size + 1)
    many = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([[0], np.cumsum(counts * lengths)])
    half = size // 2
    limit = np.arange(half + 1)
    room = (many[size - limit + 1] - many[half + 1]) * size - (total[size - limit + 1] - total[half + 1])
    more = (total[half + 1] - total[limit]) - room
    return int((many[-1] - many[half + 1] + np.maximum(0, -(-more // size))).max())


def best_fit(counts: np.ndarray, size: int) -> Packing:
    """Longest items first, each into the fullest bin that still takes it."""
    bins = {size: [((), None)]}  # by room left; None: as many as needed
    free = np.zeros(size + 1, bool)
    free[size] = True
    for length in np.flatnonzero(counts)[::-1].tolist():
        items = int(counts[length])
        while items:
            room = length + int(np.argmax(free[length:]))
            content, copies = bins[room].pop()
            each = min(room // length, items)
            used = items // each if copies is None else min(copies, items // each)
            if copies is None or copies > used:
                bins[room].append((content, None if copies is None else copies - used))
            free[room] = bool(bins[room])
            rest = room - each * length
            bins.setdefault(rest, []).append(((*content, (length, each)), used))
            free[rest] = True
            items -= each * used
    return [(content, copies) for kept in bins.values() for content, copies in kept if copies]


def _bin_fillings(left: np.ndarray, size: int):
    """Contents of one bin around the longest item left, least waste first."""
    longest = int(np.flatnonzero(left)[-1])
    left[longest] -= 1
    found = fillings(left, size - longest)
    left[longest] += 1
    for lengths in found:
        values, many = np.unique([longest, *lengths], return_counts=True)
        yield tuple(zip(values.tolist()[::-1], many.tolist()[::-1]))


def fillings(left: np.ndarray, room: int, most: int = 6, few: int = 14) -> list[list[int]]:
    """Undominated choices of items that fit into `room`, least waste first.

    A choice is dominated if a longer item could take the place of one of its
    items or of nothing. All undominated ones are given where at most `few`
    items fit, otherwise `most` good ones.
    """
    left = left[:room + 1].copy()
    choices = _all_choices(left, room) if left.sum() <= few else _close_choices(left, room, most)
    kept = {}
    for choice in choices:
        for n in choice:
            left[n] -= 1
        unused = room - sum(choice)
        if unused >= 0 and not any(left[n + 1:n + unused + 1].any() for n in {0, *choice}):
            kept[tuple(sorted(choice, reverse=True))] = unused
        for n in choice:
            left[n] += 1
    return sorted(map(list, kept), key=lambda c: (room - sum(c), len(c)))


def _all_choices(left: np.ndarray, room: int, below: int | None = None) -> list[list[int]]:
    """Every choice of items shorter than `below` that fits."""
    lengths = np.flatnonzero(left[:below])
    if not len(lengths):
        return [[]]
    longest = int(lengths[-1])
    return [[longest] * k + rest for k in range(min(int(left[longest]), room // longest) + 1)
            for rest in _all_choices(left, room - k * longest, longest)]


def _close_choices(left: np.ndarray, room: int, most: int) -> list[list[int]]:
    """Choices that fill `room` closely: the longest items while more than three
    fit, then one, two or three items with the best partners for each first one."""
    left, head = left.copy(), []
    while True:
        lengths = np.flatnonzero(left[:room + 1])
        if not len(lengths) or room <= 3 * lengths[-1]:
            break
        head.append(int(lengths[-1]))
        left[lengths[-1]] -= 1
        room -= head[-1]
    if not len(lengths):
        return [head]
    longest_within = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))

    def pairs(first: np.ndarray, space: int) -> np.ndarray:
        """For each of `first`, the longest item that fits beside it (0: none)."""
        other = longest_within[space - first]
        return np.where((other == first) & (left[first] < 2), longest_within[first - 1], other)

    lengths = lengths[::-1]
    second = pairs(lengths, room)
    closest = np.argsort(room - lengths - second, kind="stable")[:most]
    choices = [[int(lengths[i]), int(second[i])] for i in closest]
    if sum(choices[0]) < room:
        for first in lengths[:most].tolist():
            left[first] -= 1
            rest = lengths[(lengths <= room - first) & (left[lengths] > 0)]
            if len(rest):
                second = pairs(rest, room - first)
                second[(second == first) & (left[first] < 1)] = 0
                i = int(np.argmin(room - first - rest - second))
                choices.append([first, int(rest[i]), int(second[i])])
            left[first] += 1
    return [head + [n for n in choice if n] for choice in choices]
