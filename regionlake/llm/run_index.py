"""A run-length compressed index of repetitive texts, and the long matches it shows.

The suffixes of all texts are sorted; the characters before them form the
Burrows-Wheeler transform, which falls into few runs when texts repeat.  Within
a run, a suffix's match with its neighbour is that of the suffix one character
earlier, less one.  So the match lengths at run ends, the samples, give those of
all positions: streaming through a text, the match length at a position is the
farthest reach of any sample before it.
"""

from __future__ import annotations

import numpy as np

from regionlake.llm.textarrays import byte_values, powers

PACKED = 7


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of ``text`` sorted by suffix; ``left`` says how far each position's own part goes.

    Suffixes end with their part.  Equal ones follow each other by position.
    Sorting starts with the first seven characters and doubles that length for
    suffixes that are still equal.
    """
    count = len(text)
    key = np.zeros(count, dtype=np.uint64)
    padded = np.concatenate((text.astype(np.uint64) + np.uint64(1), np.zeros(PACKED, np.uint64)))
    for k in range(PACKED):
        key = (key << np.uint64(9)) | np.where(left > k, padded[k : k + count], np.uint64(0))
    order = np.argsort(key, kind="stable")
    ranks = np.empty(count, dtype=np.int64)
    ordered = key[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    ranks[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    equal = order[~(fresh & np.append(fresh[1:], True))]
    length = PACKED
    while len(equal):
        equal = np.sort(equal)
        further = left[equal] > length
        if not further.any():
            break
        following = np.where(further, ranks[np.minimum(equal + length, count - 1)] + 1, 0)
        both = ranks[equal] * (count + 1) + following
        order = np.argsort(both, kind="stable")
        equal, both = equal[order], both[order]
        old = ranks[equal]
        group = np.concatenate(([True], old[1:] != old[:-1]))
        fresh = np.concatenate(([True], both[1:] != both[:-1]))
        place = np.arange(len(equal))
        ranks[equal] = old + place[fresh][np.cumsum(fresh) - 1] - place[group][np.cumsum(group) - 1]
        equal = equal[~(fresh & np.append(fresh[1:], True))]
        length *= 2
    return np.argsort(ranks, kind="stable")


def common_lengths(text: np.ndarray, left: np.ndarray, one: np.ndarray, two: np.ndarray, least: int) -> np.ndarray:
    """How many characters two suffixes have in common, or 0 if fewer than ``least``; by hashes and bisection."""
    up, down = powers(len(text) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_values(False)[text] * up[: len(text)], dtype=np.uint64)))

    def same(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        a, b = one[rows], two[rows]
        return (sums[a + length] - sums[a]) * down[a] == (sums[b + length] - sums[b]) * down[b]

    most = np.minimum(left[one], left[two])
    out = np.zeros(len(one), dtype=np.int64)
    rows = np.flatnonzero(most >= least)
    rows = rows[same(rows, np.full(len(rows), least))]
    low, high = np.full(len(rows), least), most[rows]
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = same(rows, middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    out[rows] = low
    return out


def long_matches(parts: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """(part, start, end) of every maximal stretch covered by strings of ``least`` bytes that start elsewhere too."""
    if not parts:
        return []
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(x) for x in parts])
    owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    left = ends[owner] - np.arange(len(text))
    order = suffix_order(text, left)
    starts = np.concatenate(([0], ends[:-1]))
    before = np.where(order == starts[owner[order]], -1, text[order - 1].astype(np.int64))
    edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
    run_end, run_start = order[edge - 1], order[edge]
    lengths = common_lengths(text, left, run_end, run_start, least)
    reach = np.zeros(len(text), dtype=np.int64)
    np.maximum.at(reach, run_end, run_end + lengths)
    np.maximum.at(reach, run_start, run_start + lengths)
    matches = np.maximum.accumulate(reach) - np.arange(len(text))
    covered = matches > 0
    changes = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)) != 0)
    out = []
    for low, high in changes.reshape(-1, 2).tolist():
        while low < high:
            part = int(owner[low])
            end = min(high, int(ends[part]))
            out.append((part, low - int(starts[part]), end - int(starts[part])))
            low = end
    return out
