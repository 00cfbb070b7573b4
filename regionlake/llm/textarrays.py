"""Whole columns of text as byte arrays: words and n-grams hashed with numpy.

The functions here look at the texts of one Arrow batch together.  A batch is
cut into runs of rows of about 256 kB (``byte_blocks``), so the working
memory is a small multiple of that, or of the longest single text.  Every hash
is a fixed function of the bytes: the same in each task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits (a one-to-one map)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    """One random-looking 64-bit value per byte; with ``fold_case``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def separators() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(WHITE_SPACE)] = True
    return table


_POWERS: dict[str, np.ndarray] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's multiplier and of its inverse modulo 2**64, ``size`` at least."""
    if len(_POWERS.get("up", ())) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes as (first row, bytes, offsets); a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte strings ``block[start:end]``, in time linear in the block."""
    up, down = powers(len(block) + 1)
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(byte_values(fold_case)[block] * up[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(block: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more entry at the end)."""
    inside = np.zeros(len(block) + 2, dtype=bool)
    np.logical_not(separators()[block], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(block))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and where each row's begin.

    ``words`` holds word hashes and ``first`` each row's first word, as
    ``word_spans`` gives them.  A row with fewer words, but some, has one
    hash: that of its whole sequence.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], made)
    left = np.repeat(counts, made)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    short = left < size
    any_short = bool(short.any())
    for k in range(size):
        part = padded[at + k]
        if any_short:
            part = np.where(short & (left <= k), np.uint64(k + 1), part)
        total = total * np.uint64(MULTIPLIER) + part
    return mix(total), begins


def code_points(block: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block as numbers, and each row's offset among them."""
    points = np.frombuffer(block.tobytes().decode("utf-8", errors="replace").encode("utf-32-le"), dtype=np.uint32)
    if len(points) == len(block):
        return points, offsets
    leads = np.concatenate(([0], np.cumsum((block & 0xC0) != 0x80)))
    return points, leads[offsets]


def ngram_slots(points: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot below ``2**bits`` for every run of ``size`` characters within a row, and where each row's begin."""
    count = max(len(points) - size + 1, 0)
    total = np.full(count, size, dtype=np.uint32)
    for k in range(size):
        total *= np.uint32(0x01000193)
        total += points[k : k + count]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x9E3779B1)
    total >>= np.uint32(32 - bits)
    lengths = np.maximum(np.diff(offsets) - (size - 1), 0)
    begins = np.concatenate(([0], np.cumsum(lengths)))
    if size > 1 and len(lengths) > 1:
        inside = np.ones(count, dtype=bool)
        for k in range(1, size):
            crossing = offsets[1:-1] - k
            inside[crossing[(crossing >= 0) & (crossing < count)]] = False
        # a row shorter than the run can only be crossed, so what is left are whole runs
        total = total[inside]
    return total, begins


def row_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of consecutive entries, from one begin to the next; an empty run sums to 0."""
    out = np.zeros((len(begins) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.diff(begins) > 0
    if full.any():
        out[full] = np.add.reduceat(values, begins[:-1][full], axis=0)
    return out
