"""Line deduplication by pairwise alignment.

A passage counts from ``least_words`` words on, and so does any that has a line
of ``line_words`` words.  The shortest such runs of whole lines that start or end
with a line are its seeds, so any two documents with a common passage have a
common seed for each of its lines.  A document is aligned only with the first
document that holds each of its seeds, never with all, so a seed that a third of
all documents share costs each of them one alignment.

The alignment is a patience diff: lines that occur once on either side, in their
longest common order, are its fixed points, and equal neighbours extend them.
Where no such line exists, the rarest common lines take their place.  Common
passages go from the later document.  An alignment keeps one common order, so
what is left of the later document's seeds is aligned again until none is common:
passages in another order go too, and a passage that is aligned once goes wherever
the later document repeats it.

Documents follow each other by id; rows with the same id are not compared.  Lines
end at a line feed; blank lines count for nothing and go with the block around
them.  Defined results: null and empty texts stay as they are; a document that
repeats an earlier one whole becomes empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.llm.tables import unused, written
from regionlake.llm.textarrays import MULTIPLIER, byte_blocks, mix, powers, span_hashes, word_spans

LEAST_WORDS, LINE_WORDS = 30, 10


def text_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, a hash and the number of words of every line that isn't blank."""
    for _, block, offsets in byte_blocks(texts):
        feeds = np.flatnonzero(block == 10)
        starts = np.union1d(offsets[:-1], feeds + 1)
        starts = starts[starts < len(block)]
        ends = np.append(starts[1:], len(block))[: len(starts)]
        words = word_spans(block, offsets)[0]
        counts = np.searchsorted(words, ends) - np.searchsorted(words, starts)
        closed = ends - (block[ends - 1] == 10)
        filled = counts > 0
        starts, counts = starts[filled], counts[filled]
        hashes = span_hashes(block, starts, closed[filled])
        first = np.searchsorted(starts, offsets)
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield hashes[low:high], counts[low:high]


def seeds(lines: np.ndarray, words: np.ndarray, least_words: int, line_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest passages that start or end with each line."""
    count = len(lines)
    up, down = powers(count + 1)
    place = np.arange(count)
    sums = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    following = np.minimum.accumulate(np.where(words >= line_words, place, count)[::-1])[::-1]
    previous = np.maximum.accumulate(np.where(words >= line_words, place, -1))
    ends = np.minimum(np.searchsorted(sums, sums[:-1] + least_words), following + 1)
    starts = np.maximum(np.searchsorted(sums, sums[1:] - least_words, side="right") - 1, previous)
    onward, back = ends <= count, starts >= 0
    both = np.unique(np.concatenate((place[onward] * (count + 1) + ends[onward], starts[back] * (count + 1) + place[back] + 1)))
    starts, ends = both // (count + 1), both % (count + 1)
    chained = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines * up[:count], dtype=np.uint64)))
    return starts, ends, mix((chained[ends] - chained[starts]) * down[starts])


def whole_hash(lines: np.ndarray) -> int:
    """One number for a text's sequence of lines."""
    return int(mix(np.array([(lines * powers(len(lines))[0][: len(lines)]).sum(dtype=np.uint64)]) * np.uint64(MULTIPLIER)).view(np.int64)[0])


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs, ascending by the first number, in which the second ascends too."""
    tops: list[int] = []
    at: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        back[k] = at[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        at[pile : pile + 1] = [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(one: list[int], two: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal lines, ascending on both sides: a patience diff."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(one), 0, len(two))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and one[a] == two[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and one[b - 1] == two[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        left, right = Counter(one[a:b]), Counter(two[c:d])
        times = {line: max(n, right[line]) for line, n in left.items() if line in right}
        if not times:
            continue
        rarest = min(times.values())
        place: dict[int, int] = {}
        for k in range(d - 1, c - 1, -1):
            place[two[k]] = k
        taken, pairs = set(), []
        for k in range(a, b):
            if times.get(one[k]) == rarest and one[k] not in taken:
                taken.add(one[k])
                pairs.append((k, place[one[k]]))
        fixed = longest_rise(pairs)
        found += fixed
        for (p, q), (r, s) in zip([(a - 1, c - 1), *fixed], [*fixed, (b, d)], strict=True):
            gaps.append((p + 1, r, q + 1, s))
    return sorted(found)


def inside(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` lines lie in one of the runs."""
    return np.cumsum(np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1))[:count] > 0


def common_blocks(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], least_words: int, line_words: int) -> list[tuple[int, int]]:
    """Runs of lines of ``two``, as (first, end), that lie in passages of ``one``; both are hashes and numbers of words of lines."""
    count = len(two[0])
    starts, ends, marks = seeds(*two, least_words, line_words)
    first_starts, first_ends, first_marks = seeds(*one, least_words, line_words)
    shared, first_shared = np.isin(marks, first_marks), np.isin(first_marks, marks)
    starts, ends, marks = starts[shared], ends[shared], marks[shared]
    # lines outside common seeds only get in the way
    places = np.flatnonzero(inside(first_starts[first_shared], first_ends[first_shared], len(one[0])))
    earlier = one[0][places].tolist()
    gone = np.zeros(count, dtype=bool)
    while len(starts):
        waiting = np.flatnonzero(inside(starts, ends, count))
        pairs = np.array(align(earlier, two[0][waiting].tolist()), dtype=np.int64).reshape(-1, 2)
        pairs = np.stack((places[pairs[:, 0]], waiting[pairs[:, 1]]), axis=1)
        last = np.append(np.flatnonzero((np.diff(pairs, axis=0) != 1).any(axis=1)), len(pairs) - 1)
        reach = np.zeros(count, dtype=np.int64)
        reach[pairs[:, 1]] = pairs[last[np.searchsorted(last, np.arange(len(pairs)))], 1] + 1
        found = np.isin(marks, marks[reach[starts] >= ends])
        if not found.any():
            # lines that occur elsewhere too can break up every seed; these are common all the same
            found[:] = True
        gone |= inside(starts[found], ends[found], count)
        kept = np.concatenate(([0], np.cumsum(~gone)))
        left = kept[ends] > kept[starts]
        starts, ends, marks = starts[left], ends[left], marks[left]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def repeated_blocks(frame: DataFrame, key: str, text: str, least_words: int, line_words: int) -> DataFrame:
    """``doc_id`` and ``blocks``: the runs of lines that an earlier document has too, with the hash of the text's lines."""
    kind = frame.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x.view(np.int64), n, whole_hash(x), np.unique(seeds(x, n, least_words, line_words)[2]).view(np.int64)) for x, n in text_lines(batch.column(1))]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lines", "words", "whole", "seeds"])

    signed = frame.filter(F.col(key).isNotNull()).select(key, text)
    signed = written(signed.mapInArrow(sign, f"doc_id {kind}, lines array<long>, words array<int>, whole long, seeds array<long>"), "lines")
    held = signed.select("doc_id", "whole", F.explode("seeds").alias("seed"))
    first = held.groupBy("seed").agg(F.min(F.struct("doc_id", "whole")).alias("first"), F.max("doc_id").alias("last"))
    first = first.filter(F.col("first.doc_id") < F.col("last")).select("seed", "first")
    pairs = held.join(first, "seed").filter(F.col("first.doc_id") < F.col("doc_id"))
    pairs = pairs.select("doc_id", "whole", F.col("first.doc_id").alias("first_id"), F.col("first.whole").alias("first_whole")).distinct()
    texts = signed.dropDuplicates(["doc_id", "whole"]).select("doc_id", "whole", "lines", "words")
    earlier = texts.select(F.col("doc_id").alias("first_id"), F.col("whole").alias("first_whole"), F.col("lines").alias("first_lines"), F.col("words").alias("first_words"))
    both = pairs.join(earlier, ["first_id", "first_whole"]).join(texts, ["doc_id", "whole"]).select("doc_id", "whole", "first_lines", "first_words", "lines", "words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wholes, lows, highs = [], [], [], []
            for row, *columns in zip(range(batch.num_rows), *batch.columns[2:], strict=True):
                first_lines, first_words, lines, words = (x.values.to_numpy() for x in columns)
                for low, high in common_blocks((first_lines.view(np.uint64), first_words), (lines.view(np.uint64), words), least_words, line_words):
                    ids.append(row)
                    lows.append(low)
                    highs.append(high)
            taken = pa.array(ids, pa.int64())
            wholes = batch.column(1).take(taken)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), wholes, pa.array(lows, pa.int32()), pa.array(highs, pa.int32())], ["doc_id", "whole", "low", "high"])

    blocks = both.mapInArrow(compare, f"doc_id {kind}, whole long, low int, high int")
    return blocks.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("whole", "low", "high")).alias("blocks"))


def without_blocks(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    """The texts without their blocks, and how many lines went."""
    kept, removed = [], []
    for k, (text, runs) in enumerate(zip(texts, blocks, strict=True)):
        text, runs = text.as_py(), runs.as_py()
        gone: set[int] = set()
        if text and runs:
            whole = whole_hash(next(text_lines(texts.slice(k, 1)))[0])
            for run in runs:
                if run["whole"] == whole:
                    gone.update(range(run["low"], run["high"]))
        if gone:
            out, at = [], 0
            for line in text.split("\n"):
                blank = not line.strip(" \t\r\x0b\x0c")
                if at - blank not in gone:
                    out.append(line)
                at += not blank
            text = "\n".join(out) if len(gone) < at else ""
        kept.append(text)
        removed.append(len(gone))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "removed_lines"])


def drop_repeated_blocks(frame: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """``frame`` with the passages of earlier documents cut from ``text``, and the number of lines cut in ``removed_lines``.

    A text of which every line goes is empty.  A column ``removed_lines`` of ``frame`` is replaced.
    """
    frame = frame.drop("removed_lines")
    of, found, cut = unused(frame, "of", "found", "cut")
    blocks = repeated_blocks(frame, key, text, least_words, line_words).select(F.col("doc_id").alias(of), F.col("blocks").alias(found))
    # not deterministic: else a filter on the result would have it computed twice, by two Python workers a task
    without = F.arrow_udf(without_blocks, "struct<text: string, removed_lines: int>").asNondeterministic()
    joined = frame.join(blocks, F.col(key) == F.col(of), "left")
    joined = joined.withColumn(cut, F.when(F.col(found).isNotNull(), without(F.col(text), F.col(found))))
    columns = [F.when(F.col(cut).isNull(), F.col(x)).otherwise(F.col(cut)["text"]).alias(x) if x == text else F.col(x) for x in frame.columns]
    return joined.select(*columns, F.coalesce(F.col(cut)["removed_lines"], F.lit(0)).alias("removed_lines"))
