"""Deduplication operators against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from regionlake.llm import exact_dedup, jaccard_join, line_dedup, suffix_dedup
from regionlake.llm.run_index import long_matches
from tests.llm.conftest import prose


def as_set(found) -> list[str]:
    return sorted(str(tuple(row)) for row in found)


def test_exact_copies_match_sql(spark, documents, rows, nothing):
    table = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "n_chars"]).astype({"doc_id": "Int64"})
    connection = duckdb.connect()
    connection.register("documents", table)
    expected = connection.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert as_set(exact_dedup.exact_copies(documents).collect()) == as_set(expected)
    assert exact_dedup.exact_copies(nothing).count() == 0


def components(texts: list[str | None], percent: int) -> list[tuple[int, int]]:
    """Set size and first linked row of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets.append({tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set())
    owner = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    owner[a] = owner[b] = min(owner[a], owner[b])
    return [(len(x), owner[k]) for k, x in enumerate(sets)]


def test_near_duplicates_match_all_pairs(spark, nothing):
    texts = [None, "", "a b", "A  b", "a b c", "x" * 3000]
    for group in range(6):
        words = prose(group, 120).split()
        for copy in range(6):
            draw = random.Random(copy)
            changed = [draw.choice(["zz", "yy"]) if draw.random() < 0.01 * copy else word for word in words]
            texts.append(" ".join(changed[: len(changed) - 3 * copy]))
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(x)[1:] for x in sorted(found.collect())] == components(texts, 85)
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_a_block_dealt_into_parts_gives_the_same_classes(spark, documents, monkeypatch):
    whole = as_set(jaccard_join.near_duplicates(documents).collect())
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 50)
    assert as_set(jaccard_join.near_duplicates(documents).collect()) == whole


def test_sizes_that_cannot_match_are_not_missed(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 300)
    words = prose(5, 400).split()
    texts = [" ".join(words[:length]) for length in (400, 345, 300, 290, 240, 230, 150, 140, 120, 100, 84, 40, 30)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(x)[1:] for x in sorted(found.collect())] == components(texts, 85)


def test_lines_of_earlier_documents_go(documents, rows, nothing):
    found = defaultdict(list)
    for row in line_dedup.drop_repeated_blocks(documents).collect():
        found[row.doc_id].append((row.text, row.removed_lines))
    assert found[0] == [(rows[0][1], 0)]
    assert found[1] == [("", 20)]
    assert (prose(3, 90), 6) in found[5] and (prose(5, 50), 0) in found[5]
    for k in (6, 7, 8, 9, 10, 11, 12, 13, 14, 15, None):
        assert all(removed == 0 for _, removed in found[k])
    assert len(found[4]) == 2 and found[6] == [(None, 0)]
    assert line_dedup.drop_repeated_blocks(nothing).count() == 0


def test_a_single_line_of_an_earlier_document_goes(spark):
    line, short = prose(50, 10), prose(51, 9)
    texts = ["\n".join((prose(60 + k, 40), line, prose(70 + k, 9), short, prose(80 + k, 40))) for k in range(3)]
    found = line_dedup.drop_repeated_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(row) for row in found) == [(0, texts[0], 0), *((k, texts[k].replace(line + "\n", ""), 1) for k in (1, 2))]


def common_lines(one: list[int], two: list[int], words: dict[int, int]) -> set[int]:
    """Places in ``two`` that lie in passages of ``one``, by trying all runs."""
    runs = {tuple(one[a:b]) for a in range(len(one)) for b in range(a + 1, len(one) + 1)}
    out: set[int] = set()
    for a in range(len(two)):
        for b in range(a + 1, len(two) + 1):
            sizes = [words[x] for x in two[a:b]]
            if tuple(two[a:b]) in runs and (sum(sizes) >= 30 or max(sizes) >= 10):
                out.update(range(a, b))
    return out


def blocks(one: list[int], two: list[int], words: dict[int, int]) -> set[int]:
    sides = [(np.array(x, dtype=np.uint64), np.array([words[line] for line in x], dtype=np.int32)) for x in (one, two)]
    return {k for low, high in line_dedup.common_blocks(*sides, 30, 10) for k in range(low, high)}


def test_swapped_and_doubled_passages_go():
    words = dict.fromkeys(range(1, 9), 4) | {20: 40, 30: 40}
    assert blocks([20, 1, 30], [30, 2, 20, 3, 20], words) == {0, 2, 4}
    # two short common lines come in another order than the long passage
    assert blocks([20, 1, 2, 3, 4], [2, 3, 5, 20, 6], words) == {3}


def test_common_passages_match_all_runs():
    draw = random.Random(2)
    for _ in range(1500):
        words = {line: draw.choice([1, 4, 8, 9, 9, 9, 12]) for line in range(1, 9)}
        pieces = [draw.choices(range(1, 9), k=draw.randint(1, 6)) for _ in range(4)]
        one, two = ([line for piece in draw.choices(pieces, k=draw.randint(1, 4)) for line in piece] for _ in range(2))
        assert blocks(one, two, words) == common_lines(one, two, words)


def test_alignment_keeps_order_and_finds_moved_edges():
    assert line_dedup.align([1, 2, 3, 4, 5], [1, 9, 3, 4, 8, 5]) == [(0, 0), (2, 2), (3, 3), (4, 5)]
    assert line_dedup.align([7, 7, 1, 7], [2, 7, 7, 3]) == [(0, 1), (1, 2)]
    assert line_dedup.align([], [1]) == []


def covered(texts: list[bytes], length: int) -> list[list[bool]]:
    """Which bytes lie in strings that start at two places, by listing all strings."""
    counts = Counter(text[k : k + length] for text in texts for k in range(len(text) - length + 1))
    out = [[False] * len(text) for text in texts]
    for text, marks in zip(texts, out, strict=True):
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                marks[k : k + length] = [True] * length
    return out


def test_run_index_finds_all_long_matches():
    draw = random.Random(1)
    for _ in range(200):
        pieces = [bytes(draw.choices(b"ab\x00", k=draw.randint(1, 30))) for _ in range(4)]
        texts = [b"".join(draw.choices(pieces, k=draw.randint(1, 4))) for _ in range(draw.randint(1, 6))]
        marks = [[False] * len(text) for text in texts]
        for part, low, high in long_matches(texts, 9):
            marks[part][low:high] = [True] * (high - low)
        assert marks == covered(texts, 9)


def test_long_repeats_match_brute_force(documents, rows, nothing):
    texts = [(row[1] or "").encode() for row in rows]
    expected = []
    for row, text, marks in zip(rows, texts, covered(texts, 200), strict=True):
        kept = bytes(byte for byte, gone in zip(text, marks, strict=True) if not gone)
        spans = sum(gone and not before for gone, before in zip(marks, [False, *marks], strict=False))
        expected.append((row[0], len(text), hashlib.sha256(kept).hexdigest(), spans))
    found = suffix_dedup.without_repeats(documents).collect()
    assert as_set((x.doc_id, x.n_bytes, hashlib.sha256(x.kept).hexdigest(), x.n_spans) for x in found) == as_set(expected)
    assert suffix_dedup.without_repeats(nothing).count() == 0


def test_a_common_phrase_in_many_surroundings_is_not_indexed_at_once(spark, monkeypatch):
    # of 36, 150 and 230 bytes: the last one is long enough to go, and some texts share what follows it
    phrases = [prose(40 + k, 80)[:size] for k, size in enumerate((36, 150, 230))]
    texts = [prose(100 + k, 50) + phrases[k % 3] + prose(200 + k // 6, 50) for k in range(36)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [bytes(byte for byte, gone in zip(text.encode(), marks, strict=True) if not gone) for text, marks in zip(texts, covered([x.encode() for x in texts], 200), strict=True)]
    sizes = spark.sparkContext.accumulator(0)
    match_shard = suffix_dedup.match_shard

    def counted(shard: pa.Table) -> pa.Table:
        sizes.add(shard.num_rows)
        return match_shard(shard)

    monkeypatch.setattr(suffix_dedup, "match_shard", counted)
    monkeypatch.setattr(suffix_dedup, "ANCHOR_PARTS", 1)
    found = suffix_dedup.without_repeats(frame).collect()
    assert [bytes(row.kept) for row in sorted(found)] == expected
    assert sizes.value == 0
