"""Byte-level BPE: texts to token ids and back.

Each piece of a text (a word with its leading space, a number, a run of marks
or of white space) is merged on its own.  The ranks of its adjacent pairs are
the leaves of a segment tree, 32 to a node, whose inner nodes hold minima: the
root names the lowest rank, a walk to the first child that has it finds the
leftmost pair, and a merge changes three leaves, each in logarithmic time.  So a
piece of n bytes takes O(n log n), however long it is; a word is one node.

Texts are cut into pieces with numpy, a block of rows at once.  The distinct pieces
of a block that have up to ``SHORT`` bytes are merged together: they are the rows of
a matrix, and each step makes the next merge of every row.

Defined results: a null or empty text has no tokens, and no tokens decode to
the empty text.  Special tokens' strings in a text become those tokens.  Bytes
that are not UTF-8 decode to the replacement character.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from regionlake.llm.textarrays import byte_blocks

OTHER, LETTER, NUMBER, BLANK = range(4)
# English endings that are pieces of their own after an apostrophe
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
NO_MERGE = 1 << 60
ID_BITS = 32
FAN = 32
SHORT = 64
# bytes of text whose pieces are merged together: the larger, the fewer are distinct
BLOCK = 1 << 19
NO_RANK = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it prints, else the next free one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(256 + k): byte for k, byte in enumerate(others)}


@cache
def character_kinds() -> np.ndarray:
    """The kind of every character, by its number."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def piece_starts(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which characters begin a piece; no piece crosses an edge.

    A run of one kind is a piece, with a space before it.  Of other white
    space before it, the last character is a piece of its own.
    """
    size = len(points)
    kinds = character_kinds()[points]
    edge = np.zeros(size + 4, bool)
    edge[edges] = True
    edge[size:] = True
    starts = edge.copy()
    starts[1:size] |= kinds[1:] != kinds[:-1]
    blank = kinds == BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~edge[1:size])
    starts[last] = True
    starts[last[points[last] == ord(" ")] + 1] = False
    marks = np.flatnonzero((points == ord("'")) & starts[:size])
    marks = marks[~edge[marks + 1]]
    after = points[marks + 1]
    short = marks[np.isin(after, [ord(x) for x in SHORT_ENDINGS])]
    pairs = marks[~edge[marks + 2]]
    found = points[pairs + 1].astype(np.uint64) << np.uint64(32) | points[pairs + 2]
    long = pairs[np.isin(found, np.array([ord(a) << 32 | ord(b) for a, b in LONG_ENDINGS], np.uint64))]
    starts[np.concatenate((short, long)) + 1] = False
    starts[np.concatenate((short + 2, long + 3))] = True
    return starts[:size]


class Tokens:
    """The bytes that each token stands for, read from the text of a ``tokenizer.json`` file: all that decoding needs."""

    def __init__(self, definition: str):
        self.read(json.loads(definition))

    def read(self, parts: dict) -> None:
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        self.special = {token["content"]: token["id"] for token in parts.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            known = all(letter in letters for letter in token)
            self.token_bytes[number] = bytes(letters[x] for x in token) if known else token.encode()
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.table = pa.array(self.token_bytes, pa.binary())

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list gives the empty text."""
        parts = self.table.take(lists.flatten())
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
        offsets, data = np.frombuffer(parts.buffers()[1], np.int32), parts.buffers()[2]
        places = offsets[ends] if len(parts) else np.zeros(len(ends), np.int32)
        joined = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(places), data or pa.py_buffer(b"")])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", errors="replace") for x in joined.to_pylist()], pa.string())


class Bpe(Tokens):
    """A byte-level BPE vocabulary with its merges."""

    def read(self, parts: dict) -> None:
        super().read(parts)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in parts["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[left] << ID_BITS | vocabulary[right], len(self.merged))
            self.merged.append(vocabulary[left + right])
        self.letter_ids, self.merged_ids = np.array(self.byte_ids, np.int32), np.array(self.merged, np.int32)
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = pairs.argsort()
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.fromiter(self.ranks.values(), np.int32, len(self.ranks))[order], NO_RANK)
        self.letter_ranks = self.rank(self.letter_ids[:, None], self.letter_ids[None, :])
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, names)))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; ``NO_RANK`` if it never merges."""
        pairs = left.astype(np.int64) << ID_BITS | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge_short(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many pieces, one after the other, and how many each has.

        Each row of ``letters`` begins with the ``sizes`` bytes of its piece.
        """
        sizes, width = sizes.copy(), letters.shape[1]
        ids = self.letter_ids[letters]
        ranks = np.where(np.arange(1, width) < sizes[:, None], self.letter_ranks[letters[:, :-1], letters[:, 1:]], NO_RANK)
        out, left = ids.copy(), np.arange(len(ids))
        while ranks.size:
            place = ranks.argmin(1)
            lowest = ranks[np.arange(len(ranks)), place]
            more = lowest != NO_RANK
            out[left[~more], : ids.shape[1]] = ids[~more]
            left, ids, ranks, place, lowest = left[more], ids[more], ranks[more], place[more], lowest[more]
            sizes[left] -= 1
            columns = np.arange(ids.shape[1] - 1)
            kept = columns + (columns >= place[:, None])
            ids, ranks = np.take_along_axis(ids, kept, 1), np.take_along_axis(ranks, kept[:, :-1], 1)
            rows = np.arange(len(ids))
            ids[rows, place] = self.merged_ids[lowest]
            for row, at in ((rows[place > 0], place[place > 0] - 1), (rows, place)):
                inside = at + 1 < sizes[left[row]]
                row, at = row[inside], at[inside]
                ranks[row, at] = self.rank(ids[row, at], ids[row, at + 1])
        out[left, : ids.shape[1]] = ids
        return out[np.arange(width) < sizes[:, None]], sizes

    def merge_pieces(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces, and for each where its own begin and how many they are."""
        places = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        lengths = np.diff(places)
        begins, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        parts, total, shorter = [], 0, 0
        for width in (4, 8, 16, 32, SHORT):
            rows = np.flatnonzero((lengths > shorter) & (lengths <= width))
            letters = data[np.minimum(places[rows, None] + np.arange(width), len(data) - 1)]
            ids, sizes[rows] = self.merge_short(letters, lengths[rows])
            begins[rows] = total + np.cumsum(sizes[rows]) - sizes[rows]
            parts.append(ids)
            total, shorter = total + len(ids), width
        for row in np.flatnonzero(lengths > SHORT).tolist():
            ids = np.frombuffer(self.merge(data[places[row] : places[row + 1]].tobytes()), np.int32)
            begins[row], sizes[row] = total, len(ids)
            parts.append(ids)
            total += len(ids)
        return np.concatenate(parts), begins, sizes

    def merge(self, piece: bytes) -> bytes:
        """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
        ids = [self.byte_ids[byte] for byte in piece]
        n = len(ids)
        rank, merged = self.ranks.get, self.merged
        leaves = [rank(left << ID_BITS | right, NO_MERGE) for left, right in zip(ids, ids[1:])]
        tree = [leaves]
        while len(tree[-1]) > FAN:
            below = tree[-1]
            tree.append([min(below[k : k + FAN]) for k in range(0, len(below), FAN)])
        top, inner = tree[-1], tree[-2::-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while top and (lowest := min(top)) != NO_MERGE:
            at = top.index(lowest)
            for level in inner:
                at = level.index(lowest, at * FAN)
            gone, previous = after[at], before[at]
            following = after[at] = after[gone]
            joined = ids[at] = merged[lowest]
            if following < n:
                before[following] = at
                leaves[at] = rank(joined << ID_BITS | ids[following], NO_MERGE)
                leaves[gone] = NO_MERGE
            else:
                leaves[at] = NO_MERGE
            if previous >= 0:
                leaves[previous] = rank(ids[previous] << ID_BITS | joined, NO_MERGE)
            if inner:
                for node in {previous // FAN, at // FAN, gone // FAN}:
                    for below, level in zip(tree, tree[1:]):
                        if node < 0:
                            break
                        level[node] = min(below[node * FAN : node * FAN + FAN])
                        node //= FAN
        out, at = array("i"), 0
        while at < n:
            out.append(ids[at])
            at = after[at]
        return out.tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        parts, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, block, offsets in byte_blocks(texts, BLOCK):
            ids, begins = self.encode_block(block, offsets)
            parts.append(ids)
            lengths.append(np.diff(begins))
        ends = np.cumsum(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))

    def encode_block(self, block: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a block of texts in a row, and where each text's begin."""
        if len(block) == 0:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        data = block.tobytes()
        text = data.decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        leads = None if len(points) == len(block) else np.append(np.flatnonzero((block & 0xC0) != 0x80), len(block))
        rows = offsets if leads is None else np.searchsorted(leads, offsets)
        spans = self.special_spans(text, rows) if any(token in text for token in self.special) else []
        starts = piece_starts(points, np.concatenate((rows, np.array(spans, np.int64).ravel())))
        for low, high in spans:
            starts[low + 1 : high] = False
        begins = np.flatnonzero(starts)
        places = np.append(begins, len(points))
        places = (places if leads is None else leads[places]).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        merged, firsts, sizes = self.merge_pieces(pieces.dictionary)
        if spans:
            names = pieces.dictionary.to_pylist()
            special = [(row, self.special[name]) for row, name in enumerate(names) if name in self.special]
            for row, number in special:
                firsts[row], sizes[row] = len(merged), 1
                merged = np.append(merged, np.int32(number))
        which = pieces.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        ids = merged[np.repeat(firsts[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(begins, rows)]

    def special_spans(self, text: str, rows: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens stand in texts that begin at ``rows``."""
        return [
            (low + found.start(), low + found.end())
            for low, high in zip(rows[:-1].tolist(), rows[1:].tolist())
            for found in self.specials.finditer(text[low:high])
        ]


def encode(spark: SparkSession, definition: str, text: Column) -> Column:
    """The token ids of a text column, as an array of int.

    ``definition`` is the content of a ``tokenizer.json`` file of kind
    byte-level BPE.  It is read once, here, and its tables are broadcast: they
    take a small part of the memory that reading it takes.
    """
    shared = spark.sparkContext.broadcast(Bpe(definition))

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.value
        for texts in batches:
            yield bpe.encode(texts)

    return run(text)


def decode(spark: SparkSession, definition: str, ids: Column) -> Column:
    """The text that a column of token ids stands for; null ids give the empty text."""
    shared = spark.sparkContext.broadcast(Tokens(definition))

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value
        for lists in batches:
            yield tokens.decode_all(lists)

    return run(ids)
