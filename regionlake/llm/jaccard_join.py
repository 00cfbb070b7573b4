"""Near duplicates by the Jaccard similarity of word n-grams.

Texts with the same set of shingles are one node.  Nodes that could be similar
are brought together by banded minimum hashes: at similarity 0.85, two texts
have a common band but for one case in 10**14, and at 0.8 but for two in 10**10,
whatever else they share.  The nodes that bands connect form a block of the
document by n-gram incidence matrix, and rows of the product of that block with
its transpose give exact overlap counts.  A row is multiplied only with
documents whose size lets them reach the similarity, and only until all of its
block's documents have their class, so a group of copies is never expanded into
all its pairs.

A block with more than ``CELL_SHINGLES`` shingles is dealt into parts by the size
of the sets.  Only parts whose sizes allow the similarity are multiplied, each
pair on its own, so no task holds more than two parts.

Defined results: letters A-Z are folded, words end at white space; a text with
fewer words than a shingle has one, the whole sequence; a null or empty text has
none and is alone in its class.  Rows that share an id but not a text belong to
the classes of their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlake.llm.tables import written
from regionlake.llm.textarrays import MULTIPLIER, byte_blocks, mix, shingle_hashes, span_hashes, word_spans
from regionlake.operators.graph import connected_components

BANDS, ROWS = 56, 5
CELL_SHINGLES = 1_000_000
LIKENESS_PERCENT = 85


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, block, offsets in byte_blocks(texts):
        starts, ends, first = word_spans(block, offsets)
        shingles, begins = shingle_hashes(span_hashes(block, starts, ends, fold_case=True), first, words)
        for low, high in zip(begins[:-1], begins[1:], strict=True):
            yield np.unique(shingles[low:high])


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Hashes of ``BANDS`` bands of ``ROWS`` minimum hashes each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for low in range(0, len(short), 1024):
        np.minimum(least, (short[low : low + 1024, None] * factors).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(ROWS, BANDS).astype(np.uint64):
        keys = mix(keys * np.uint64(MULTIPLIER) + row)
    return keys.view(np.int64)


def signatures(frame: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``node`` (a hash of the set; null without words) and its bands' ``keys``."""
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                nodes.append(set_hash(shingles) if len(shingles) else None)
                keys.append(band_keys(shingles, factors) if len(shingles) else np.zeros(0, np.int64))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in keys]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists], ["doc_id", "n_shingles", "node", "keys"])

    kind = frame.schema[key].dataType.simpleString()
    return frame.select(key, text).mapInArrow(sign, f"doc_id {kind}, n_shingles long, node long, keys array<long>")


def classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, ascending by size: the first set that links of the given similarity lead to."""
    sizes = np.array([len(x) for x in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    found, left = np.full(len(sets), -1), np.arange(len(sets))
    left_columns, left_begins = columns, begins
    marked = np.zeros(columns.max() + 1, dtype=np.uint8)
    for seed in range(len(sets)):
        if found[seed] >= 0:
            continue
        found[seed], waiting = seed, [seed]
        while waiting:
            row = waiting.pop()
            open_rows = found[left] < 0
            if open_rows.sum() * 2 < len(left):
                keep = np.repeat(open_rows, np.diff(left_begins))
                left, left_columns = left[open_rows], left_columns[keep]
                left_begins = np.concatenate(([0], np.cumsum(sizes[left])))
            low = np.searchsorted(sizes[left] * 100, sizes[row] * percent)
            high = np.searchsorted(sizes[left] * percent, sizes[row] * 100, side="right")
            if low >= high:
                continue
            mine = columns[begins[row] : begins[row + 1]]
            marked[mine] = 1
            part = marked[left_columns[left_begins[low] : left_begins[high]]]
            overlap = np.add.reduceat(part, left_begins[low:high] - left_begins[low], dtype=np.int64)
            marked[mine] = 0
            near = left[low:high][100 * overlap >= percent * (sizes[left[low:high]] + sizes[row] - overlap)]
            near = near[found[near] < 0]
            found[near] = seed
            waiting += near.tolist()
    return found


def dealt_to_cells(blocks: DataFrame, percent: int) -> DataFrame:
    """The cells in which each text of a block is compared: ``doc_id, node, component, one, two``.

    A small block is one cell.  A large one is dealt out by the size of the
    sets, in steps so wide that texts of the given similarity are at most one
    step apart, and each step by hash into parts of about ``CELL_SHINGLES``.
    A cell holds two parts of the same or of neighbouring steps; others have
    nothing to find.
    """
    total = blocks.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    width = max(math.log(100 / percent), 1e-6) * 1.000001
    step = F.when(F.col("total") > CELL_SHINGLES, F.floor(F.log("n_shingles") / width)).otherwise(0)
    stepped = blocks.join(total, "component").select("doc_id", "node", "component", "n_shingles", step.alias("step"))
    parts = stepped.groupBy("component", "step").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("parts"))
    near = parts.select("component", F.explode(F.array(*[F.col("step") + k for k in (-1, 0, 1)])).alias("step"), F.col("step").alias("other_step"), F.col("parts").alias("other_parts"))
    pairs = stepped.join(parts.join(near, ["component", "step"]), ["component", "step"])
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
    mine, other = F.concat_ws(":", "step", F.pmod("node", F.col("parts"))), F.concat_ws(":", "other_step", "other")
    return pairs.select("doc_id", "node", "component", F.least(mine, other).alias("one"), F.greatest(mine, other).alias("two"))


def text_node(text: Column, words: int) -> Column:
    """The ``node`` of a text: a hash of its set of shingles; null without words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([set_hash(x) if len(x) else None for x in shingle_sets(texts, words)], pa.int64())

    return hashed(text)


def text_classes(frame: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = LIKENESS_PERCENT) -> DataFrame:
    """As ``near_duplicates``, with the ``node`` that tells the texts of one id apart."""
    signed = written(signatures(frame, key, text, words), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    banded = nodes.select("node", F.explode("keys").alias("band"))
    least = F.min("node").over(Window.partitionBy("band"))
    meeting = banded.select("node", least.alias("least")).filter("node != least").distinct()
    meeting = written(meeting, "meetings")
    met = meeting.select("node").union(meeting.select("least")).distinct()
    blocks = connected_components(met, meeting.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    blocks = blocks.join(nodes.select("node", "doc_id", "n_shingles"), "node")
    cells = dealt_to_cells(blocks, percent)

    def multiply(cell: pa.Table) -> pa.Table:
        sets = {}
        for node, shingles in zip(cell.column("node").to_pylist(), shingle_sets(cell.column("text"), words), strict=True):
            if len(shingles) and set_hash(shingles) == node:
                sets[node] = shingles
        order = sorted(sets, key=lambda node: (len(sets[node]), node))
        if len(order) < 2:
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        found = classes([sets[node] for node in order], percent)
        numbers = np.array(order, dtype=np.int64)
        linked = found != np.arange(len(found))
        return pa.table({"src": numbers[linked], "dst": numbers[found[linked]]})

    texts = frame.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(cells, "doc_id")
    links = texts.groupBy("component", "one", "two").applyInArrow(multiply, "src long, dst long")
    links = written(links, "links")
    joined = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    rows = signed.select("doc_id", "n_shingles", "node").join(joined.select("node", "component"), "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    smallest = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", "node", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(frame: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = LIKENESS_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id that links lead to.

    Documents link when ``percent`` per cent of their joint shingles are common to both, or more.
    """
    return text_classes(frame, key, text, words, percent).select("doc_id", "n_shingles", "component_id")
