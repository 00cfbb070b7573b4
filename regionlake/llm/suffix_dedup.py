"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes holds an anchor: the ``ANCHOR``-byte string with
the smallest hash in it, which its other occurrences hold at the same place.  So
two equal strings lie in the surroundings of equal anchors, and only anchors that
occur twice matter.

* Where two anchors have the same surroundings, all of those repeat: one
  aggregate over hashes finds them, whatever the number of copies.
* Where surroundings differ, as at the ends of a common passage, one of each
  kind goes to a shard chosen by the anchor, and a run-length compressed index
  of the shard (``run_index``) shows the exact matches.
* An anchor with more than ``ANCHOR_PARTS`` different surroundings, such as a
  common phrase, would outgrow its shard.  There, every string of ``LENGTH``
  bytes in the surroundings is hashed, and an aggregate finds those that repeat.

A document is known by a 64-bit hash of its id and text.  Defined results: null
counts as empty; texts under ``LENGTH`` bytes stay whole; rows that repeat both id
and text are occurrences of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.llm.run_index import long_matches
from regionlake.llm.tables import written
from regionlake.llm.textarrays import byte_blocks, byte_values, mix, powers

LENGTH = 200
ANCHOR = 32
MARGIN = LENGTH - ANCHOR
SHARD_PARTS = 10_000
ANCHOR_PARTS = 2_000


def sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The best (``np.minimum`` or ``np.maximum``) of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    onward = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:count], onward[width - 1 : width - 1 + count])


def anchors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: each anchor's row, its hash, that of its surroundings, and where these start."""
    for row, block, offsets in byte_blocks(texts):
        if len(block) < LENGTH:
            continue
        up, down = powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(byte_values(False)[block] * up[: len(block)], out=sums[1:])
        count = len(block) - ANCHOR + 1
        hashes = (sums[ANCHOR:] - sums[:count]) * down[:count]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xFF51AFD7ED558CCD)
        width = MARGIN + 1
        least = sliding(hashes, width, np.minimum, 0xFFFFFFFFFFFFFFFF)
        # a value is the smallest of some window exactly if it equals the largest of its windows' minima
        wide = np.concatenate((np.zeros(MARGIN, np.uint64), least, np.zeros(MARGIN, np.uint64)))
        at = np.flatnonzero(sliding(wide, width, np.maximum, 0)[:count] == hashes)
        owner = np.searchsorted(offsets, at, side="right") - 1
        low, high = offsets[owner], offsets[owner + 1]
        inside = (at + ANCHOR <= high) & (high - low >= LENGTH)
        at, owner, low, high = at[inside], owner[inside], low[inside], high[inside]
        start = np.maximum(at - MARGIN, low)
        end = np.minimum(start + MARGIN + LENGTH, high)
        around = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        yield row + owner, hashes[at].view(np.int64), around.view(np.int64), (start - low).astype(np.int32)


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = batch.column(0).to_numpy()
        for rows, hashes, around, start in anchors(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(documents[rows]), pa.array(hashes), pa.array(around), pa.array(start)], ["doc", "anchor", "around", "start"])


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings that a document sends to each shard, overlapping ones as one part."""
    for batch in batches:
        rows: list[tuple[int, int, int, bytes]] = []
        for doc, text, places in zip(*(batch.column(x) for x in ("doc", "bytes", "places")), strict=True):
            text = text.as_py()
            open_parts: dict[int, list[int]] = {}
            for place in sorted(places.as_py(), key=lambda x: x["start"]):
                shard, start = place["shard"], place["start"]
                end = min(start + MARGIN + LENGTH, len(text))
                part = open_parts.get(shard)
                if part and start < part[1]:
                    part[1] = max(part[1], end)
                    continue
                if part:
                    rows.append((shard, doc.as_py(), part[0], text[part[0] : part[1]]))
                open_parts[shard] = [start, end]
            rows += [(shard, doc.as_py(), low, text[low:high]) for shard, (low, high) in open_parts.items()]
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["shard", "doc", "start", "part"])


def match_shard(shard: pa.Table) -> pa.Table:
    """Where the parts of one shard hold strings that occur in it twice."""
    found = long_matches(shard.column("part").to_pylist(), LENGTH)
    rows = np.array([x[0] for x in found], dtype=np.int64)
    begins = shard.column("start").to_numpy()[rows] if len(rows) else rows
    documents = shard.column("doc").to_numpy()[rows] if len(rows) else rows
    low, high = (begins + np.array([x[k] for x in found], dtype=np.int64) for k in (1, 2))
    return pa.table({"doc": pa.array(documents, pa.int64()), "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32())})


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and hash of every string of ``LENGTH`` bytes in the surroundings that start at ``starts``."""
    for batch in batches:
        for doc, text, starts in zip(*(batch.column(x) for x in ("doc", "bytes", "starts")), strict=True):
            values = byte_values(False)[np.frombuffer(text.as_py(), dtype=np.uint8)]
            up, down = powers(len(values) + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)))
            at = np.unique(starts.values.to_numpy()[:, None] + np.arange(MARGIN + 1))
            at = at[at + LENGTH <= len(values)]
            hashes = mix((sums[at + LENGTH] - sums[at]) * down[at]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc.as_py())), pa.array(at.astype(np.int32)), pa.array(hashes)], ["doc", "start", "window"])


def repeated_windows(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``doc``, ``low`` and ``high`` of the strings that repeat in the surroundings at ``places`` (``doc``, ``start``)."""
    starts = places.groupBy("doc").agg(F.collect_set("start").alias("starts"))
    windows = written(texts.join(starts, "doc").select("doc", "bytes", "starts").mapInArrow(list_windows, "doc long, start int, window long"), "windows")
    origin = F.xxhash64("doc", "start")
    twice = windows.groupBy("window").agg(F.min(origin).alias("one"), F.max(origin).alias("other"))
    twice = written(twice.filter("one != other").select("window"), "repeated-windows")
    return windows.join(twice, "window").select("doc", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``doc`` and ``stretches``, start and end of what repeats; ``texts`` has ``doc`` and ``bytes`` among its columns."""
    listed = written(texts.select("doc", F.col("bytes").cast("string").alias("text")).mapInArrow(list_anchors, "doc long, anchor long, around long, start int"), "anchors")
    origin = F.xxhash64("doc", "start")
    twice = listed.select("anchor", origin.alias("origin")).groupBy("anchor").agg(F.min("origin").alias("one"), F.max("origin").alias("other"))
    # aggregates are written before they are joined, so that Spark can split an anchor that many documents have
    twice = written(twice.filter("one != other").select("anchor"), "repeated-anchors")
    shared = written(listed.join(twice, "anchor").withColumn("origin", origin), "shared-anchors")
    kinds = written(shared.groupBy("anchor", "around").agg(F.min("origin").alias("one"), F.max("origin").alias("other")), "kinds")
    mixed = written(kinds.groupBy("anchor").agg((F.min("around") != F.max("around")).alias("mixed"), (F.count("*") > ANCHOR_PARTS).alias("common")), "mixed-anchors")
    kinds = written(kinds.join(mixed, "anchor"), "marked-kinds")
    known = shared.join(kinds, ["anchor", "around"])
    known = written(known.select("doc", "anchor", "start", "origin", "one", "other", "mixed", "common"), "surroundings")
    end = F.col("start") + MARGIN + LENGTH
    whole = known.filter("one != other").select("doc", F.col("start").alias("low"), end.alias("high"))
    first = known.filter("mixed and origin = one")
    rare = first.filter("not common")
    shards = max(1, -(-rare.count() // SHARD_PARTS))
    places = rare.select("doc", F.struct(F.pmod("anchor", F.lit(shards)).cast("int").alias("shard"), "start").alias("place"))
    places = places.groupBy("doc").agg(F.collect_set("place").alias("places"))
    parts = texts.join(places, "doc").mapInArrow(cut_parts, "shard int, doc long, start int, part binary")
    matched = parts.groupBy("shard").applyInArrow(match_shard, "doc long, low int, high int")
    again = texts.groupBy("doc").count().filter("count > 1").select("doc", F.lit(0).alias("low"), F.lit(2**31 - 1).alias("high"))
    stretches = whole.unionByName(matched).unionByName(repeated_windows(texts, first.filter("common"))).unionByName(again)
    return stretches.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))


def cut_out(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """The bytes outside all stretches, and the number of maximal stretches cut."""
    kept, spans = [], []
    for text, found in zip(texts, stretches, strict=True):
        text, found = text.as_py() or b"", found.as_py() or []
        out, at, cuts = [], 0, 0
        previous = -1
        for low, high in sorted((x["low"], min(x["high"], len(text))) for x in found):
            if low > previous:
                out.append(text[at:low])
                cuts += 1
            previous = at = max(previous, high)
        kept.append(b"".join([*out, text[at:]]))
        spans.append(cuts)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["kept", "spans"])


def without_repeats(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its id, ``n_bytes``, the bytes left (``kept``) and the number of maximal runs removed (``n_spans``)."""
    plain = F.coalesce(F.col(text), F.lit(""))
    texts = frame.select(F.col(key).alias("doc_id"), F.xxhash64(key, plain).alias("doc"), plain.cast("binary").alias("bytes"))
    found = repeated_stretches(texts)
    cut = F.arrow_udf(cut_out, "struct<kept: binary, spans: long>")
    long_enough = F.col("stretches").isNotNull() & (F.length("bytes") >= LENGTH)
    joined = texts.join(found, "doc", "left").withColumn("cut", F.when(long_enough, cut("bytes", "stretches")))
    return joined.select(
        "doc_id", F.length("bytes").cast("long").alias("n_bytes"), F.when(F.col("cut").isNull(), F.col("bytes")).otherwise(F.col("cut.kept")).alias("kept"), F.coalesce("cut.spans", F.lit(0)).cast("long").alias("n_spans")
    )
