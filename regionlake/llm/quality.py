"""Quality classifier: naive Bayes support vectors over character n-grams.

A text's features are indicators: which n-gram slots occur in it, and whether a
word follows itself three times over (slot 0).  ``fit``
scales each by the log-ratio of its counts in good and bad texts, then fits a
linear hinge-loss model to them by dual coordinate descent, on a bounded sample
of labelled texts.  A fifth of the sample is held back to turn margins into
probabilities.  ``score`` broadcasts the weights, whose number is fixed.

Defined results: a null text counts as empty; an empty text has no feature and
gets the score of the model's bias.  If the sample lacks good or bad texts,
every score is the share of good ones (0.5 without any labelled text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.llm.sampling import bounded_sample
from regionlake.llm.textarrays import byte_blocks, code_points, ngram_slots, row_sums, span_hashes, word_spans

SIZES = (1, 2, 3)
BITS = 13
SAMPLE_ROWS = 8_000
ROWS_AT_ONCE = 256
# value of the constant feature: the larger, the less the bias is held down
CONSTANT = 8.0


@dataclass(frozen=True)
class QualityModel:
    """A weight for each n-gram slot; probability = logistic(slope * margin + shift)."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def stuttering(block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each row has the same word four times in a row."""
    starts, ends, first = word_spans(block, offsets)
    words = span_hashes(block, starts, ends)
    same = words[1:] == words[:-1]
    at = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) if len(same) > 2 else np.zeros(0, np.int64)
    row = np.searchsorted(first, at, side="right") - 1
    out = np.zeros(len(offsets) - 1, dtype=bool)
    out[row[at + 3 < first[row + 1]]] = True
    return out


def indicators(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, the distinct slots of each row, and where each row's begin."""
    for first, block, offsets in byte_blocks(texts):
        stutters = stuttering(block, offsets)
        points, offsets = code_points(block, offsets)
        for low in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            part = offsets[low : low + ROWS_AT_ONCE + 1]
            here = points[part[0] : part[-1]]
            seen = np.zeros((len(part) - 1) << BITS, dtype=bool)
            for size in SIZES:
                slots, begins = ngram_slots(here, part - part[0], size, BITS)
                seen[np.repeat(np.arange(len(part) - 1) << BITS, np.diff(begins)) + np.maximum(slots, 1)] = True
            seen[:: 1 << BITS] = stutters[low : low + len(part) - 1]
            found = np.flatnonzero(seen)
            begins = np.searchsorted(found, np.arange(len(part)) << BITS)
            yield first + low, found & ((1 << BITS) - 1), begins


def descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, passes: int, seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights of the scaled indicators and the bias that minimise |w|^2 / 2 + cost * hinge losses."""
    weights, bias = np.zeros(len(ratio)), 0.0
    duals, values = np.zeros(len(rows)), [ratio[x] for x in rows]
    curvature = [float(v @ v) + CONSTANT**2 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - slope / curvature[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step * CONSTANT**2
                duals[i] = dual
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method with a little shrinkage."""
    design, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (p - good) + 0.1 * (at - [1.0, 0.0])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        at = at - np.linalg.solve(curve, gradient)
    return max(float(at[0]), 1e-3), float(at[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", cost: float = 0.1, passes: int = 12) -> QualityModel:
    """Learn from labelled texts (1 good, 0 bad); pass a bounded table, as ``labelled_sample`` gives."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, found, begins in indicators(batch.column(0)):
                rows += [x.astype(np.uint16).tobytes() for x in np.split(found, begins[1:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["slots", "good"])

    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("good")).filter("good in (0, 1)")
    taken = sorted((x.slots, x.good) for x in known.mapInArrow(extract, "slots binary, good int").collect())
    order = np.random.default_rng(0).permutation(len(taken))
    rows = [np.frombuffer(taken[i][0], dtype=np.uint16) for i in order]
    good = np.array([taken[i][1] for i in order], dtype=float)
    nothing = np.zeros(1 << BITS)
    if len(set(good)) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(nothing, 0.0, 1.0, float(np.log(share / (1 - share))))
    held = len(rows) // 5 if len(set(good[: len(rows) // 5])) == 2 and len(set(good[len(rows) // 5 :])) == 2 else 0
    counts = [nothing + 1, nothing + 1]
    for row, kind in zip(rows[held:], good[held:], strict=True):
        counts[int(kind)][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = descend(rows[held:], 2 * good[held:] - 1, ratio, cost, passes)
    weights *= ratio
    margins = np.array([weights[x].sum() + bias for x in (rows[:held] if held else rows)])
    slope, shift = calibrate(margins, good[:held] if held else good)
    return QualityModel(weights, bias, slope, shift)


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of about ``rows`` labelled documents at most; a document labelled twice counts twice."""
    few = bounded_sample(labels.select(key, label).dropna(), rows)
    return documents.select(key, text).join(F.broadcast(few), key).select(text, label)


def score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for texts in batches:
            out = np.full(len(texts), fitted.bias)
            for row, found, begins in indicators(texts):
                out[row : row + len(begins) - 1] += row_sums(fitted.weights[found], begins)
            yield pa.array(1 / (1 + np.exp(-np.clip(fitted.slope * out + fitted.shift, -30, 30))))

    return run(text)
