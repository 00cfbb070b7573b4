"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts the n-grams of a bounded sample of labelled texts and turns them
into one matrix of log-probabilities (n-gram slots x languages).  ``predict``
broadcasts that matrix, whose size is fixed by ``bits``, and adds up the rows
that a text's n-grams select, a block of texts at a time.

Characters that are not letters count as one and the same separator, and case
is folded.  Defined results: a null text, or one without a letter, is ``und``
with score 0; of equally likely languages the first in alphabetical order wins;
without any labelled text every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.llm.sampling import bounded_sample
from regionlake.llm.textarrays import byte_blocks, code_points, ngram_slots, row_sums

UNKNOWN = "und"
SIZES = (1, 2, 3)
SAMPLE_ROWS = 10_000
COUNTING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram slots by language; ``prior`` holds those of the languages."""

    languages: list[str]
    prior: np.ndarray
    slots: np.ndarray
    bits: int


@cache
def _letters() -> np.ndarray:
    """Every character's lower-case letter; 0 for what is no letter."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for number in range(0x110000):
        letter = chr(number)
        if letter.isalpha():
            lower = letter.lower()
            out[number] = ord(lower) if len(lower) == 1 else number
    return out


def _slots(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each block: its first row, whether each row has a letter, and the slots of each n-gram size."""
    for row, block, offsets in byte_blocks(texts):
        points, offsets = code_points(block, offsets)
        letters = _letters()[points]
        lettered = row_sums(letters > 0, offsets) > 0
        yield row, lettered, [ngram_slots(letters, offsets, size, bits) for size in SIZES]


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS, bits: int = 14, smoothing: float = 0.1) -> LanguageModel:
    """Learn from about ``sample_rows`` rows of ``labelled`` at most; rows without a text or label teach nothing."""
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for row, _, slots in _slots(batch.column("text"), bits):
                for found, begins in slots:
                    names = labels[row : row + len(begins) - 1]
                    for name in set(names):
                        chosen = np.repeat(names == name, np.diff(begins))
                        mine = totals.setdefault(name, np.zeros(1 << bits, dtype=np.int64))
                        mine += np.bincount(found[chosen], minlength=1 << bits)
            for name in labels:
                texts[name] = texts.get(name, 0) + 1
        names = sorted(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([texts[x] for x in names], pa.int64()), pa.array([totals[x].tobytes() for x in names], pa.binary())],
            ["label", "texts", "counts"],
        )

    sample = bounded_sample(known, sample_rows).repartition(COUNTING_TASKS)
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for part in sample.mapInArrow(count, "label string, texts long, counts binary").collect():
        counts[part.label] = counts.get(part.label, 0) + np.frombuffer(part.counts, dtype=np.int64)
        texts[part.label] = texts.get(part.label, 0) + part.texts
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << bits, 0), np.float32), bits)
    table = np.stack([counts[x] for x in languages], axis=1) + smoothing
    prior = np.array([texts[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(table / table.sum(axis=0)).astype(np.float32), bits)


def _score(texts: pa.Array, model: LanguageModel) -> pa.Array:
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for row, lettered, slots in _slots(texts, model.bits) if model.languages else ():
        total = model.prior + sum(row_sums(model.slots[found], begins) for found, begins in slots)
        likely = np.exp(total - total.max(axis=1, keepdims=True))
        here = slice(row, row + len(lettered))
        best[here] = np.where(lettered, total.argmax(axis=1), -1)
        score[here] = np.where(lettered, 1 / likely.sum(axis=1), 0)
    names = pa.array([*model.languages, UNKNOWN], pa.string()).take(pa.array(best % (len(model.languages) + 1)))
    return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column: the likeliest language ``lang`` and its posterior probability ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _score(texts, shared.value)

    return run(text)
