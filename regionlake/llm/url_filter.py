"""URL filter: address rules, and two character language models where no rule fits.

A rule allows or blocks a host with all its subdomains below a path; the longest
rule that fits decides.  For the other addresses, one smoothed variable-order
Markov model is fitted to the accepted and one to the rejected addresses.  The
difference of an address's log-likelihoods, divided by its length, is held
against a threshold calibrated on a fifth of the addresses, which is kept back.

Spark counts what follows what in all addresses.  Longer contexts are known by
``CONTEXT_BITS`` of a hash, and the ratios that calibrate the threshold are
counted in steps of ``1 / STEPS``: so neither grows with the number of addresses.

Characters are UTF-8 bytes.  Defined results: null, or no ``://``: host and path
are empty; an empty address is allowed; without both accepted and rejected
addresses to learn from, every address without a rule is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.llm.textarrays import byte_blocks, mix, row_sums

ORDER = 4
CONTEXT_BITS = 18
STEPS = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` is ``allow`` or ``block``; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    out = None
    for rule in sorted(rules, key=lambda x: (-len(x.host + x.path), x.host, x.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


class MarkovModel:
    """Next-byte probabilities after up to ``ORDER`` bytes; each order is smoothed by the next shorter one.

    After a context seen n times with t different next bytes, a byte seen k
    times has probability (k + t * shorter) / (n + t).
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts`` holds, for each order, the runs of bytes seen, as :func:`grams` numbers them, and how often."""
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for seen, times in counts:
            order = seen.argsort()
            seen, times = seen[order], times[order]
            contexts, first = np.unique(seen >> np.uint64(8), return_index=True)
            ends = np.append(first[1:], len(seen))
            sums = np.concatenate(([0], np.cumsum(times)))
            self.grams.append((seen, times))
            self.contexts.append((contexts, sums[ends] - sums[first], ends - first))

    def log_likelihoods(self, codes: np.ndarray) -> np.ndarray:
        """Of each byte, given those before it."""
        chance = np.full(len(codes), 1 / 256)
        for order in range(ORDER + 1):
            seen, times = self.grams[order]
            contexts, totals, kinds = self.contexts[order]
            if len(seen) == 0:
                continue
            at = np.minimum(np.searchsorted(seen, codes[:, order]), len(seen) - 1)
            count = np.where(seen[at] == codes[:, order], times[at], 0)
            before = codes[:, order] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            known = contexts[at] == before
            chance = np.where(known, (count + kinds[at] * chance) / (totals[at] + kinds[at]), chance)
        return np.log(chance)


def grams(block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, and each order: the byte with those before it in its row, as one number (zeros before the start)."""
    place = np.arange(len(block)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.zeros((len(block), ORDER + 1), dtype=np.uint64)
    total = block.astype(np.uint64)
    out[:, 0] = total
    for back in range(1, ORDER + 1):
        earlier = np.concatenate((np.zeros(min(back, len(block)), np.uint64), block[:-back].astype(np.uint64)))
        total = total + (np.where(place >= back, earlier, 0).astype(np.uint64) << np.uint64(8 * back))
        out[:, back] = total
        if 8 * back > CONTEXT_BITS:
            out[:, back] = mix(total >> np.uint64(8)) >> np.uint64(64 - CONTEXT_BITS) << np.uint64(8) | total & np.uint64(255)
    return out


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float


def ratios(accepted: MarkovModel, rejected: MarkovModel, texts: pa.Array) -> np.ndarray:
    """The log-likelihood difference per byte; 0 for an empty text."""
    out = np.zeros(len(texts))
    for row, block, offsets in byte_blocks(texts):
        codes = grams(block, offsets)
        total = row_sums(accepted.log_likelihoods(codes) - rejected.log_likelihoods(codes), offsets)
        out[row : row + len(total)] = total / np.maximum(np.diff(offsets), 1)
    return out


def count_grams(known: DataFrame) -> dict[bool, MarkovModel]:
    """The models of the accepted and of the rejected addresses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in (True, False):
                for _, block, offsets in byte_blocks(batch["address"].filter(pc.equal(batch["accepted"], kind))):
                    for order, codes in enumerate(grams(block, offsets).T):
                        seen, times = np.unique(codes, return_counts=True)
                        columns = [np.full(len(seen), kind), np.full(len(seen), order, np.int32), seen.astype(np.int64), times]
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["accepted", "size", "gram", "times"])

    counted = known.mapInArrow(run, "accepted boolean, size int, gram long, times long")
    found = counted.groupBy("accepted", "size", "gram").agg(F.sum("times").alias("times")).toArrow()
    accepted, size, gram, times = (found[name].to_numpy() for name in ("accepted", "size", "gram", "times"))
    gram = gram.astype(np.uint64)
    chosen = {kind: [(accepted == kind) & (size == order) for order in range(ORDER + 1)] for kind in (True, False)}
    return {kind: MarkovModel([(gram[rows], times[rows]) for rows in orders]) for kind, orders in chosen.items()}


def best_threshold(ratio: np.ndarray, accepted: np.ndarray, times: np.ndarray) -> int:
    """Where to part ratios, whole numbers, so that the least share of both kinds is on the wrong side; the nearest to 0 of several."""
    edges, place = np.unique(ratio, return_inverse=True)
    below = {}
    for kind in (True, False):
        sums = np.concatenate(([0], np.cumsum(np.bincount(place, times * (accepted == kind), len(edges)))))
        below[kind] = sums / max(sums[-1], 1)
    cuts = np.unique(np.concatenate((edges, edges + 1, (edges[1:] + edges[:-1] + 1) // 2, [0])))
    at = np.searchsorted(edges, cuts)
    wrong = below[True][at] + 1 - below[False][at]
    best = cuts[wrong <= wrong.min() + 1e-12]
    return int(best[np.abs(best).argmin()])


def fit(labelled: DataFrame, address: str, accepted: str) -> UrlModel | None:
    """Learn from all addresses; a fifth of them calibrates the threshold.  None if a kind is missing."""
    known = labelled.select(F.col(address).alias("address"), F.col(accepted).alias("accepted")).dropna().distinct()
    held = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    numbers = known.groupBy("accepted").agg(F.count(F.lit(1)).alias("all"), F.count_if(held).alias("held")).collect()
    if len(numbers) < 2 or min(row["all"] for row in numbers) < 2:
        return None
    apart = all(0 < row["held"] < row["all"] for row in numbers)
    models = count_grams(known.where(~held) if apart else known)
    model = UrlModel(models[True], models[False], 0.0)
    step = F.floor(log_ratio(known.sparkSession, model, F.col("address")) * STEPS)
    ratios_held = (known.where(held) if apart else known).select("accepted", step.alias("step")).dropna()
    found = ratios_held.groupBy("accepted", "step").count().toArrow()
    if len(found) == 0:
        return model
    threshold = best_threshold(found["step"].to_numpy(), found["accepted"].to_numpy(), found["count"].to_numpy())
    return UrlModel(models[True], models[False], threshold / STEPS)


def log_ratio(spark: SparkSession, model: UrlModel, address: Column) -> Column:
    """How much likelier an accepted address is than a rejected one, per byte, less the threshold."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for texts in batches:
            yield pa.array(ratios(fitted.accepted, fitted.rejected, texts) - fitted.threshold)

    return F.when(address != "", run(address))


def judge(frame: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``frame`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``log_ratio`` of each address.

    Other columns of these names are replaced.
    """
    frame = frame.drop(*{"host", "path", "rule", "verdict", "log_ratio", "fitting"} - {url})
    parts = frame.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    parts = parts.withColumn("fitting", fitting_rule(rules, F.col("host"), F.col("path")))
    address = F.concat("host", "path")
    model = fit(parts.select(address.alias("address"), (F.col("fitting.verdict") == "allow").alias("accepted")), "address", "accepted")
    ratio = log_ratio(frame.sparkSession, model, address) if model else F.lit(None).cast("double")
    judged = parts.withColumn("log_ratio", ratio)
    by_model = F.when(F.col("log_ratio") < 0, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("fitting.rule"), "verdict": F.coalesce("fitting.verdict", by_model)}).drop("fitting")
