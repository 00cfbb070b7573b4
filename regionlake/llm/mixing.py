"""Mixing documents to target weights by soft domain membership, in DataFrame functions only.

A naive Bayes classifier, kept as a table of word slots and fitted on a bounded
sample of labelled texts, gives each document a probability for every domain.
Projected-gradient least squares then finds a rate for each document, at least
``least_rate``, so that the expected tokens of the domains (tokens x rate x
probability, summed over all documents) match their targets.

A step needs one number per domain, the missing tokens relative to those there
are, and moves each document's rate by its own mix of them.  So a pass over the
table of probabilities is one aggregate with one row as its result, and rates
are a function of a document's probabilities and the steps so far.

Defined results: rows with the same id are one document; null and empty texts
have no tokens and the sample's shares as probabilities; a domain without any
labelled text cannot be reached and is left out; without any, every rate is 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlake.llm.sampling import bounded_sample
from regionlake.llm.tables import unused, written

SLOTS = 4096
SAMPLE_ROWS = 10_000
SMOOTHING = 0.1
# a text's words count as so many at most, so that long texts keep a soft membership
SURE_AFTER = 8


def slots(frame: DataFrame, text: str, *others: str) -> DataFrame:
    """One row for each word with its ``slot``; -1 stands for no word, as a text without any has."""
    word = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")).alias("word")
    slot = F.when(F.col("word") == "", -1).otherwise(F.pmod(F.xxhash64("word"), F.lit(SLOTS))).cast("int")
    return frame.select(*others, word).select(*others, slot.alias("slot"))


@dataclass(frozen=True)
class DomainModel:
    """``table`` has each slot's log-probability by domain; ``unseen`` those of other slots, ``prior`` the domains' shares."""

    domains: list[str]
    table: DataFrame
    unseen: list[float]
    prior: list[float]


def fit_domains(labelled: DataFrame, domains: list[str], text: str = "text", domain: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DomainModel:
    """Learn what words the texts of each domain use."""
    known = labelled.select(F.col(text).alias("text"), F.col(domain).alias("domain")).filter(F.col("domain").isin(domains) & F.col("text").isNotNull())
    counts = slots(bounded_sample(known, sample_rows), "text", "domain").filter("slot >= 0")
    counts = written(counts.groupBy("slot").agg(*[F.count_if(F.col("domain") == x).alias(f"d{k}") for k, x in enumerate(domains)]), "domain-words")
    names = [f"d{k}" for k in range(len(domains))]
    totals = [x or 0 for x in counts.agg(*[F.sum(x) for x in names]).first()]
    domains, names, totals = ([x[k] for k in range(len(totals)) if totals[k]] for x in (domains, names, totals))
    sums = [n + SMOOTHING * SLOTS for n in totals]
    table = counts.select("slot", *[F.log((F.col(x) + SMOOTHING) / total).alias(f"d{k}") for k, (x, total) in enumerate(zip(names, sums, strict=True))])
    return DomainModel(domains, table, [math.log(SMOOTHING / total) for total in sums], [n / sum(totals) for n in totals])


def memberships(frame: DataFrame, model: DomainModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each id: ``tokens``, and the probability ``p0``, ``p1``, ... of each domain."""
    names = [f"d{k}" for k in range(len(model.domains))]
    words = slots(frame, text, key).join(F.broadcast(model.table), "slot", "left")
    there = F.col("slot") >= 0
    sums = [F.sum(F.when(there, F.coalesce(F.col(x), F.lit(value)))).alias(x) for x, value in zip(names, model.unseen, strict=True)]
    found = words.groupBy(key).agg(F.count_if(there).alias("tokens"), *sums)
    weight = F.least(F.lit(1.0), SURE_AFTER / F.greatest("tokens", F.lit(1)))
    scores = [F.log(F.lit(share)) + weight * F.coalesce(F.col(x), F.lit(0.0)) for x, share in zip(names, model.prior, strict=True)]
    found = found.select(key, "tokens", *[x.alias(name) for x, name in zip(scores, names, strict=True)])
    most = F.greatest(*names, *names) if names else F.lit(0.0)
    found = found.select(key, "tokens", *[F.exp(F.col(x) - most).alias(x) for x in names])
    total = sum((F.col(x) for x in names), F.lit(0.0))
    return found.select(key, "tokens", *[(F.col(x) / total).alias(f"p{k}") for k, x in enumerate(names)])


def rate(steps: list[list[float]], least_rate: float) -> Column:
    """A document's rate after all steps: each moves it by its mix of the domains' moves, then back to the least rate."""
    out = F.lit(max(1.0, least_rate))
    for step in steps:
        out = F.greatest(F.lit(float(least_rate)), out + sum((F.col(f"p{k}") * move for k, move in enumerate(step)), F.lit(0.0)))
    return out


def fit_rates(members: DataFrame, targets: list[float], total_tokens: float | None = None, least_rate: float = 0.0, tolerance: float = 1e-3, most_steps: int = 30) -> Column:
    """The rate column for ``members`` whose expected domain totals come closest to ``targets``.

    ``targets`` are weights; they are scaled to ``total_tokens``, by default as
    many as there are, or as many as it takes to shrink no domain if
    ``least_rate`` is 1.
    """
    if not targets:
        return rate([], least_rate)
    shares = [x / sum(targets) for x in targets]

    def expected(steps: list[list[float]]) -> list[float]:
        return [x or 0.0 for x in members.agg(*[F.sum(F.col("tokens") * rate(steps, least_rate) * F.col(f"p{k}")) for k in range(len(shares))]).first()]

    plain = expected([]) if least_rate <= 1 else [x / least_rate for x in expected([])]
    if total_tokens is None:
        grown = [least_rate * have / share for have, share in zip(plain, shares, strict=True) if share > 0]
        total_tokens = max([sum(plain), *grown])
    steps: list[list[float]] = []
    while len(steps) < most_steps:
        now = expected(steps) if steps else plain
        missing = [share * total_tokens - have for share, have in zip(shares, now, strict=True)]
        if max(map(abs, missing), default=0) <= tolerance * total_tokens:
            break
        steps.append([gap / have if have > 0 else 0.0 for gap, have in zip(missing, plain, strict=True)])
    return rate(steps, least_rate)


def document_rates(frame: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text", domain: str = "lang", least_rate: float = 0.0) -> DataFrame:
    """For each id: ``tokens``, ``domains`` (a map of probabilities) and ``rate``."""
    model = fit_domains(labelled, sorted(targets), text, domain)
    domains = model.domains
    members = written(memberships(frame, model, key, text), "memberships")
    found = fit_rates(members, [targets[x] for x in domains], least_rate=least_rate)
    pairs: list[Column] = [x for k, name in enumerate(domains) for x in (F.lit(name), F.col(f"p{k}"))]
    return members.select(key, "tokens", F.create_map(*pairs).cast("map<string, double>").alias("domains"), found.alias("rate"))


def repeated(frame: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """``frame`` with each row as often as its id's rate says; what is over a whole number decides by a hash of the id."""
    of, times, copy = unused(frame, "of", "times", "copy")
    rates = rates.select(F.col(key).alias(of), F.col("rate").alias(times))
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = F.floor(F.col(times) + chance).cast("int")
    joined = frame.join(rates, F.col(key).eqNullSafe(F.col(of)))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(*frame.columns)
