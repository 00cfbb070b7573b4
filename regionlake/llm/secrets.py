"""Secrets in texts: known forms by patterns, others by how random they look.

Patterns find passwords and tokens that are assigned to a name, access keys
with a known prefix, and long hexadecimal strings.  Further keys have no form
of their own, but are drawn at random, which names, words and paths are not.
So every long enough string is tested against what people write:

* its characters are more evenly spread over the alphabet of its encoding
  (chi-squared),
* it changes more often between digits, capitals and small letters (runs),
* and neighbouring characters don't depend on each other (serial correlation).

A string that fails one of them is a written one.  For the others, the first
two give a p-value: how likely a written string of that length and
encoding looks as random.  With many strings some do by chance, the more so
the shorter they are, so the p-values are held to a rate of false discoveries
among the strings of about the same length (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlake.llm.tables import written

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 6
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
KINDS = [*PATTERNS, "random"]

# Longer runs are encoded files rather than keys.
TESTED = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,512}+={0,2}(?![A-Za-z0-9+/_=-])"
FALSE_DISCOVERIES = 0.01
# How likely two, and three, characters of a written string are equal, if it uses only the letters of the encoding.
WRITTEN_EQUAL = {16: (0.26, 0.085), 32: (0.066, 0.0054), 64: (0.066, 0.0054)}
WRITTEN_CHANGES = 0.12  # of neighbouring characters of a written string, the share of different kinds
MOST_DEPENDENT = 3.29  # standard deviations of the serial correlation, exceeded by one random string in 1000
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
STEP = 0.05  # p-values are compared in steps of so many standard deviations


def matches(text: Column, pattern: str) -> Column:
    """Start and text of each match, from the lengths of what lies between them."""
    between = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, found: string>>)").alias("out"))

    def add(sofar: Column, part: Column) -> Column:
        start = sofar["at"] + part["gap"]
        one = F.array(F.struct(start.alias("start"), part["found"].alias("found")))
        return F.struct((start + F.length(part["found"])).alias("at"), F.concat(sofar["out"], one).alias("out"))

    found = F.aggregate(F.filter(between, lambda part: part["found"].isNotNull()), nothing, add, lambda end: end["out"])
    return F.when(text.rlike(pattern), found).otherwise(nothing["out"])


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z >= 0``, to seven digits (a polynomial by Hastings)."""
    t = 1 / (1 + 0.2316419 * z)
    factors = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * reduce(lambda total, factor: (total + factor) * t, reversed(factors), F.lit(0.0))


def randomness(token: Column) -> Column:
    """By how many standard deviations a string looks more random than written ones; null if it is not a candidate.

    Numbers, and strings of only small or only capital letters, are none.
    """
    body = F.rtrim(token, F.lit("="))
    n = F.length(body).cast("double")
    hexadecimal = body.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    size = F.when(hexadecimal, 16).when(body.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    equal, thrice = (F.when(size == 16, WRITTEN_EQUAL[16][k]).otherwise(WRITTEN_EQUAL[64][k]) for k in (0, 1))

    squares = F.aggregate(F.array(*map(F.lit, ALPHABET)), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(body, c)), F.lit(2)))
    uniformity = size * squares / n - n
    expected = size * (1 + (n - 1) * equal) - n
    spread = n * (n - 1) / 2 * equal * (1 - equal) + n * (n - 1) * (n - 2) * (thrice - equal * equal)
    even = (expected - uniformity) / (2 * size / n * F.sqrt(spread))

    # signs between words say nothing
    changes = F.regexp_count(F.translate(body, "+/-_", ""), F.lit("[a-z]+|[A-Z]+|[0-9]+")) - 1
    mixed = (changes - (n - 1) * WRITTEN_CHANGES) / F.sqrt((n - 1) * WRITTEN_CHANGES * (1 - WRITTEN_CHANGES))

    codes = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, b: a + b) / n
    off = F.transform(codes, lambda c: c - mean)
    products = F.zip_with(off, F.slice(off, 2, F.length(body)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    squared = F.aggregate(off, F.lit(0.0), lambda a, b: a + b * b)
    dependent = F.abs(F.aggregate(products, F.lit(0.0), lambda a, b: a + b) / squared) * F.sqrt(n) > MOST_DEPENDENT

    candidate = body.rlike("[a-zA-Z]") & (body.rlike("[0-9]") | (body.rlike("[a-z]") & body.rlike("[A-Z]")))
    return F.when(candidate, F.when(dependent | (F.least(even, mixed) < 0), 0.0).otherwise(F.greatest((even + mixed) / math.sqrt(2), F.lit(0.0))))


def least_randomness(tested: DataFrame, rate: float) -> dict[int, int]:
    """Per class of lengths, the lowest step of randomness at which at most ``rate`` of the strings found are written ones."""
    steps = tested.groupBy("size", "step").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("size").orderBy(F.desc("step"))
    ranked = steps.select("size", "step", F.sum("n").over(above).alias("rank"), F.sum("n").over(Window.partitionBy("size")).alias("all"))
    sure = ranked.filter(upper_tail(F.col("step") * STEP) * F.col("all") <= rate * F.col("rank"))
    return {row["size"]: row["step"] for row in sure.groupBy("size").agg(F.min("step").alias("step")).collect()}


def span(match: Column, kind: str) -> list[Column]:
    end = match["start"] + F.length(match["found"])
    return [match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")]


def placed(found: Column, kind: str) -> Column:
    return F.transform(found, lambda match: F.struct(*span(match, kind)))


def secret_spans(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """The secrets of every text of ``documents`` (``doc_id, text``), one row per row.

    ``spans`` holds ``start, rank, kind, end`` in code points, the end
    exclusive, by start and then by kind in the order of ``KINDS``.  Strings
    that only look random are of kind ``random``; those that share a character
    with a match of a pattern are left out.  A null text is empty.  Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", *[matches(text, pattern).alias(kind) for kind, pattern in {**PATTERNS, "random": TESTED}.items()])
    assigned = F.filter("assign", lambda match: F.length(F.regexp_extract(match["found"], ASSIGNED, 2)) >= LEAST_ASSIGNED)
    known = F.concat(*[placed(assigned if kind == "assign" else F.col(kind), kind) for kind in PATTERNS])
    tested = F.transform(
        "random",
        lambda match: F.struct(
            *span(match, "random"),
            F.floor(F.log2(F.length(match["found"]))).cast("int").alias("size"),
            F.floor(randomness(match["found"]) / STEP).cast("int").alias("step"),
        ),
    )
    found = written(found.select("doc_id", known.alias("known"), F.filter(tested, lambda one: one["step"].isNotNull()).alias("tested")), "secrets")

    least = least_randomness(found.select(F.inline("tested")), rate)

    def is_random(one: Column) -> Column:
        return reduce(Column.__or__, [(one["size"] == size) & (one["step"] >= step) for size, step in least.items()], F.lit(False))

    def is_new(one: Column) -> Column:
        return ~F.exists("known", lambda base: (base["start"] < one["end"]) & (one["start"] < base["end"]))

    more = F.transform(F.filter("tested", lambda one: is_random(one) & is_new(one)), lambda one: one.dropFields("size", "step"))
    return found.select("doc_id", F.array_sort(F.concat("known", more)).alias("spans"))
