"""Phrase mining against SQL over small made-up texts."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from regionlake.llm import collocations


def texts() -> list[tuple[str | None, str | None]]:
    """Made-up words of which some follow each other often, between all kinds of separators."""
    draw = random.Random(5)
    out: list[tuple[str | None, str | None]] = [(None, None), ("aa", ""), ("aa", " \t\n.,"), (None, "lone"), ("bb", "x" * 5000), ("cc", "the " * 4000)]
    for _ in range(120):
        words = []
        for _ in range(draw.randint(1, 120)):
            words += draw.choice([["red", "Wine"], ["New", "york", "city"], ["the"], ["of", "the"], [draw.choice("abcdefg\x00é")]])
        gaps = [draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for _ in words]
        out.append((draw.choice(["aa", "bb", None]), "".join(word + gap for word, gap in zip(words, gaps, strict=True))))
    return out


@pytest.mark.parametrize("group_suffixes", [2_000_000, 500])
def test_collocations_match_sql(spark, monkeypatch, group_suffixes):
    # with small groups, frequent words are too long a prefix for one of them
    monkeypatch.setattr(collocations.phrase_counts, "__defaults__", (group_suffixes,))
    table = pd.DataFrame(texts(), columns=["lang", "text"])
    connection = duckdb.connect()
    connection.register("documents", table)
    expected = connection.sql(collocations.COLLOCATIONS_SQL).fetchall()
    documents = spark.createDataFrame(texts(), "lang string, text string").repartition(4)
    found = [tuple(row) for row in collocations.collocations(documents).collect()]
    assert sorted(found) == sorted(expected)
    assert len(found) > 20


def test_longer_phrases_and_no_texts(spark):
    documents = spark.createDataFrame([("aa", "one two three four five. " * 10)], "lang string, text string")
    found = collocations.collocations(documents, longest=5)
    assert [(row.phrase, row.a, row.score) for row in found.collect()] == [("one two three four five", 10, 1_000_000)]
    assert collocations.collocations(documents.limit(0)).count() == 0
