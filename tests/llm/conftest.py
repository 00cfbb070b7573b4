"""Made-up documents with the odd cases that every operator has to stand."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in lines of ten."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[k : k + 10]) for k in range(0, words, 10))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, a shared passage, nulls, empty and very long texts, a repeated row and a repeated id."""
    passage = prose(900, 60)
    texts = [prose(1, 200), prose(1, 200), prose(1, 200).replace("\n", " \n", 3), prose(1, 198) + " other words", prose(2, 80) + "\n" + passage]
    texts += [passage + "\n" + prose(3, 90), None, "", "  \n\t ", "Short", "short ", "a b c", "x" * 5000, "ab" * 3000, prose(4, 20_000), "ß é \U0001f600 \x00 <|endoftext|> end"]
    out = [(k, text, "aa" if k % 2 else None, "s", len(text or "")) for k, text in enumerate(texts)]
    return [*out, out[4], (5, prose(5, 50), "aa", "s", 1), (None, prose(6, 40), None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
