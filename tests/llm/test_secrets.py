"""Secret scanning on made-up texts; every credential here is invented for the tests."""

from __future__ import annotations

import random
import re
import string

from regionlake.llm.secrets import secret_spans

SCHEMA = "doc_id long, text string, spans string"
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def known_spans(text: str) -> list[tuple[int, str, int]]:
    found = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (form, group, least)) in enumerate(FORMS.items())
        for match in form.finditer(text)
        if len(match[group]) >= least
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def scanned(spark, texts: list[str | None]) -> dict[int, list[tuple[int, str, int]]]:
    rows = [(k, text, "a column of the same name") for k, text in enumerate(texts)]
    found = secret_spans(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    return {row.doc_id: [(x.start, x.kind, x.end) for x in row.spans] for row in found}


def drawn(draw: random.Random, letters: str, n: int) -> str:
    return "".join(draw.choices(letters, k=n))


def test_known_forms_match_patterns(spark):
    draw = random.Random(1)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", "=", ":", " ", '"', "'", "AKIA", "é", "\U0001f600", "\n", "ab12", "x"]
    texts: list[str | None] = [None, "", "AKIA" * 9, "secret=token: abcdef", "token=" + "a" * 4000, "secret" * 50 + "=abcdef"]
    for _ in range(400):
        pieces = draw.choices(parts, k=draw.randint(1, 40)) + [drawn(draw, "abcdef0123456789", draw.randint(3, 40)), drawn(draw, "ABCXYZ019", draw.randint(3, 30))]
        draw.shuffle(pieces)
        texts.append("".join(pieces))
    found = scanned(spark, texts)
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert [x for x in found[k] if x[1] != "random"] == known_spans(text or ""), text


def test_random_strings_are_found_and_written_ones_are_not(spark):
    draw = random.Random(2)
    keys = [drawn(draw, string.ascii_letters + string.digits, n) for n in (24, 32, 40, 64) for _ in range(25)]
    keys += [drawn(draw, string.hexdigits[:10] + "ABCDEF", 40) for _ in range(25)]
    names = ["customerAccountNumber2", "2024-01-15_backup-of-the-database", "InternationalBusinessMachines", "z1" * 12, "4929123412341234567", "0123456789ABCDEF0123456789ABCDEF", "src/main/python/regional/report7", "ABCDEFGHIJKLMNOPQRSTUVWXYZ123"]
    texts = [f"the key {key} is new" for key in keys] + [f"see {name} there" for name in names * 10]
    found = scanned(spark, texts)
    hits = [any(x[1] == "random" and x[0] == 8 and x[2] == 8 + len(key) for x in found[k]) for k, key in enumerate(keys)]
    assert sum(hits) >= 0.9 * len(keys)
    assert {texts[k] for k in range(len(keys), len(texts)) if found[k]} == set()


def test_no_texts(spark):
    assert secret_spans(spark.createDataFrame([], SCHEMA)).count() == 0
