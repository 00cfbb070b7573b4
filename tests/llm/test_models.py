"""Classifiers, mixing, tokens and fingerprints on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionlake.llm import bpe, fingerprints, language_id, mixing, quality, url_filter
from regionlake.llm.url_filter import Rule

# made-up languages: words over different letters
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}


def sentence(language: str, seed: int, words: int = 30) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(LETTERS[language], k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(sentence(name, k), name) for name in LETTERS for k in range(60)]
    return spark.createDataFrame([*rows, (None, "aa"), ("zzz", None)], "text string, lang string")


def test_language_of_new_texts(spark, labelled, documents, nothing):
    model = language_id.fit(labelled)
    rows = [(sentence(name, k), name) for name in LETTERS for k in range(100, 140)]
    new = spark.createDataFrame([*rows, (None, "und"), ("", "und"), ("12 !?", "und")], "text string, lang string")
    found = new.select("lang", language_id.predict(spark, model, F.col("text")).alias("p")).collect()
    assert all(x.lang == x.p.lang and 0 <= x.p.score <= 1 for x in found)
    assert documents.select(language_id.predict(spark, model, F.col("text"))).count() == documents.count()
    empty = language_id.fit(nothing)
    assert {x.p.lang for x in new.select(language_id.predict(spark, empty, F.col("text")).alias("p")).collect()} == {"und"}


def test_quality_of_new_texts(spark, nothing):
    # made-up junk: words decorated with marks
    def texts(seeds):
        good = [(sentence("aa", k), 1) for k in seeds]
        return spark.createDataFrame(good + [(sentence("aa", -k - 1).replace(" ", "!! "), 0) for k in seeds], "text string, quality int")

    model = quality.fit(texts(range(80)))
    found = texts(range(100, 150)).select("quality", quality.score(spark, model, F.col("text")).alias("score")).collect()
    assert all((x.score >= 0.5) == (x.quality == 1) for x in found)
    blank = spark.createDataFrame([(None,), ("",)], "text string").select(quality.score(spark, model, F.col("text")).alias("score")).collect()
    assert blank[0].score == blank[1].score and 0 <= blank[0].score <= 1
    assert quality.fit(nothing.withColumn("quality", F.lit(1))).bias == 0.0


def test_tokens_match_the_tokenizers_library(spark, documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    other = Tokenizer.from_file(path)
    coded = documents.select("text", bpe.encode(spark, definition, F.col("text")).alias("ids"))
    for row in coded.withColumn("back", bpe.decode(spark, definition, F.col("ids"))).collect():
        assert row.ids == other.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert nothing.select(bpe.encode(spark, definition, F.col("text"))).count() == 0
    assert bpe.Bpe(definition).decode(other.encode("\U0001f600").ids[:1]) == "\ufffd"


def test_new_words_are_merged_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        coder = bpe.Bpe(file.read())
    monkeypatch.setattr(coder, "merge", lambda piece: pytest.fail(f"{piece} was merged on its own"), raising=True)
    # made-up texts of endings, blanks, other scripts and special tokens in any order
    parts = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\x1c", "\u00a0", "a", "re", "s", "17", "\u00b2", "\u00e9", "\u4e2d", "\U0001f600", "!!", "<|endoftext|>"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)] + [sentence("aa", k) for k in range(50)] + [None]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    coded = coder.encode(pa.array(texts, pa.string()))
    assert coded.to_pylist() == expected
    assert coder.decode_all(coded).to_pylist() == [x or "" for x in texts]
    assert coder.decode_all(pa.array([expected[-2], None, [], coded[-2].as_py()], pa.list_(pa.int32()))).to_pylist() == [texts[-2], "", "", texts[-2]]


def test_rates_reach_the_targets(spark, labelled, nothing):
    rows = [(k, sentence(name, k, 20 + k % 30), name) for k, name in enumerate(["aa"] * 60 + ["bb"] * 25 + ["cc"] * 15)]
    frame = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, lang string")
    targets = {"aa": 0.2, "bb": 0.3, "cc": 0.5}
    found = mixing.document_rates(frame, frame, targets).collect()
    sums = {name: sum(x.tokens * x.rate * x.domains[name] for x in found) for name in targets}
    assert len(found) == 102 and min(x.rate for x in found) >= 0
    assert all(abs(sums[name] / sum(sums.values()) - share) < 0.01 for name, share in targets.items())
    kept = mixing.repeated(frame, mixing.document_rates(frame, frame, targets, least_rate=1.0))
    assert kept.columns == frame.columns and kept.select("doc_id").distinct().count() == 102
    assert mixing.document_rates(nothing, nothing, targets).count() == 0


def test_rules_and_models_judge_urls(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("block", "net", "/")]
    urls = {
        "http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://b.a.com/x/": ("b.a.com", "/x/", "a.com/x/", "block"),
        "https://ba.com/x/#f": ("ba.com", "/x/", "com/", "allow"),
        "http://c.net/y://z": ("c.net", "/y://z", "net/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra = [f"http://{kind}{k}.{top}/" for k in range(40) for kind, top in (("news", "com"), ("casino", "net"))]
    new = {"http://news77.org/": "allow", "http://casino77.org/": "block"}
    frame = spark.createDataFrame([(x,) for x in [*urls, *extra, *new]], "url string")
    found = {x.url: x for x in url_filter.judge(frame, rules).collect()}
    for url, expected in urls.items():
        assert tuple(found[url])[1:3] + (found[url].rule, found[url].verdict) == expected
    assert {url: found[url].verdict for url in new} == new
    assert url_filter.judge(frame.limit(0), rules).count() == 0


def test_every_address_teaches_the_url_model(spark):
    rows = spark.range(60_000).selectExpr("concat('site', id, '.org/page') AS address", "id % 2 = 0 AS accepted")
    model = url_filter.fit(rows, "address", "accepted")
    assert sum(x.contexts[0][1][0] for x in (model.accepted, model.rejected)) > 60_000 * 0.75 * len("site12345.org/page")
    assert url_filter.best_threshold(np.array([-5, 3, 9]), np.array([False, True, True]), np.array([2, 1, 1])) == 0
    assert url_filter.best_threshold(np.array([-9, -5, 3]), np.array([False, True, True]), np.array([2, 1, 1])) == -5


def test_fingerprints_follow_the_terms(spark):
    texts = [sentence("aa", k % 20, 60) for k in range(40)] + [None, "", "9 8"]
    frame = spark.createDataFrame([(k, x, (x or "").upper()) for k, x in enumerate(texts)], "doc_id long, text string, other string")
    words = fingerprints.lexicon(frame, least=0.01, most=0.5)
    found = {x.doc_id: x for x in fingerprints.fingerprints(frame, words, ["text", "other"], "doc_id").collect()}
    assert len(found) == len(texts) and all(x.text == x.other for x in found.values())
    assert found[0].text == found[20].text != found[1].text
    assert found[40].text == found[41].text == []
    pairs = spark.createDataFrame([([1, 1 << 24], [1, 2 << 24]), ([], []), ([5], [])], "a array<int>, b array<int>")
    assert [x[0] for x in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1 / 3, 1.0, 0.0]


def test_texts_without_a_term_of_the_lexicon_are_like_their_copies_only(spark):
    texts = [sentence("aa", k % 20, 60) for k in range(40)] + ["one two", "Two, one two", "three four", None, "!"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = fingerprints.lexicon(frame, least=0.1, most=0.5)
    found = fingerprints.fingerprints(frame, words, ["text"], "doc_id").filter("doc_id in (0, 40, 41, 42, 43, 44)")
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    likeness = pairs.select("a.doc_id", "b.doc_id", fingerprints.likeness(F.col("a.text"), F.col("b.text"))).collect()
    assert {tuple(x)[:2] for x in likeness if x[2] == 1} == {(40, 41), (43, 44)}
    assert {x[2] for x in likeness} == {0, 1}


def test_successors_wrap_around(spark):
    ids = spark.createDataFrame([(x,) for x in [5, 1, 9, 9, -3]], "doc_id long")
    assert {tuple(x) for x in fingerprints.successors(ids).collect()} == {(-3, 1), (1, 5), (5, 9), (9, -3)}
