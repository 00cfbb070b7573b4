"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose


def stage_input(spark, texts: list[tuple[int, str]]):
    return spark.createDataFrame([(key, text, "en", "s", len(text)) for key, text in texts], SCHEMA)


def test_a_copy_with_four_fifths_of_the_shingles_goes(spark):
    words = prose(1, 104).split()
    # of 100 shingles of five words each, 90 are common: 90 / 110 = 0.82
    near = [*words[:94], *prose(2, 10).split()]
    # 86 are common: 86 / 114 = 0.75
    far = [*words[:90], *prose(3, 14).split()]
    docs = stage_input(spark, [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))])
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_a_text_stays_when_another_with_its_id_is_a_copy(spark):
    docs = stage_input(spark, [(1, prose(1, 50)), (2, prose(1, 50)), (2, prose(2, 50)), (3, "")])
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(1, prose(1, 50)), (2, prose(2, 50)), (3, "")]


def test_repeated_passages_copies_and_scraps_go(spark):
    one, two, passage = prose(11, 300), prose(12, 200), prose(13, 60)
    # every third line changed in one word: still more than four fifths of the shingles
    near = "\n".join(line if k % 6 else line + " more" for k, line in enumerate(one.split("\n")))
    texts = [one, near, f"{two}\n{passage}", f"{prose(14, 100)}\n{passage}", f"\n\n{passage}", f"La.\n{passage}", "La.", ""]
    docs = stage_input(spark, list(enumerate(texts)))
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {row.doc_id: row for row in kept.collect()}
    assert sorted(found) == [0, 2, 3, 6, 7]
    assert found[3].text == prose(14, 100) and found[3].n_chars == len(found[3].text)


def test_a_task_needs_one_python_worker(spark):
    docs = stage_input(spark, [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 50))])
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.tokenize):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_columns_of_the_same_names_stay(spark):
    docs = stage_input(spark, [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 50))])
    more = docs.selectExpr("*", *[f"'mine' AS {name}" for name in ("node", "of", "copy", "found", "cut", "times", "component_id")])
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.keep_one_of_each_class, corpus_pipeline.mix_languages):
        kept = stage(spark, more, "")
        assert kept.columns == more.columns
        assert {tuple(row)[5:] for row in kept.collect()} == {("mine",) * 7}


def test_whole_run_leaves_no_copies_or_scraps(spark, small_raw_dir):
    given = {row.doc_id: row.text for row in spark.read.parquet(f"{small_raw_dir}/documents.parquet").collect()}
    made = corpus_pipeline.run(spark, small_raw_dir)
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "n_tokens", "lossless"]
    rows = {row.doc_id: row for row in made.collect()}
    assert len(given) / 2 < len(rows) < len(given)
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows.values())

    sets = {}
    for key, row in rows.items():
        words = row.text.lower().split()
        assert len(words) >= 10 or row.text == given[key]
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    for one in sets:
        for two in sets:
            assert one >= two or not sets[one] or 100 * len(sets[one] & sets[two]) < 80 * len(sets[one] | sets[two])
