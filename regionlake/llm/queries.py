"""The corpus jobs: each applies one operator to a whole table of a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.llm import (
    bpe,
    collocations,
    exact_dedup,
    fingerprints,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality,
    secrets,
    suffix_dedup,
    url_filter,
)
from regionlake.llm.tables import written


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """A third of the documents, by a checksum of their id, never teaches a classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that carry one."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(documents.filter(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language_id.predict(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> quality.QualityModel:
    """Learn from the labelled documents that are not held out."""
    labels = read(spark, folder, "labels").filter(~held_out())
    return quality.fit(quality.labelled_sample(documents, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text would be labelled good."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(spark, documents, folder)
    scored = documents.select("doc_id", held_out().alias("held_out"), quality.score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vocabulary_text(name: str = "byte_bpe_50k.json") -> str:
    """The definition of a tokenizer in the folder that the environment names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    definition = vocabulary_text()
    ids = read(spark, folder, "documents").select("doc_id", bpe.encode(spark, definition, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, definition, F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts but for white space, and which of each group stays."""
    return exact_dedup.exact_copies(read(spark, folder, "documents"))


URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses are allowed."""
    judged = url_filter.judge(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "log_ratio")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, held against the next document's and that of a half-replaced text.

    The second half of the text is replaced by as much of the next document's
    beginning.  If several rows share an id, the greatest text stands for it as
    the next document.
    """
    documents = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = fingerprints.lexicon(documents)
    half = (F.length("text") / 2).cast("int")
    lengths = documents.groupBy("doc_id").agg(F.max(half).alias("half"))
    after = fingerprints.successors(lengths.select("doc_id")).join(lengths, "doc_id")
    after = after.select(F.col("doc_id").alias("of"), F.col("next_id").alias("doc_id"), "half")
    heads = documents.join(after, "doc_id").select(F.col("of").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("half")).alias("head"))
    heads = heads.groupBy("doc_id").agg(F.max("head").alias("head"), F.max("next_id").alias("next_id"))
    kept = F.substring("text", F.lit(1), F.length("text") - half)
    edited = documents.join(heads, "doc_id").withColumn("edited", F.concat(kept, F.substring("head", F.lit(1), half)))
    texts = edited.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited")
    marked = written(fingerprints.fingerprints(texts, words, ["text", "edited"], "doc_id"), "fingerprints")
    following = marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.max("text").alias("following"))
    return marked.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.written_out(F.col("text")).alias("fingerprint"),
        fingerprints.written_out(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("following")).alias("near_next"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    cut = line_dedup.drop_repeated_blocks(read(spark, folder, "documents"))
    return cut.select("doc_id", "text", "removed_lines", (F.length("text") < F.col("n_chars")).alias("cut"))


LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.25, "fr": 0.2, "es": 0.15}


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be read for the languages to have their target shares of all tokens."""
    documents = read(spark, folder, "documents")
    return mixing.document_rates(documents, documents, LANGUAGE_WEIGHTS)


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without byte strings that occur elsewhere too."""
    cut = suffix_dedup.without_repeats(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document has, with a digest of their places, and all places."""
    found = secrets.secret_spans(read(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("spans", lambda span: span["kind"].isin(*secrets.PATTERNS)))
    return found.select("doc_id", *map(number, secrets.PATTERNS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
