"""A training corpus from raw documents: five stages, each a table that the next one reads.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``documents`` and ``labels``, and returns the documents that go on, with their
columns; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.llm import bpe, jaccard_join, line_dedup, mixing, quality, queries
from regionlake.llm.tables import unused, written

SHINGLE_WORDS, LIKENESS_PERCENT = 5, 80
LEAST_WORDS_LEFT = 10
TARGET_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.quality_model(spark, docs, folder)
    return docs.filter(quality.score(spark, model, F.col("text")) >= 0.5)


def marked_copies(docs: DataFrame, mark: str) -> DataFrame:
    """``docs`` with a column that tells the near copies of a document with a smaller id."""
    classes = written(jaccard_join.text_classes(docs, words=SHINGLE_WORDS, percent=LIKENESS_PERCENT), "classes")
    of, node = unused(docs, "of", "node")
    copies = classes.filter("doc_id != component_id").select(F.col("doc_id").alias(of), F.col("node").alias(node)).distinct()
    same = F.col("doc_id") == F.col(of)
    if not classes.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # several texts share an id: only the copies among them are meant
        same &= jaccard_join.text_node(F.col("text"), SHINGLE_WORDS) == F.col(node)
    return docs.join(copies, same, "left").select(*docs.columns, F.col(of).isNotNull().alias(mark))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that an earlier document has.

    A near copy that shares some goes altogether: what is left of it would no
    longer be known as a copy.  So do documents of which a few words are left.
    """
    (copy,) = unused(docs, "copy")
    cut = line_dedup.drop_repeated_blocks(marked_copies(docs, copy))
    remains = F.col("text").rlike(rf"(\S+\s+){{{LEAST_WORDS_LEFT - 1}}}\S")
    cut = cut.filter((F.col("removed_lines") == 0) | (remains & ~F.col(copy)))
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id, and of equal rows one; rows without an id stay."""
    (copy,) = unused(docs, "copy")
    kept = marked_copies(docs, copy).filter(~F.col(copy)).drop(copy)
    repeated = kept.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of languages that are short of their weight; none is dropped."""
    rates = mixing.document_rates(docs, docs, TARGET_WEIGHTS, least_rate=1.0)
    return mixing.repeated(docs, rates)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the token ids of each text, their number, and whether they decode to the same text.

    The ids are written before they are decoded, so a task needs one Python worker at a time, not two.
    """
    definition = queries.vocabulary_text()
    docs = docs.drop("ids", "n_tokens", "lossless")
    coded = written(docs.withColumn("ids", bpe.encode(spark, definition, F.col("text"))), "tokens")
    same = bpe.decode(spark, definition, F.col("ids")) == F.coalesce("text", F.lit(""))
    return coded.withColumns({"n_tokens": F.size("ids").cast("long"), "lossless": same})


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("mixing sources to target weights", mix_languages),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
