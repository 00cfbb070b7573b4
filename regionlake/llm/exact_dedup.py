"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only.

A text without its white space is cut into chunks where the content says so:
after the first full stop, comma or the like beyond 512 characters, 4096 at
most.  A chunk's identifier is its SHA-256 digest, which verifies the content,
so chunks never travel.  A document's recipe is the ordered list of its chunks'
identifiers; two texts are equal exactly if their recipes are.  Only recipes are
shuffled, 32 bytes for each chunk, however long the documents are.

Of equal texts the one with the most characters as written stays, then the one
with the smallest id, then the first row.  Null texts count as empty and equal
each other; a null id comes after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlake.llm.tables import written

WHITE_SPACE = ("\t", "\n", "\x0b", "\x0c", "\r", " ")
CHUNK = r"(?s).{512,4095}?[.,;:!?|]|.{1,4096}"

EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER same = 1 AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def without_white_space(text: Column) -> Column:
    """A text without the characters tab to carriage return and blank; null gives the empty text."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def recipe(plain: Column) -> Column:
    """The ordered identifiers of a text's chunks."""
    chunks = F.regexp_extract_all(plain, F.lit(CHUNK), F.lit(0))
    return F.transform(chunks, lambda chunk: F.unhex(F.sha2(chunk.cast("binary"), 256)))


def exact_copies(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the id that stays, the group's size, and whether this row stays.

    ``text_sha256`` is the digest of the whole text without white space.
    """
    plain = frame.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = plain.select("doc_id", F.length("text").cast("long").alias("n_chars"), without_white_space(F.col("text")).alias("plain"))
    recipes = written(
        plain.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            "n_chars",
            F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"),
            recipe(F.col("plain")).alias("recipe"),
        ),
        "recipes",
    )
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    groups = groups.select("recipe", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
