"""I-Match document fingerprints, in DataFrame functions only.

The lexicon keeps the terms whose document frequency lies within a band: rare
ones identify single texts, common ones none.  It is dealt at random into
``SUBSETS`` smaller lexicons, and a text gets one hash for each: that of the
distinct terms it shares with it.  The hash combines term hashes by exclusive
or, which depends on the set alone, as hashing the sorted terms would.  Texts
are alike by the share of lexicons in which they have the same terms, among
those in which either has any.

The lexicon is broadcast.  A text has some hundreds of distinct terms, and each
term of the lexicon is in ``LEAST_SHARE`` of all texts at least, so there are at
most (mean distinct terms / LEAST_SHARE) of them, however many texts there are.

A text that has terms, but none of the lexicon, gets a hash of all its distinct
terms instead, in ``WHOLE_PARTS`` entries that no lexicon has.  So it is like
texts with the same terms only.

Defined results: a null text counts as empty; texts without any term have the
empty fingerprint, are alike by 1 with each other and by 0 with all others; equal
texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlake.llm.tables import written

LEAST_SHARE, MOST_SHARE = 0.005, 0.2
SUBSETS = 128
WHOLE_PARTS = 3
NOT_TERMS = r"[\s\p{Punct}]+"


def terms(text: Column) -> Column:
    """The distinct lower-case terms of a text, the empty one always among them."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_TERMS)
    return F.array_distinct(F.concat(F.array(F.lit("")), split))


def lexicon(frame: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Terms in a share of all texts between ``least`` and ``most``: (term, subset, mark), plus the empty term."""
    found = frame.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    found = written(found.filter(F.col("count") > 1), "term-counts")
    total = found.filter("term = ''").agg(F.coalesce(F.max("count"), F.lit(0)).alias("n")).first().n
    inside = found.filter((F.col("term") == "") | F.col("count").between(least * total, most * total))
    mixed = F.xxhash64("term", F.lit(1))
    subset = F.when(F.col("term") == "", -1).otherwise(F.pmod(mixed, F.lit(SUBSETS))).cast("int")
    return inside.select("term", subset.alias("subset"), F.xxhash64("term").alias("mark"))


def whole_entries(mark: Column) -> Column:
    """The 64 bits of a hash of all terms as entries, 24 bits in each; their numbers of lexicons are negative."""
    shifts = [(k, min(24 * (k - 1), 40)) for k in range(WHOLE_PARTS, 0, -1)]
    return F.array(*[F.lit(-k << 24).bitwiseOR(F.shiftrightunsigned(mark, shift).bitwiseAND(F.lit(0xFFFFFF)).cast("int")) for k, shift in shifts])


def fingerprints(frame: DataFrame, words: DataFrame, columns: list[str], key: str) -> DataFrame:
    """A fingerprint (array of int) in place of each text column of ``columns``; other columns stay.

    Rows of one ``key`` must be few.  If ``frame`` is already dealt out by
    ``key``, as after a join on it, nothing is shuffled.
    """
    others = [x for x in frame.columns if x not in columns]
    numbered = frame.select(F.struct(*others).alias("rest"), *columns, F.col(key).alias("of"), F.monotonically_increasing_id().alias("row"))
    each = numbered.select("of", "row", "rest", F.posexplode(F.array(*[terms(F.col(x)) for x in columns])).alias("which", "terms"))
    whole = F.when(F.size("terms") > 1, F.xxhash64(F.sort_array("terms")))
    single = each.select("of", "row", "which", "rest", whole.alias("whole"), F.explode("terms").alias("term"))
    # the rest and the hash of all terms travel with the empty term only
    rest = F.when((F.col("term") == "") & (F.col("which") == 0), F.to_json("rest"))
    marks = (
        single.withColumn("rest", rest)
        .join(F.broadcast(words), "term")
        .withColumn("mark", F.when(F.col("subset") < 0, F.col("whole")).otherwise(F.col("mark")))
        .groupBy("of", "row", "which", "subset", "rest")
        .agg(F.bit_xor("mark").alias("mark"))
    )
    entry = F.shiftleft(F.col("subset"), 24).bitwiseOR((F.col("mark").bitwiseAND(F.lit(0xFFFFFF))).cast("int"))
    lists = marks.groupBy("of", "row").agg(
        F.max("rest").alias("rest"),
        *[F.sort_array(F.collect_list(F.when((F.col("which") == k) & (F.col("subset") >= 0), entry))).alias(x) for k, x in enumerate(columns)],
        *[F.max(F.when((F.col("which") == k) & (F.col("subset") < 0), F.col("mark"))).alias(f"whole {k}") for k in range(len(columns))],
    )
    found = [F.when((F.size(x) == 0) & F.col(f"whole {k}").isNotNull(), whole_entries(F.col(f"whole {k}"))).otherwise(F.col(x)).alias(x) for k, x in enumerate(columns)]
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in frame.schema if x.name in others)
    return lists.select(F.from_json("rest", schema).alias("rest"), *found).select("rest.*", *columns)


def likeness(one: Column, other: Column) -> Column:
    """The share, 0 to 1, of lexicons in which two fingerprints have the same terms."""
    lexicons = [F.transform(x, lambda entry: F.shiftright(entry, 24)) for x in (one, other)]
    either = F.size(one) + F.size(other) - F.size(F.array_intersect(*lexicons))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def written_out(fingerprint: Column) -> Column:
    """A fingerprint as text: the hexadecimal hashes, joined."""
    return F.array_join(F.transform(fingerprint, lambda entry: F.hex(entry.cast("long"))), ".")


def successors(ids: DataFrame) -> DataFrame:
    """For each distinct ``doc_id`` the next larger one (``next_id``); after the last comes the first.

    Ids are dealt out by range, so only the first id of each range crosses
    over: one row per partition.
    """
    ranged = written(ids.distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranges")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    by_part = Window.orderBy("part")
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("part", F.coalesce(F.lead("first").over(by_part), F.first("first").over(whole)).alias("following"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.select("part", "doc_id", inside.alias("inside")).join(F.broadcast(following), "part").select("doc_id", F.coalesce("inside", "following").alias("next_id"))
