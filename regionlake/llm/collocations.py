"""Phrases whose words occur together far more often than apart, by vertically partitioned suffix trees.

Every word of a text starts a suffix, of which only the first few words count.
The suffixes of one first word form a subtree of the corpus's suffix tree, and
the subtrees are built independently of each other:

1. Count every word.  The counts say how many suffixes each subtree gets.
2. Deal the first words into groups of about so many suffixes.  Where a word
   alone has more than its share, the prefix takes in the next word, until it
   holds a rare one.  Phrases of frequent words only are added up from several
   groups.
3. Build the subtrees of each group: its leaves are the distinct suffixes with
   their counts, and a phrase's count is the total of the leaves below it.

Suffixes are counted within each task before they are shuffled, so a phrase
that fills the corpus weighs as much as a rare one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlake.llm.tables import written

CHUNK_BYTES = 6 << 20
GROUP_SUFFIXES = 2_000_000
# the list of frequent words, which every task gets, never has more entries
LONG_PREFIXES = 1_000_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LINE_FEED = pa.scalar("\n", pa.large_string())


@cache
def folded() -> np.ndarray:
    """What each byte counts as: A-Z as a-z, tabs as spaces, and every end of a piece as a line feed."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9] = 32
    table[list(PIECE_ENDS)] = 10
    return table


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the word at each position as an index into them, and the piece that it is in."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    data = folded()[np.frombuffer(pc.binary_join(whole, LINE_FEED)[0].as_buffer(), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & (data != 10)
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.concatenate(([0], np.cumsum(ends - begins)))
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])).dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(data == 10), begins)
    return words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), pieces


def cut(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of at most ``CHUNK_BYTES``; a longer text stands alone."""
    ends = np.append(np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0)
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(ends[:-1], ends[start - 1] + CHUNK_BYTES, side="right")), start + 1)
        yield texts.slice(start, end - start)
        start = end


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language in runs of about ``CHUNK_BYTES``."""
    waiting: dict[str, list[pa.Array]] = {}
    size = 0
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            for texts in cut(batch.column("text").filter(pc.equal(langs, lang)).cast(pa.large_string())):
                waiting.setdefault(lang, []).append(texts)
                size += texts.nbytes
                if size >= CHUNK_BYTES:
                    yield from ((name, pa.concat_arrays(parts)) for name, parts in waiting.items())
                    waiting, size = {}, 0
    yield from ((name, pa.concat_arrays(parts)) for name, parts in waiting.items())


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in chunks(batches):
        words, codes, _ = word_codes(texts)
        counts = np.bincount(codes, minlength=len(words))
        yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(words)), "phrase": words.cast(pa.string()), "n": counts})


def distinct_suffixes(codes: np.ndarray, pieces: np.ndarray, vocabulary: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of up to ``depth`` words (a row for each position, -1 beyond a piece's end), and their counts."""
    columns = [codes]
    for k in range(1, depth):
        after = np.full(len(codes), -1, dtype=np.int64)
        after[:-k] = np.where(pieces[k:] == pieces[:-k], codes[k:], -1)
        columns.append(after)
    key, size = codes, vocabulary
    for column in columns[1:]:
        if size * (vocabulary + 1) >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key)
        key = key * (vocabulary + 1) + column + 1
        size *= vocabulary + 1
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    return np.stack([column[at] for column in columns]), counts


def packed_suffixes(lang: str, texts: pa.Array, depth: int, groups: int, long: list[str]) -> pa.RecordBatch | None:
    """The suffixes of one chunk; on its own, so that nothing of a chunk is kept while the next one is dealt."""
    words, codes, pieces = word_codes(texts)
    if len(codes) == 0:
        return None
    leaves, counts = distinct_suffixes(codes, pieces, len(words), depth)
    hashes = np.append(pd.util.hash_array(words.to_numpy(zero_copy_only=False)), np.uint64(0))
    frequent = np.append(pc.is_in(words, pa.array(long, words.type)).to_numpy(zero_copy_only=False), False)
    prefix, too_long = hashes[leaves[0]], frequent[leaves[0]]
    for row in leaves[1:]:
        prefix = np.where(too_long, prefix * np.uint64(0x9E3779B97F4A7C15) + hashes[row], prefix)
        too_long &= frequent[row]
    group = (prefix ^ (prefix >> np.uint64(32))) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    group = group[order]
    starts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1))
    bounds = pa.array(np.append(starts, len(group)), pa.int64())
    words = pa.concat_arrays([words, pa.array([""], words.type)])
    packed = [pc.binary_join(pa.LargeListArray.from_arrays(bounds, words.take(pa.array(row[order] % len(words)))), LINE_FEED) for row in leaves]
    columns = {"lang": pa.repeat(lang, len(starts)), "group": group[starts].astype(np.int64)}
    columns |= {f"word{k}": column.cast(pa.string()) for k, column in enumerate(packed)}
    columns["counts"] = pa.LargeListArray.from_arrays(bounds, pa.array(counts[order].astype(np.int32))).cast(pa.list_(pa.int32()))
    return pa.RecordBatch.from_pydict(columns)


def deal_suffixes(batches: Iterator[pa.RecordBatch], depth: int, groups: int, long: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """The suffixes of each chunk with their counts, packed into one row for each group that gets some."""
    for lang, texts in chunks(batches):
        packed = packed_suffixes(lang, texts, depth, groups, long.get(lang, []))
        if packed is not None:
            yield packed
            del packed


def subtree_phrases(table: pa.Table, depth: int, least: int, long: dict[str, list[str]]) -> pa.Table:
    """Every phrase of two words or more in one language's subtrees of a group, with its count.

    Phrases below ``least`` are left out, unless other groups have a part of them.
    """
    lang = table["lang"][0].as_py()
    frequent = pa.array(long.get(lang, []), pa.string())
    names = [f"word{k}" for k in range(depth)]
    nodes = pa.table({name: pc.list_flatten(pc.split_pattern(table[name], "\n")) for name in names} | {"n": pc.list_flatten(table["counts"])})
    found = []
    for size in range(depth, 1, -1):
        nodes = nodes.group_by(names[:size]).aggregate([("n", "sum")]).rename_columns([*names[:size], "n"])
        phrases = nodes.filter(pc.not_equal(nodes[names[size - 1]], ""))
        wanted = pc.greater_equal(phrases["n"], least)
        if size < depth:
            wanted = pc.or_(wanted, reduce(pc.and_, [pc.is_in(phrases[name], frequent) for name in names[:size]]))
        phrases = phrases.filter(wanted)
        joined = pc.binary_join_element_wise(*[phrases[name] for name in names[:size]], " ")
        found.append(pa.table({"lang": pa.repeat(lang, len(phrases)), "phrase": joined, "n": phrases["n"]}))
    return pa.concat_tables(found)


def phrase_counts(documents: DataFrame, longest: int, least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of 2 to ``longest`` words with at least ``least``, as ``lang, phrase, n``."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    kind = "lang string, phrase string, n long"
    words = written(texts.mapInArrow(count_words, kind).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    share = max(group_suffixes // 2, total // LONG_PREFIXES)
    long: dict[str, list[str]] = {}
    for row in words.filter(F.col("n") > share).collect():
        long.setdefault(row["lang"], []).append(row["phrase"])
    groups = max(math.ceil(total / group_suffixes), 1)
    columns = ", ".join(f"word{k} string" for k in range(longest))
    dealt = texts.mapInArrow(
        partial(deal_suffixes, depth=longest, groups=groups, long=long), f"lang string, group long, {columns}, counts array<int>"
    )
    nodes = dealt.groupBy("group", "lang").applyInArrow(lambda table: subtree_phrases(table, longest, least, long), kind)
    phrases = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return words, written(phrases, "phrases")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language of ``documents`` (``lang, text``).

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends, those into words at spaces and tabs.  A phrase of 2 to ``longest``
    words that occurs ``a >= least`` times is cut into a first part, which
    occurs ``l`` times, and a rest, with ``r``: its score is
    ``1000000 * a * a / (l * r)``, rounded down, at the cut where that is
    lowest (at the first of these).  A phrase of which a longer one accounts
    for ``inside_percent`` or more goes.

    Returns ``lang, rank, phrase, a, l, r, n, score`` of the first ``top`` per
    language by score, then ``a``, then the phrase; ``n`` counts the language's
    words.  A null language is ``und``, a null text empty.
    """
    words, phrases = phrase_counts(documents, longest, least)
    parts = words.filter(F.col("n") >= least).unionByName(phrases)
    split = phrases.withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "alr"}
    score = F.expr(f"{exact['a']} * {exact['a']} * 1000000 div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # every shorter phrase inside a phrase, with the count of the most frequent one around it
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice("words", at, k), " "))))
    around = split.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    # the best of each part of a language first, so that one task never sorts a whole language
    order, ranked = [F.desc("cut.score"), F.desc("a"), "phrase"], free
    for part in (["lang", F.hash("phrase") % 32], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
listed AS (SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda x: x != '') AS words FROM pieces),
sized AS (SELECT lang, words, unnest([1, 2, 3]) AS size FROM listed),
placed AS (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS start FROM sized),
counted AS (
  SELECT lang, array_to_string(words[start : start + size - 1], ' ') AS phrase, size, CAST(count(*) AS HUGEINT) AS n
  FROM placed GROUP BY ALL),
cuts AS (
  SELECT lang, phrase, size, n AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counted WHERE size > 1 AND n >= 10),
scored AS (
  SELECT c.lang, c.phrase, c.size, c.a, l.n AS l, r.n AS r, 1000000 * c.a * c.a // (l.n * r.n) AS score, k
  FROM cuts c
  JOIN counted l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[1 : k], ' ')
  JOIN counted r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[k + 1 :], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
free AS (
  SELECT * FROM scored s WHERE NOT EXISTS (
    SELECT 1 FROM scored x WHERE x.lang = s.lang AND x.size > s.size AND contains(' ' || x.phrase || ' ', ' ' || s.phrase || ' ')
                             AND 100 * x.a >= 50 * s.a)),
totals AS (SELECT lang, sum(n) AS n FROM counted WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM free JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
